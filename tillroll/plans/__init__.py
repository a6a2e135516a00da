"""Reports over the shop's tables. Each report is a function of a ``Tables`` bundle that
returns a lazy DataFrame; nothing is collected to the driver."""
