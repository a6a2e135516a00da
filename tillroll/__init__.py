"""tillroll: a shop's data on Spark.

Typed loading of the shop's seven tables (customers, suppliers, categories, products,
shop_orders, orderdetails, payments), its reports on spending, churn, stock, revenue,
payments and products bought together, basket mining, models and streaming feeds, all
as Spark DataFrame jobs. Start with ``tillroll.jobs`` (one function per job) or
``tillroll.plans`` (the reports as functions of a ``tillroll.sources.Tables`` bundle).
"""

__version__ = "0.1.0"
