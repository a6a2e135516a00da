"""Column expressions shared by the reports."""

from tillroll.functions.columns import (
    as_date,
    ceil_div,
    cents,
    from_cents,
    line_cents,
    line_revenue,
    normalized_text,
    percent_of,
)

__all__ = [
    "as_date",
    "ceil_div",
    "cents",
    "from_cents",
    "line_cents",
    "line_revenue",
    "normalized_text",
    "percent_of",
]
