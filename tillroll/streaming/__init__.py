"""Structured Streaming jobs over the order-line and payment feeds."""

from tillroll.streaming.feeds import (
    read_feed,
    read_method_counts,
    run_daily_revenue_late,
    run_ingest_orderdetails,
    run_payment_method_usage,
    run_payments_upsert,
    run_validate_payments,
)

__all__ = [
    "read_feed",
    "read_method_counts",
    "run_daily_revenue_late",
    "run_ingest_orderdetails",
    "run_payment_method_usage",
    "run_payments_upsert",
    "run_validate_payments",
]
