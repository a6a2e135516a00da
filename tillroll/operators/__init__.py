"""Operators the shop database gave for free and Spark tables do not: schema checks,
foreign keys, surrogate keys and one-row-per-key selection, plus basket and graph
building blocks for the affinity reports."""

from tillroll.operators.baskets import basket_count, basket_items, item_support, pair_support
from tillroll.operators.components import connected_components
from tillroll.operators.conform import conform_rows, reject_reason, split_conforming, with_reject_reason
from tillroll.operators.dedup import (
    earliest_per_key,
    first_per_key,
    latest_payments,
    latest_per_key,
    tasks_for,
    unique_lines,
    unique_lines_by_order,
)
from tillroll.operators.foreign_keys import enforce_foreign_keys, orphans, split_by_foreign_keys
from tillroll.operators.keys import assign_keys, line_keys

__all__ = [
    "assign_keys",
    "basket_count",
    "basket_items",
    "conform_rows",
    "connected_components",
    "earliest_per_key",
    "enforce_foreign_keys",
    "first_per_key",
    "item_support",
    "latest_payments",
    "latest_per_key",
    "line_keys",
    "orphans",
    "pair_support",
    "reject_reason",
    "split_by_foreign_keys",
    "split_conforming",
    "tasks_for",
    "unique_lines",
    "unique_lines_by_order",
    "with_reject_reason",
]
