"""Baskets and products bought together.

Pairs are produced by a self-join of basket items on order_id rather than by
exploding an array per basket: the join is planned as a sort-merge join, and when
one order holds a large share of the lines, adaptive execution splits that key across
tasks instead of leaving its quadratic pair work to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def basket_items(lines: DataFrame) -> DataFrame:
    """(order_id, product_id): the distinct non-NULL products of each non-NULL order."""
    return (
        lines.select("order_id", "product_id")
        .where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
        .distinct()
    )


def basket_count(lines: DataFrame) -> DataFrame:
    """One row, one column ``n``: the number of baskets, one per non-NULL order_id on the
    lines (an order whose lines all lack a product is an empty basket)."""
    return lines.where(F.col("order_id").isNotNull()).agg(F.count_distinct("order_id").alias("n"))


def item_support(items: DataFrame) -> DataFrame:
    """(product_id, baskets): baskets containing each product."""
    return items.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))


def pair_support(items: DataFrame) -> DataFrame:
    """(product_a, product_b, baskets) with product_a < product_b for every pair that
    shares a basket."""
    a = items.select("order_id", F.col("product_id").alias("product_a"))
    b = items.select("order_id", F.col("product_id").alias("product_b"))
    return (
        a.join(b, "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("baskets"))
    )
