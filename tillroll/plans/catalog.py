"""Catalogue reports: price ranges, product categories, cheapest products and their
suppliers, category price statistics and deviations of paid from list prices."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import unique_lines
from tillroll.sources import Tables


def products_in_price_range(t: Tables, low: float | Decimal = 10, high: float | Decimal = 100) -> DataFrame:
    """product_name, price for products with low <= price <= high; NULL prices excluded.

    Bounds are decimal literals, so the range reaches the Parquet scan as a pushed filter."""
    lo, hi = F.lit(Decimal(str(low))), F.lit(Decimal(str(high)))
    return t.products.where((F.col("price") >= lo) & (F.col("price") <= hi)).select(
        "product_name", "price"
    )


def product_categories(t: Tables) -> DataFrame:
    """product_name, category_name for every product whose category_id names a category."""
    return t.products.select("product_name", "category_id").join(
        t.categories.select("category_id", "category_name"), "category_id"
    ).select("product_name", "category_name")


def cheapest_product_suppliers(t: Tables) -> DataFrame:
    """supplier_name, product_name, price for the products at the lowest list price that
    have a known supplier. The minimum is taken over all products, with or without one;
    it is a scalar subquery evaluated once, not a join."""
    lowest = t.products.agg(F.min("price")).scalar()
    return (
        t.products.where(F.col("price") == lowest)
        .select("supplier_id", "product_name", "price")
        .join(t.suppliers.select("supplier_id", "supplier_name"), "supplier_id")
        .select("supplier_name", "product_name", "price")
    )


def category_price_stats(t: Tables) -> DataFrame:
    """category_id, category_name, product_count, priced_count, min/max/avg price."""
    return (
        t.products.select("category_id", "price")
        .join(t.categories.select("category_id", "category_name"), "category_id")
        .groupBy("category_id", "category_name")
        .agg(
            F.count(F.lit(1)).alias("product_count"),
            F.count("price").alias("priced_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.avg("price").cast("decimal(14,6)").alias("avg_price"),
        )
    )


def price_deviation(t: Tables) -> DataFrame:
    """product_id, list_price, lines, deviating_lines, min_paid, max_paid per product
    with lines (deduplicated). Lines are first counted per (product, price paid), which
    collapses the hot product to a few rows before the product join."""
    paid = (
        unique_lines(t.orderdetails)
        .groupBy("product_id", "price_at_purchase")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    deviates = (
        F.col("price_at_purchase").isNotNull()
        & F.col("list_price").isNotNull()
        & (F.col("price_at_purchase") != F.col("list_price"))
    )
    return (
        paid.join(t.products.select("product_id", F.col("price").alias("list_price")), "product_id")
        .groupBy("product_id", "list_price")
        .agg(
            F.sum("n").cast("bigint").alias("lines"),
            F.sum(F.when(deviates, F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("deviating_lines"),
            F.min("price_at_purchase").alias("min_paid"),
            F.max("price_at_purchase").alias("max_paid"),
        )
    )


CATEGORY_PRICE_STATS_SQL = """
SELECT c.category_id, c.category_name, count(*) AS product_count, count(p.price) AS priced_count,
       min(p.price) AS min_price, max(p.price) AS max_price,
       CAST(avg(p.price) AS DECIMAL(14,6)) AS avg_price
FROM products p JOIN categories c ON p.category_id = c.category_id
GROUP BY 1, 2
"""

PRICE_DEVIATION_SQL = """
WITH lines AS (SELECT DISTINCT ON (order_detail_id) * FROM orderdetails)
SELECT p.product_id, p.price AS list_price, count(*) AS lines,
       count(*) FILTER (WHERE l.price_at_purchase <> p.price) AS deviating_lines,
       min(l.price_at_purchase) AS min_paid, max(l.price_at_purchase) AS max_paid
FROM lines l JOIN products p ON l.product_id = p.product_id
GROUP BY 1, 2
"""
