"""Approximate reports built on Spark's mergeable sketches: HyperLogLog for distinct
buyers and the Greenwald-Khanna percentile summary for order values. Both aggregate
partially on the map side, so a hot product or a busy year costs one small sketch per
task, not a shuffle of its rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources import Tables


def approx_distinct_buyers_per_product(t: Tables, rsd: float = 0.01) -> DataFrame:
    """product_id, buyers: estimated distinct customers per product (relative standard
    deviation ``rsd``; the 5% tolerance is five standard deviations).

    A sketch grows with the buyers it has seen. Most products have few, and one of full
    size for each would take 13 KB a product in every task."""
    registers = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    lines = t.orderdetails.select("order_id", "product_id").where(F.col("product_id").isNotNull())
    orders = t.shop_orders.select("order_id", "customer_id").where(F.col("customer_id").isNotNull())
    return (
        lines.join(orders, "order_id")
        .groupBy("product_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", registers)).alias("buyers"))
    )


def approx_order_value_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """year, orders, p50, p90, p99 of order totals per order year. Rank error is about
    1/accuracy, far inside the 0.01 allowed; each quantile is an actual order total."""
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        t.shop_orders.where(F.col("order_date").isNotNull() & F.col("total_amount").isNotNull())
        .groupBy(F.year("order_date").cast("int").alias("year"))
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
        .select(
            "year",
            "orders",
            F.col("_q")[0].cast("decimal(10,2)").alias("p50"),
            F.col("_q")[1].cast("decimal(10,2)").alias("p90"),
            F.col("_q")[2].cast("decimal(10,2)").alias("p99"),
        )
    )
