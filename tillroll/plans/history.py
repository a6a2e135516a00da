"""What held at a point in time: the price before a sale, units sold while stock was on
order, what was bought next, past versions of products, and visits.

Sales are first summed up by product and day. A product has at most one row for each day of
the calendar then, however often it sells, so windows over a product's days stay small and
no join compares ranges of dates.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators import unique_lines
from tillroll.schema import PRODUCTS
from tillroll.session import shared_root
from tillroll.sources import Tables, versioned


def _dated_lines(t: Tables) -> DataFrame:
    orders = t.shop_orders.where("order_date is not null").select("order_id", "order_date")
    return unique_lines(t.orderdetails.where("product_id is not null")).join(orders, "order_id")


def price_before_sale(t: Tables) -> DataFrame:
    """Every dated order line with the date and price of its product's last sale on an
    earlier day; of several sales on that day, the one with the highest line id counts.
    Lines without a price are no sales to look back on."""
    lines = _dated_lines(t).select("order_detail_id", "product_id", "order_date", "price_at_purchase")
    priced = F.when(F.col("price_at_purchase").isNotNull(), F.struct("order_date", "order_detail_id", "price_at_purchase"))
    days = lines.groupBy("product_id", "order_date").agg(F.max(priced).alias("sale"))
    earlier = Window.partitionBy("product_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("product_id", "order_date", F.last("sale", ignorenulls=True).over(earlier).alias("sale"))
    return lines.join(days, ["product_id", "order_date"]).select(
        "order_detail_id",
        "product_id",
        "order_date",
        "price_at_purchase",
        F.col("sale.order_date").alias("previous_date"),
        F.col("sale.price_at_purchase").alias("previous_price"),
    )


def sales_during_restocking(t: Tables, purchase_orders: DataFrame) -> DataFrame:
    """Every purchase order with the units of its product sold from the day it was ordered to
    the day it was received (or to the end, if it was not). units_sold is NULL where the
    product or the day of ordering is unknown or the stock arrived before it was ordered."""
    end = F.coalesce("received_date", F.lit(dt.date(9999, 12, 31)))
    known = F.col("product_id").isNotNull() & (F.col("ordered_date") <= end)
    orders = purchase_orders.withColumns({"before": F.when(known, F.date_sub("ordered_date", 1)), "end": F.when(known, end)})
    # Units sold up to each day that matters: a purchase order's are the difference of two.
    sold = _dated_lines(t).groupBy("product_id", F.col("order_date").alias("day")).agg(F.sum("quantity").alias("units"))
    ends = orders.where("end is not null").select("product_id", F.explode(F.array("before", "end")).alias("day")).distinct()
    days = sold.unionByName(ends.withColumn("units", F.lit(0).cast("long"))).groupBy("product_id", "day").agg(F.sum("units").alias("units"))
    so_far = F.sum("units").over(Window.partitionBy("product_id").orderBy("day"))
    totals = days.select("product_id", "day", F.coalesce(so_far, F.lit(0)).alias("total"))
    for edge in ("before", "end"):
        orders = orders.join(totals.select("product_id", F.col("day").alias(edge), F.col("total").alias(f"{edge}_total")), ["product_id", edge], "left")
    return orders.select(
        "purchase_order_id", "product_id", "ordered_date", "received_date", "units", (F.col("end_total") - F.col("before_total")).alias("units_sold")
    )


def user_sessions(events: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Visits: a user's events with less than ``gap`` between one and the next. Events without
    a user or time are ignored; an event counts once however often it is repeated.

    Events are first joined to stretches within a day, and only those are put in order per
    user, so that a user with very many events is spread over the days."""
    apart = lambda since: F.col("ts") - since >= F.expr(f"interval {gap}")
    seen = events.where("user_id is not null and ts is not null").select("user_id", "ts", "event_id", "event_type", F.to_date("ts").alias("day"))
    within = Window.partitionBy("user_id", "day").orderBy("ts")
    starts = F.coalesce(apart(F.lag("ts").over(within)), F.lit(True))
    seen = seen.withColumn("starts", starts).withColumn("stretch", F.sum(F.col("starts").cast("int")).over(within))
    stretches = seen.groupBy("user_id", "day", "stretch").agg(F.min("ts").alias("ts"), F.max("ts").alias("last"))
    by_user = Window.partitionBy("user_id").orderBy("ts")
    stretches = stretches.withColumn("starts", F.coalesce(apart(F.lag("last").over(by_user)), F.lit(True)))
    began = F.last(F.when(F.col("starts"), F.col("ts")), ignorenulls=True).over(by_user)
    stretches = stretches.select("user_id", "day", "stretch", began.alias("session_start"))
    return seen.join(stretches, ["user_id", "day", "stretch"]).groupBy("user_id", "session_start").agg(
        F.max("ts").alias("session_end"),
        F.countDistinct("event_id").alias("event_count"),
        F.countDistinct(F.when(F.col("event_type") == "purchase", F.col("event_id"))).alias("purchase_count"),
    )


def next_purchases(t: Tables, share: str = "0.02") -> DataFrame:
    """Sequences of products that at least ``share`` of the customers (and two) bought one
    after another, each on a later day than the one before.

    Sequences grow by one product at a time, and only those that are frequent grow on. Of a
    customer who supports a sequence, only the earliest day on which it can end is kept: what
    follows any later end follows this one too.

    Frequent sequences are sent to all tasks. Each is supported by ``share`` of the customers,
    so their number depends on what one customer buys, not on how many customers there are."""
    orders = t.shop_orders.where("customer_id is not null").select("order_id", "customer_id")
    bought = _dated_lines(t).join(orders, "order_id").select("customer_id", "product_id", F.col("order_date").alias("day"))
    shared_root(bought.sparkSession)
    bought = bought.checkpoint()
    least = max(2, math.ceil(Decimal(share) * bought.select("customer_id").distinct().count()))
    # A product on fewer lines than that has too few buyers.
    often = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines")).where(F.col("lines") >= least).select("product_id")
    bought = bought.join(F.broadcast(often), "product_id").distinct().checkpoint()

    def frequent(ends: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Sequences with enough customers, and the customers' ends of only these."""
        ends = ends.checkpoint()
        counted = ends.groupBy("items").agg(F.count(F.lit(1)).alias("support_count")).where(F.col("support_count") >= least).checkpoint()
        return counted, ends.join(F.broadcast(counted.select("items")), "items")

    counted, ends = frequent(bought.groupBy(F.array("product_id").alias("items"), "customer_id").agg(F.min("day").alias("end")))
    found = counted
    while not counted.isEmpty():
        # Without its first product a frequent sequence is frequent too, and ends in the same one.
        last = counted.select(F.element_at("items", -1).alias("product_id")).distinct()
        following = bought.join(F.broadcast(last), "product_id")
        longer = F.concat("items", F.array("product_id")).alias("items")
        grown = ends.join(following, "customer_id").where(F.col("day") > F.col("end")).groupBy(longer, "customer_id")
        counted, ends = frequent(grown.agg(F.min("day").alias("end")))
        found = found.unionByName(counted)
    return found


VERSIONED = ["product_name", "category_id", "price", "supplier_id"]


def update_product_history(products: DataFrame, day: dt.date, root: str) -> None:
    """Take the products extract of ``day`` into the stored history under ``root``.

    A product whose name, category, price or supplier differs gets a new version, and one
    that the extract lacks ends. Extracts must come in the order of their days; one that
    changes nothing, such as a repeated one, writes nothing."""
    spark = products.sparkSession
    history = read_product_history(spark, root)
    if history is None:
        first = products.select("product_id", F.lit(day).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), *VERSIONED)
        versioned.commit(first, root)
        return
    given = products.select("product_id", F.struct(*VERSIONED).alias("new"))
    current = history.where("valid_to is null").select("product_id", "valid_from", F.struct(*VERSIONED).alias("old"))
    both = current.join(given, "product_id", "full")
    changed = ~F.col("old").eqNullSafe(F.col("new"))
    if both.where(changed).isEmpty():
        return
    kept = both.where("old is not null").select("product_id", "valid_from", F.when(changed, F.lit(day)).alias("valid_to"), "old.*")
    added = both.where(changed & F.col("new").isNotNull()).select("product_id", F.lit(day).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), "new.*")
    versioned.commit(history.where("valid_to is not null").unionByName(kept).unionByName(added), root)


def read_product_history(spark, root: str) -> DataFrame | None:
    """One row for each version of a product; valid_to is NULL while it is current."""
    types = {field.name: field.dataType.simpleString() for field in PRODUCTS.target_struct}
    kind = ", ".join(["product_id bigint, valid_from date, valid_to date", *(f"{name} {types[name]}" for name in VERSIONED)])
    return versioned.read_current(spark, root, kind)


# Reference SQL (DuckDB).
PRICE_BEFORE_SALE_SQL = """
WITH lines AS (
  SELECT l.order_detail_id, l.product_id, o.order_date, l.price_at_purchase
  FROM (SELECT DISTINCT ON (order_detail_id) * FROM orderdetails) l JOIN shop_orders o ON l.order_id = o.order_id
  WHERE l.product_id IS NOT NULL AND o.order_date IS NOT NULL),
sales AS (
  SELECT product_id, order_date, price_at_purchase FROM lines WHERE price_at_purchase IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id, order_date ORDER BY order_detail_id DESC) = 1)
SELECT l.order_detail_id, l.product_id, l.order_date, l.price_at_purchase, s.order_date AS previous_date, s.price_at_purchase AS previous_price
FROM lines l ASOF LEFT JOIN sales s ON l.product_id = s.product_id AND l.order_date > s.order_date
"""

SALES_DURING_RESTOCKING_SQL = """
WITH lines AS (
  SELECT l.product_id, l.quantity, o.order_date
  FROM (SELECT DISTINCT ON (order_detail_id) * FROM orderdetails) l JOIN shop_orders o ON l.order_id = o.order_id
  WHERE o.order_date IS NOT NULL)
SELECT p.purchase_order_id, p.product_id, p.ordered_date, p.received_date, p.units,
       CASE WHEN p.product_id IS NOT NULL AND p.ordered_date IS NOT NULL AND coalesce(p.received_date >= p.ordered_date, true)
            THEN CAST(coalesce(sum(l.quantity), 0) AS BIGINT) END AS units_sold
FROM purchase_orders p LEFT JOIN lines l
  ON l.product_id = p.product_id AND l.order_date >= p.ordered_date AND (p.received_date IS NULL OR l.order_date <= p.received_date)
GROUP BY p.purchase_order_id, p.product_id, p.ordered_date, p.received_date, p.units
"""

USER_SESSIONS_SQL = """
WITH gaps AS (
  SELECT *, coalesce(ts - lag(ts) OVER w >= INTERVAL 30 MINUTE, true) AS starts
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM gaps)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(DISTINCT event_id) AS event_count,
       count(DISTINCT event_id) FILTER (WHERE event_type = 'purchase') AS purchase_count
FROM numbered GROUP BY user_id, session
"""

PRODUCT_HISTORY_SQL = """
WITH both_days AS (
  SELECT coalesce(a.product_id, b.product_id) AS product_id, a.product_id IS NOT NULL AS had, b.product_id IS NOT NULL AS has,
         (a.product_name, a.category_id, a.price, a.supplier_id) IS NOT DISTINCT FROM (b.product_name, b.category_id, b.price, b.supplier_id) AND had AND has AS same,
         a.product_name AS name_a, a.category_id AS category_a, a.price AS price_a, a.supplier_id AS supplier_a,
         b.product_name AS name_b, b.category_id AS category_b, b.price AS price_b, b.supplier_id AS supplier_b
  FROM products a FULL JOIN products_later b ON a.product_id = b.product_id)
SELECT product_id, DATE '2025-01-01' AS valid_from, CASE WHEN NOT same THEN DATE '2025-01-02' END AS valid_to,
       name_a AS product_name, category_a AS category_id, price_a AS price, supplier_a AS supplier_id
FROM both_days WHERE had
UNION ALL
SELECT product_id, DATE '2025-01-02', NULL, name_b, category_b, price_b, supplier_b FROM both_days WHERE has AND NOT same
"""
