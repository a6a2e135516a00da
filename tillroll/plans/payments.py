"""Payment reports: payments by customer, orders with their payments, method usage,
unpaid and late payments, and order reconciliation.

Reports that read payments "as given" count replays and corrections each time, as
the standard reports define them; the others first keep the latest version of each
payment (one shuffle on payment_id).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import as_date, cents, from_cents, line_cents, normalized_text
from tillroll.operators import latest_payments, unique_lines
from tillroll.sources import Tables


def customer_payments(t: Tables) -> DataFrame:
    """name, amount, payment_date for every payment that reaches a customer through
    its order, sorted by name (code-point order, NULL first)."""
    buyers = t.shop_orders.select("order_id", "customer_id").join(
        t.customers.select("customer_id", "name"), "customer_id"
    )
    return (
        t.payments.select("order_id", "amount", "payment_date")
        .join(buyers, "order_id")
        # The order id divides the rows of a name that very many payments share.
        .orderBy(F.asc_nulls_first("name"), "order_id")
        .select("name", "amount", "payment_date")
    )


def orders_with_payments(t: Tables) -> DataFrame:
    """order_id, order_date, total_amount, payment_method, amount: each order once per
    payment row, or once with NULL payment fields when unpaid."""
    pays = t.payments.select("order_id", "payment_method", "amount").where(
        F.col("order_id").isNotNull()
    )
    return t.shop_orders.join(pays, "order_id", "left").select(
        "order_id", "order_date", "total_amount", "payment_method", "amount"
    )


def payment_method_usage(t: Tables, collation: str | None = None) -> DataFrame:
    """payment_method, usage_count per method value, NULL included.

    Values are compared exactly by default. With ``collation`` (for example
    ``"UNICODE_CI_AI"``, which ignores case and accents) values equal under that
    collation form one group."""
    method = F.col("payment_method")
    if collation:
        method = F.collate(method, collation).alias("payment_method")
    return t.payments.groupBy(method).agg(F.count(F.lit(1)).alias("usage_count"))


def payment_method_usage_ci(t: Tables) -> DataFrame:
    """payment_method (trimmed, lower-cased), usage_count; NULL stays a group."""
    return t.payments.groupBy(normalized_text("payment_method").alias("payment_method")).agg(
        F.count(F.lit(1)).alias("usage_count")
    )


def unpaid_orders(t: Tables) -> DataFrame:
    """order_id, customer_id, order_date, total_amount of orders no payment names."""
    return t.shop_orders.join(
        t.payments.select("order_id").where(F.col("order_id").isNotNull()), "order_id", "left_anti"
    ).select("order_id", "customer_id", "order_date", "total_amount")


def late_payments(t: Tables, days: int = 30) -> DataFrame:
    """payment_id, order_id, order_date, payment_date, days_late for payments (latest
    versions) received more than ``days`` days after their order date."""
    late = F.datediff(F.col("payment_date"), F.col("order_date"))
    return (
        latest_payments(t.payments)
        .select("payment_id", "order_id", "payment_date")
        .join(t.shop_orders.select("order_id", "order_date"), "order_id")
        .where(F.col("payment_date").isNotNull() & F.col("order_date").isNotNull())
        .withColumn("days_late", late.cast("int"))
        .where(F.col("days_late") > days)
        .select("payment_id", "order_id", "order_date", "payment_date", "days_late")
    )


def payment_method_by_year(t: Tables) -> DataFrame:
    """year, method (normalized), payments, amount over the latest payment versions."""
    return (
        latest_payments(t.payments)
        .groupBy(
            F.year("payment_date").cast("int").alias("year"),
            normalized_text("payment_method").alias("method"),
        )
        .agg(
            F.count(F.lit(1)).alias("payments"),
            from_cents(F.sum(cents("amount")), 20).alias("amount"),
        )
    )


def order_reconciliation(t: Tables) -> DataFrame:
    """Each order's header total against its lines (deduplicated) and its payments
    (latest versions): line_count, lines_total, payment_count, paid_total,
    total_matches_lines and balance_due."""
    lines = (
        unique_lines(t.orderdetails)
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            from_cents(F.sum(line_cents())).alias("lines_total"),
        )
    )
    pays = (
        latest_payments(t.payments)
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("payment_count"),
            from_cents(F.sum(cents("amount")), 20).alias("paid_total"),
        )
    )
    joined = (
        t.shop_orders.select("order_id", "total_amount")
        .join(lines, "order_id", "left")
        .join(pays, "order_id", "left")
    )
    return joined.select(
        "order_id",
        "total_amount",
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        "lines_total",
        F.coalesce("payment_count", F.lit(0)).cast("bigint").alias("payment_count"),
        "paid_total",
        (F.col("total_amount") == F.col("lines_total")).alias("total_matches_lines"),
        (F.col("total_amount") - F.coalesce("paid_total", F.lit(0))).cast("decimal(21,2)").alias("balance_due"),
    )


def receivables_aging(t: Tables, as_of: str | dt.date | None = None) -> DataFrame:
    """customer_id, name, open_orders, outstanding and its parts by age of the order at
    ``as_of``: due_0_30, due_31_60, due_61_90, due_over_90 and due_undated.

    An order is open while its total exceeds what its payments (latest versions) add up
    to. Overpaid orders offset nothing. Orders without a customer share one row."""
    paid = (
        latest_payments(t.payments)
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum(cents("amount")).alias("paid"))
    )
    balance = cents("total_amount") - F.coalesce("paid", F.lit(0))
    age = F.datediff(as_date(as_of), F.col("order_date"))
    due = t.shop_orders.join(paid, "order_id", "left").select("customer_id", age.alias("age"), balance.alias("due")).where("due > 0")
    parts = {
        "due_0_30": "age <= 30",
        "due_31_60": "age BETWEEN 31 AND 60",
        "due_61_90": "age BETWEEN 61 AND 90",
        "due_over_90": "age > 90",
        "due_undated": "age IS NULL",
    }
    per_customer = due.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("open_orders"),
        from_cents(F.sum("due")).alias("outstanding"),
        *[from_cents(F.sum(F.when(F.expr(rule), F.col("due")).otherwise(0))).alias(name) for name, rule in parts.items()],
    )
    return per_customer.join(t.customers.select("customer_id", "name"), "customer_id", "left").select(
        "customer_id", "name", "open_orders", "outstanding", *parts
    )


def monthly_collections(t: Tables) -> DataFrame:
    """month, orders, order_value, paid, unpaid_orders, collection_rate per order month:
    how much of the value ordered in a month has been paid (latest payment versions),
    and how many of its orders have no payment at all. collection_rate = paid /
    order_value as decimal(38,6), NULL when the order value is 0 or NULL.

    Payments are summed per order first, so the join to orders is one-to-one."""
    paid_per_order = (
        latest_payments(t.payments)
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum(cents("amount")).alias("paid"), F.count(F.lit(1)).alias("payments"))
    )
    per_month = (
        t.shop_orders.where(F.col("order_date").isNotNull())
        .select("order_id", F.trunc("order_date", "month").alias("month"), "total_amount")
        .join(paid_per_order, "order_id", "left")
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum(cents("total_amount")).alias("_ordered"),
            F.sum("paid").alias("_paid"),
            F.count(F.when(F.col("payments").isNull(), 1)).alias("unpaid_orders"),
        )
    )
    rate = F.try_divide(F.col("_paid").cast("decimal(38,0)"), F.col("_ordered").cast("decimal(38,0)"))
    return per_month.select(
        "month",
        "orders",
        from_cents("_ordered", 20).alias("order_value"),
        from_cents("_paid", 20).alias("paid"),
        "unpaid_orders",
        F.when(F.col("_ordered") != 0, rate).cast("decimal(38,6)").alias("collection_rate"),
    )


def payment_delay_by_method(t: Tables, late_after: int = 30) -> DataFrame:
    """method (normalized), payments, avg_days, min_days, max_days, late_payments: days
    from the order date to the payment date per payment method, over the latest payment
    versions whose order is known and both dates are set. late_payments counts those
    more than ``late_after`` days after the order. avg_days is rounded half up to 6
    decimals."""
    days = F.datediff(F.col("payment_date"), F.col("order_date"))
    return (
        latest_payments(t.payments)
        .select("order_id", "payment_date", normalized_text("payment_method").alias("method"))
        .join(t.shop_orders.select("order_id", "order_date"), "order_id")
        .where(F.col("payment_date").isNotNull() & F.col("order_date").isNotNull())
        .withColumn("days", days)
        .groupBy("method")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            # sum / count as decimal(38,0) operands: Spark rounds the quotient half up
            # once, at scale 6 (avg of a scale-0 decimal would keep only 4 places).
            F.try_divide(F.sum("days").cast("decimal(38,0)"), F.count("days").cast("decimal(38,0)"))
            .cast("decimal(26,6)")
            .alias("avg_days"),
            F.min("days").alias("min_days"),
            F.max("days").alias("max_days"),
            F.count(F.when(F.col("days") > late_after, 1)).alias("late_payments"),
        )
    )


PAYMENT_METHOD_USAGE_CI_SQL = """
SELECT lower(trim(payment_method)) AS payment_method, count(*) AS usage_count FROM payments GROUP BY 1
"""

UNPAID_ORDERS_SQL = """
SELECT order_id, customer_id, order_date, total_amount FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM payments p WHERE p.order_id = o.order_id)
"""

LATE_PAYMENTS_SQL = """
WITH pay AS (
  SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY ingested_at DESC) = 1)
SELECT p.payment_id, p.order_id, o.order_date, p.payment_date,
       CAST(p.payment_date - o.order_date AS INTEGER) AS days_late
FROM pay p JOIN shop_orders o ON p.order_id = o.order_id
WHERE p.payment_date - o.order_date > 30
"""

PAYMENT_METHOD_BY_YEAR_SQL = """
WITH pay AS (
  SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY ingested_at DESC) = 1)
SELECT CAST(year(payment_date) AS INTEGER) AS year, lower(trim(payment_method)) AS method,
       count(*) AS payments, CAST(sum(amount) AS DECIMAL(20,2)) AS amount
FROM pay GROUP BY 1, 2
"""

ORDER_RECONCILIATION_SQL = """
WITH lines AS (SELECT DISTINCT ON (order_detail_id) * FROM orderdetails),
pay AS (
  SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY ingested_at DESC) = 1),
l AS (SELECT order_id, count(*) AS line_count, sum(quantity * price_at_purchase) AS lines_total
      FROM lines GROUP BY 1),
p AS (SELECT order_id, count(*) AS payment_count, sum(amount) AS paid_total FROM pay GROUP BY 1)
SELECT o.order_id, o.total_amount, coalesce(l.line_count, 0) AS line_count,
       CAST(l.lines_total AS DECIMAL(31,2)) AS lines_total,
       coalesce(p.payment_count, 0) AS payment_count,
       CAST(p.paid_total AS DECIMAL(20,2)) AS paid_total,
       o.total_amount = l.lines_total AS total_matches_lines,
       CAST(o.total_amount - coalesce(p.paid_total, 0) AS DECIMAL(21,2)) AS balance_due
FROM shop_orders o LEFT JOIN l ON o.order_id = l.order_id LEFT JOIN p ON o.order_id = p.order_id
"""

MONTHLY_COLLECTIONS_SQL = """
with pay as (
  select * from payments qualify row_number() over (partition by payment_id order by ingested_at desc) = 1),
per_order as (
  select order_id, sum(amount) as paid, count(*) as n from pay where order_id is not null group by all),
dated as (
  select o.order_id, cast(date_trunc('month', o.order_date) as date) as month, o.total_amount, po.paid, po.n
  from shop_orders o left join per_order po using (order_id)
  where o.order_date is not null)
select month, count(*) as orders,
       cast(sum(total_amount) as decimal(20,2)) as order_value,
       cast(sum(paid) as decimal(20,2)) as paid,
       count(*) filter (where n is null) as unpaid_orders,
       case when sum(total_amount) <> 0 then cast(round(sum(paid) / sum(total_amount), 6) as decimal(38,6)) end
         as collection_rate
from dated group by all
"""

PAYMENT_DELAY_BY_METHOD_SQL = """
with pay as (
  select * from payments qualify row_number() over (partition by payment_id order by ingested_at desc) = 1),
delays as (
  select lower(trim(p.payment_method)) as method, p.payment_date - o.order_date as days
  from pay p join shop_orders o using (order_id)
  where p.payment_date is not null and o.order_date is not null)
select method, count(*) as payments, cast(round(avg(days), 6) as decimal(26,6)) as avg_days,
       cast(min(days) as integer) as min_days, cast(max(days) as integer) as max_days,
       count(*) filter (where days > 30) as late_payments
from delays group by all
"""
