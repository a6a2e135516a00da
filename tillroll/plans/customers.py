"""Customer reports: recent sign-ups, spending, churn risk, profiles, cohorts and
duplicate records.

Orders are aggregated per customer_id before the customers table is joined, so the
join is one-to-one and the hot customer (guest checkout) is absorbed by map-side
partial aggregation instead of skewing a join partition.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import as_date, cents, from_cents, normalized_text
from tillroll.operators import latest_payments
from tillroll.operators.edits import near_rows
from tillroll.sources import Tables


def recent_customers(t: Tables, as_of: str | dt.date | None = None, years: int = 1) -> DataFrame:
    """Customers registered on or after the date ``years`` calendar years before
    ``as_of`` (Feb 29 maps to Feb 28). Later registrations are kept; NULL dates are not."""
    cutoff = F.add_months(as_date(as_of), -12 * years)
    return t.customers.where(F.col("registration_date") >= cutoff).select(
        "customer_id", "name", "email", "phone", "address", "registration_date"
    )


def customer_spending(t: Tables) -> DataFrame:
    """customer_id, name, total_spending, total_orders, avg_order_value for customers
    with orders, highest spend first (NULL last). Customers sharing a name stay apart."""
    per_customer = t.shop_orders.groupBy("customer_id").agg(
        from_cents(F.sum(cents("total_amount")), 20).alias("total_spending"),
        F.count(F.lit(1)).alias("total_orders"),
        F.avg("total_amount").alias("avg_order_value"),
    )
    return (
        per_customer.join(t.customers.select("customer_id", "name"), "customer_id")
        .select(
            "customer_id",
            "name",
            F.col("total_spending").cast("decimal(20,2)"),
            "total_orders",
            F.col("avg_order_value").cast("decimal(14,6)"),
        )
        .orderBy(F.desc_nulls_last("total_spending"), F.asc("customer_id"))
    )


def _last_orders(t: Tables) -> DataFrame:
    return (
        t.shop_orders.where(F.col("order_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.max("order_date").alias("last_order_date"))
    )


def churn_risk(t: Tables, as_of: str | dt.date | None = None, days: int = 180) -> DataFrame:
    """customer_id, name, last_order_date, days_since_last_order for customers whose
    latest dated order is strictly more than ``days`` days before ``as_of``."""
    since = F.datediff(as_date(as_of), F.col("last_order_date"))
    stale = _last_orders(t).withColumn("days_since_last_order", since).where(
        F.col("days_since_last_order") > days
    )
    return stale.join(t.customers.select("customer_id", "name"), "customer_id").select(
        "customer_id", "name", "last_order_date", F.col("days_since_last_order").cast("int")
    )


def customers_without_orders(t: Tables) -> DataFrame:
    """customer_id, name, registration_date of customers no order refers to."""
    return t.customers.join(
        t.shop_orders.select("customer_id").where(F.col("customer_id").isNotNull()).distinct(),
        "customer_id",
        "left_anti",
    ).select("customer_id", "name", "registration_date")


def customer_summary(t: Tables, as_of: str | dt.date | None = None) -> DataFrame:
    """One profile row per customer, with or without orders: order_count, total_spending,
    first and last order date, days_since_last_order and total_paid (latest payment
    versions only)."""
    orders = t.shop_orders
    per_customer = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        from_cents(F.sum(cents("total_amount")), 20).alias("total_spending"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    paid = (
        latest_payments(t.payments)
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum(cents("amount")).alias("paid"))
        .join(orders.select("order_id", "customer_id"), "order_id")
        .groupBy("customer_id")
        .agg(from_cents(F.sum("paid"), 20).alias("total_paid"))
    )
    return (
        t.customers.select("customer_id", "name")
        .join(per_customer, "customer_id", "left")
        .join(paid, "customer_id", "left")
        .select(
            "customer_id",
            "name",
            F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
            "total_spending",
            "first_order_date",
            "last_order_date",
            F.datediff(as_date(as_of), F.col("last_order_date")).cast("int").alias("days_since_last_order"),
            "total_paid",
        )
    )


def cohort_retention(t: Tables) -> DataFrame:
    """cohort_month, months_since, active_customers, cohort_size.

    Orders are first reduced to distinct (customer, month): a customer contributes at
    most one row per month, so even the hottest customer is a handful of rows before
    the per-customer window runs.
    """
    active = (
        t.shop_orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", F.trunc("order_date", "month").alias("month"))
        .distinct()
    )
    with_cohort = active.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
    ).withColumn(
        "months_since",
        ((F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")).cast("int"),
    )
    counts = with_cohort.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    # Every customer is active in the month of their first order.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return counts.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "active_customers", "cohort_size"
    )


def customer_duplicates(t: Tables) -> DataFrame:
    """email (normalized), customer_count, min_customer_id, max_customer_id for emails
    held by two or more customers once case and surrounding white space are ignored."""
    return (
        t.customers.select("customer_id", normalized_text("email").alias("email"))
        .where(F.col("email").isNotNull() & (F.col("email") != ""))
        .groupBy("email")
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            F.min("customer_id").alias("min_customer_id"),
            F.max("customer_id").alias("max_customer_id"),
        )
        .where(F.col("customer_count") >= 2)
    )


def similar_customers(t: Tables) -> DataFrame:
    """customer_id1 < customer_id2, email_edits, name_edits for customers whose emails are one
    or two edits apart and whose names at most two, ignoring case and surrounding white space:
    probably one person, mistyped. Customers without a name or an email are left out, and equal
    emails are those of ``customer_duplicates``."""
    people = t.customers.select("customer_id", normalized_text("name").alias("name"), normalized_text("email").alias("email"))
    people = people.where("customer_id is not null and name <> '' and email <> ''").distinct()
    pairs = near_rows(people, "email").withColumn("name_edits", F.levenshtein("name_a", "name_b", 2))
    return (
        pairs.where("name_edits >= 0 and customer_id_a <> customer_id_b")
        .groupBy(F.least("customer_id_a", "customer_id_b").alias("customer_id1"), F.greatest("customer_id_a", "customer_id_b").alias("customer_id2"))
        .agg(F.min(F.struct(F.col("edits").alias("email_edits"), "name_edits")).alias("least"))
        .select("customer_id1", "customer_id2", "least.*")
    )


def duplicate_names(t: Tables) -> DataFrame:
    """table_name, name, row_count for names held by two or more rows of one table
    (exact text; NULL names ignored). Reports that group by name merge these rows."""
    sources = [
        ("customers", t.customers, "name"),
        ("suppliers", t.suppliers, "supplier_name"),
        ("products", t.products, "product_name"),
        ("categories", t.categories, "category_name"),
    ]
    names = reduce(
        DataFrame.unionAll,
        [df.select(F.lit(table).alias("table_name"), F.col(col).alias("name")) for table, df, col in sources],
    )
    return (
        names.where(F.col("name").isNotNull())
        .groupBy("table_name", "name")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") >= 2)
    )


CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT customer_id, name, registration_date FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = c.customer_id)
"""

CUSTOMER_SUMMARY_SQL = """
WITH pay AS (
  SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY ingested_at DESC) = 1),
per_customer AS (
  SELECT customer_id, count(*) AS order_count, sum(total_amount) AS total_spending,
         min(order_date) AS first_order_date, max(order_date) AS last_order_date
  FROM shop_orders GROUP BY 1),
paid AS (
  SELECT o.customer_id, sum(p.amount) AS total_paid
  FROM pay p JOIN shop_orders o ON p.order_id = o.order_id GROUP BY 1)
SELECT c.customer_id, c.name, coalesce(pc.order_count, 0) AS order_count,
       CAST(pc.total_spending AS DECIMAL(20,2)) AS total_spending,
       pc.first_order_date, pc.last_order_date,
       CAST(DATE '2025-06-30' - pc.last_order_date AS INTEGER) AS days_since_last_order,
       CAST(pd.total_paid AS DECIMAL(20,2)) AS total_paid
FROM customers c
LEFT JOIN per_customer pc ON c.customer_id = pc.customer_id
LEFT JOIN paid pd ON c.customer_id = pd.customer_id
"""

COHORT_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
  FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY 1),
sized AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT c.cohort_month,
       CAST((year(a.month) - year(c.cohort_month)) * 12 + month(a.month) - month(c.cohort_month) AS INTEGER)
         AS months_since,
       count(*) AS active_customers, any_value(s.cohort_size) AS cohort_size
FROM active a JOIN cohorts c USING (customer_id) JOIN sized s USING (cohort_month)
GROUP BY 1, 2
"""

CUSTOMER_DUPLICATES_SQL = """
SELECT lower(trim(email)) AS email, count(*) AS customer_count,
       min(customer_id) AS min_customer_id, max(customer_id) AS max_customer_id
FROM customers
WHERE email IS NOT NULL AND lower(trim(email)) <> ''
GROUP BY 1 HAVING count(*) >= 2
"""

DUPLICATE_NAMES_SQL = """
SELECT table_name, name, count(*) AS row_count FROM (
  SELECT 'customers' AS table_name, name FROM customers
  UNION ALL SELECT 'suppliers', supplier_name FROM suppliers
  UNION ALL SELECT 'products', product_name FROM products
  UNION ALL SELECT 'categories', category_name FROM categories)
WHERE name IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 2
"""

SIMILAR_CUSTOMERS_SQL = """
WITH people AS (
  SELECT customer_id, lower(trim(name)) AS name, lower(trim(email)) AS email FROM customers
  WHERE trim(name) <> '' AND trim(email) <> '')
SELECT a.customer_id AS customer_id1, b.customer_id AS customer_id2,
       CAST(levenshtein(a.email, b.email) AS INTEGER) AS email_edits,
       CAST(levenshtein(a.name, b.name) AS INTEGER) AS name_edits
FROM people a JOIN people b ON a.customer_id < b.customer_id
WHERE abs(length(a.email) - length(b.email)) <= 2 AND abs(length(a.name) - length(b.name)) <= 2
  AND levenshtein(a.email, b.email) BETWEEN 1 AND 2 AND levenshtein(a.name, b.name) <= 2
"""
