"""Batch jobs: free SQL over the tables, the twenty reports as one run, and the
whole rebuild-then-report job.

``run_reports`` fixes a single as-of date for the batch, writes every report to its
own folder (replacing earlier output), records a failing report and carries on. The
reports are independent Spark jobs, so a few run at once from driver threads and
share the executors.
"""

from __future__ import annotations

import datetime as dt
import traceback
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.plans import affinity, catalog, customers, inventory, load, payments, revenue
from tillroll.schema import TABLE_NAMES
from tillroll.sources import Tables

Report = Callable[[Tables, dt.date], DataFrame]

# The twenty standard reports in batch order, with default parameters.
REPORTS: dict[str, Report] = {
    "customer_payments": lambda t, d: payments.customer_payments(t),
    "recent_customers": lambda t, d: customers.recent_customers(t, d),
    "orders_with_payments": lambda t, d: payments.orders_with_payments(t),
    "products_in_price_range": lambda t, d: catalog.products_in_price_range(t),
    "product_categories": lambda t, d: catalog.product_categories(t),
    "total_stock": lambda t, d: inventory.total_stock(t),
    "stock_value_by_category": lambda t, d: inventory.stock_value_by_category(t),
    "annual_category_revenue": lambda t, d: revenue.annual_category_revenue(t),
    "customer_spending": lambda t, d: customers.customer_spending(t),
    "churn_risk": lambda t, d: customers.churn_risk(t, d),
    "reorder_quantities": lambda t, d: inventory.reorder_quantities(t),
    "product_pairs": lambda t, d: affinity.product_pairs(t),
    "stock_status": lambda t, d: inventory.stock_status(t),
    "supplier_revenue": lambda t, d: revenue.supplier_revenue(t),
    "co_buyers": lambda t, d: affinity.co_buyers(t),
    "category_sales_share": lambda t, d: revenue.category_sales_share(t),
    "payment_method_usage": lambda t, d: payments.payment_method_usage(t),
    "product_sales": lambda t, d: revenue.product_sales(t),
    "cheapest_product_suppliers": lambda t, d: catalog.cheapest_product_suppliers(t),
    "top_revenue_category": lambda t, d: revenue.top_revenue_category(t),
}

# Reports with the most stages, started first in a batch.
HEAVY_REPORTS = ("co_buyers", "product_pairs", "category_sales_share", "annual_category_revenue", "customer_payments")

REPORT_STATUS_SCHEMA = T.StructType(
    [
        T.StructField("report_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)


def run_sql(spark: SparkSession, tables: Tables, sql: str, args: dict | None = None) -> DataFrame:
    """Run caller-supplied SQL (Spark's dialect) with the seven tables registered as
    temporary views under their names. ``args`` binds named parameters such as
    ``:as_of``."""
    for name in TABLE_NAMES:
        tables.get(name).createOrReplaceTempView(name)
    return spark.sql(sql, args=args) if args else spark.sql(sql)


# An example of free SQL: orders and revenue per order year.
ORDERS_BY_YEAR_SQL = """
SELECT year(order_date) AS year, count(*) AS orders, sum(total_amount) AS revenue
FROM shop_orders
GROUP BY year(order_date)
ORDER BY year
"""


def _run_one(t: Tables, name: str, report: Report, as_of: dt.date, out: str) -> tuple:
    path = f"{out.rstrip('/')}/{name}"
    try:
        rows = Observation(f"report_{name}_{uuid.uuid4().hex}")
        report(t, as_of).observe(rows, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(path)
        return (name, rows.get["n"], None)
    except Exception as exc:
        return (name, None, "".join(traceback.format_exception_only(type(exc), exc)).strip())


def run_reports(
    spark: SparkSession,
    t: Tables,
    out: str,
    names: list[str] | None = None,
    as_of: dt.date | str | None = None,
    parallelism: int = 8,
) -> DataFrame:
    """Run the named reports (all twenty by default) with one as-of date, write each to
    ``out/<name>`` and return report_name, row_count, error in report order."""
    if as_of is None:
        as_of = dt.date.today()
    elif isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    chosen = list(names) if names is not None else list(REPORTS)
    unknown = [n for n in chosen if n not in REPORTS]
    if unknown:
        raise KeyError(f"unknown reports: {unknown}")
    # The batch takes as long as its slowest report, so the heaviest start first; the
    # status rows keep report order.
    order = sorted(chosen, key=lambda n: (n not in HEAVY_REPORTS, chosen.index(n)))
    t = t.for_batch()
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = {n: pool.submit(_run_one, t, n, REPORTS[n], as_of, out) for n in order}
        rows = [futures[n].result() for n in chosen]
    return spark.createDataFrame(rows, REPORT_STATUS_SCHEMA)


STAGE_SCHEMA = T.StructType(
    [
        T.StructField("stage", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)


def rebuild_and_report(
    spark: SparkSession, raw_root: str, work_root: str, as_of: dt.date | str | None = None, database: str | None = "shop_reported"
) -> DataFrame:
    """Rebuild the target tables from the raw extracts, then run all reports on the
    rebuilt tables. Reports start only after every table is written. Returns stage,
    name, row_count, error: one 'load' row per table and one 'report' row per report.
    Both stages replace their own output, so a rerun after a stop gives the same rows."""
    root = work_root.rstrip("/")
    loads = load.rebuild_dataset(spark, raw_root, f"{root}/tables", database).collect()
    rows = [("load", r["table_name"], r["rows_written"], r["error"]) for r in loads]
    if all(r["error"] is None for r in loads):
        reports = run_reports(spark, Tables.at(spark, f"{root}/tables"), f"{root}/reports", as_of=as_of).collect()
        rows += [("report", r["report_name"], r["row_count"], r["error"]) for r in reports]
    else:
        rows += [("report", n, None, "skipped: the load stage failed") for n in REPORTS]
    return spark.createDataFrame(rows, STAGE_SCHEMA)
