"""Runnable jobs: one function per report or job, each taking a SparkSession and the
folder that holds the shop's Parquet tables, and returning a DataFrame.

These fix the parameters a scheduled run uses (the as-of dates, price bounds and so on
documented on each job); call the functions in ``tillroll.plans`` directly to choose
others. Jobs that write tables keep them in a folder under the session's shared
checkpoint directory, one per job and input folder, so a rerun replaces its own output.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import conform_rows as _conform_rows
from tillroll.operators import enforce_foreign_keys as _enforce_foreign_keys
from tillroll.operators import line_keys
from tillroll.plans import affinity, approx, batch, catalog, customers, history, inventory, load, mart, models, payments, quality, revenue
from tillroll.schema import ORDERDETAILS, PURCHASE_ORDERS, TABLE_NAMES
from tillroll.session import job_folder
from tillroll.sources import Tables, read_raw, table_path, versioned
from tillroll.sources import scan_table as _scan_table
from tillroll.streaming import feeds


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables.at(spark, data_dir)


# The twenty standard reports.
def customer_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment with its customer's name, sorted by name."""
    return payments.customer_payments(_t(spark, data_dir))


def recent_customers(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Customers registered in the year before ``as_of`` (default: today) or later."""
    return customers.recent_customers(_t(spark, data_dir), as_of=as_of, years=1)


def orders_with_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with each of its payments, or once if unpaid."""
    return payments.orders_with_payments(_t(spark, data_dir))


def products_in_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products listed at 10.00 to 100.00 inclusive."""
    return catalog.products_in_price_range(_t(spark, data_dir), 10, 100)


def product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each categorised product with its category name."""
    return catalog.product_categories(_t(spark, data_dir))


def total_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units in stock over all products, NULL counted as zero."""
    return inventory.total_stock(_t(spark, data_dir))


def stock_value_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock value at list price per category name."""
    return inventory.stock_value_by_category(_t(spark, data_dir))


def annual_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order totals, once per joined line, per category name and year."""
    return revenue.annual_category_revenue(_t(spark, data_dir), "order_total")


def customer_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend, order count and mean order value per customer, highest spend first."""
    return customers.customer_spending(_t(spark, data_dir))


def churn_risk(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Customers whose last order is more than 180 days before ``as_of`` (default: today)."""
    return customers.churn_risk(_t(spark, data_dir), as_of=as_of, days=180)


def reorder_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units needed to bring each product up to 60 in stock."""
    return inventory.reorder_quantities(_t(spark, data_dir), target=60)


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line pairs of one order per (lower id's name, higher id's name)."""
    return affinity.product_pairs(_t(spark, data_dir))


def stock_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock against a reorder point of 70 (daily sales taken as 10)."""
    return inventory.stock_status(_t(spark, data_dir), daily_sales=10, reorder_point=70)


def supplier_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold at current list price per supplier and category name."""
    return revenue.supplier_revenue(_t(spark, data_dir), "list_price")


def co_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 10 rows of co-buying name pairs crossed with product names."""
    return affinity.co_buyers(_t(spark, data_dir), shared_only=False, limit=10)


def category_sales_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category name's share of all order totals, highest first."""
    return revenue.category_sales_share(_t(spark, data_dir), "order_total")


def payment_method_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments per exact method value."""
    return payments.payment_method_usage(_t(spark, data_dir))


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue at the price paid per product and category name."""
    return revenue.product_sales(_t(spark, data_dir))


def cheapest_product_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppliers of the products at the lowest list price."""
    return catalog.cheapest_product_suppliers(_t(spark, data_dir))


def top_revenue_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category name with the most order value."""
    return revenue.top_revenue_category(_t(spark, data_dir), "order_total")


# Corrected variants of the standard reports.
def annual_category_revenue_paid_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue at the price paid per category name and year."""
    return revenue.annual_category_revenue(_t(spark, data_dir), "paid_price")


def supplier_revenue_paid_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue at the price paid per supplier and category name."""
    return revenue.supplier_revenue(_t(spark, data_dir), "paid_price")


def category_sales_share_paid_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category name's share of revenue at the price paid."""
    return revenue.category_sales_share(_t(spark, data_dir), "paid_price")


def top_revenue_category_paid_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category name with the most revenue at the price paid."""
    return revenue.top_revenue_category(_t(spark, data_dir), "paid_price")


def co_buyers_shared_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 10 (customer, customer, shared product) triples, lower id first."""
    return affinity.co_buyers(_t(spark, data_dir), shared_only=True, limit=10)


def payment_method_usage_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments per method, ignoring case and surrounding white space."""
    return payments.payment_method_usage_ci(_t(spark, data_dir))


# Data quality and further analytics.
def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers no order refers to."""
    return customers.customers_without_orders(_t(spark, data_dir))


def unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders no payment refers to."""
    return payments.unpaid_orders(_t(spark, data_dir))


def duplicate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names held by more than one row of a table."""
    return customers.duplicate_names(_t(spark, data_dir))


def category_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product count and list price range and mean per category."""
    return catalog.category_price_stats(_t(spark, data_dir))


def order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's total against its lines and payments, with the balance due."""
    return payments.order_reconciliation(_t(spark, data_dir))


def customer_summary(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """One profile row per customer, recency measured to ``as_of`` (default: today)."""
    return customers.customer_summary(_t(spark, data_dir), as_of=as_of)


def monthly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units and orders per category and month."""
    return revenue.monthly_category_revenue(_t(spark, data_dir))


def daily_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, revenue and lines per product and order day."""
    return revenue.daily_product_sales(_t(spark, data_dir))


def stock_cover_days(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Days of cover from the 90 days of sales before ``as_of`` (default: today), lead time 14 days."""
    return inventory.stock_cover_days(_t(spark, data_dir), as_of=as_of, window=90, lead_time=14)


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products, stock, units sold and revenue per supplier."""
    return inventory.supplier_scorecard(_t(spark, data_dir))


def payment_method_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments and amount per payment year and normalized method."""
    return payments.payment_method_by_year(_t(spark, data_dir))


def price_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and how far the price paid differs from the list price."""
    return catalog.price_deviation(_t(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best-selling products of each category."""
    return revenue.top_products_per_category(_t(spark, data_dir), k=5)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customers per first-order month cohort and month since."""
    return customers.cohort_retention(_t(spark, data_dir))


def late_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments received more than 30 days after their order."""
    return payments.late_payments(_t(spark, data_dir), days=30)


def customer_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer records sharing a normalized email address."""
    return customers.customer_duplicates(_t(spark, data_dir))


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of customers whose names and emails differ by a typing error or two."""
    return customers.similar_customers(_t(spark, data_dir))


def category_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change of revenue at the price paid per category name."""
    return revenue.category_year_growth(_t(spark, data_dir))


# Approximate and mined results.
def approx_distinct_buyers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers per product."""
    return approx.approx_distinct_buyers_per_product(_t(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile order totals per year."""
    return approx.approx_order_value_quantiles(_t(spark, data_dir))


def approx_frequent_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs in at least 0.2% of baskets (tolerance 0.05%)."""
    return affinity.approx_frequent_product_pairs(_t(spark, data_dir), s=0.002, e=0.0005)


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Itemsets in at least max(2, 0.1% of) baskets."""
    return affinity.frequent_itemsets(_t(spark, data_dir))


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules from the frequent itemsets with confidence of at least 0.3."""
    return affinity.association_rules(_t(spark, data_dir))


def product_bundle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products linked by sharing at least 5 baskets, grouped into components."""
    return affinity.product_bundle_components(_t(spark, data_dir), min_baskets=5)


# Loading and access.
def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The products table as stored, with its declared schema."""
    return _scan_table(spark, data_dir, "products")


def conform_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows of all seven tables that break NOT NULL or length rules."""
    frames = {name: read_raw(spark, data_dir, name) for name in TABLE_NAMES}
    return _conform_rows(frames)


def assign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense keys for order lines in arrival order."""
    return line_keys(read_raw(spark, data_dir, "orderdetails"))


def enforce_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows whose foreign key names no parent row."""
    frames = {name: read_raw(spark, data_dir, name) for name in TABLE_NAMES}
    return _enforce_foreign_keys(frames)


def rebuild_dataset(spark: SparkSession, data_dir: str, database: str = "shop") -> DataFrame:
    """Rebuild the typed tables into this job's folder and register them in ``database``;
    returns the per-table counts."""
    target = f"{job_folder(spark, 'rebuild_dataset', data_dir)}/tables"
    status = load.rebuild_dataset(spark, data_dir, target, database)
    return status.select("table_name", "rows_read", "rows_rejected", "rows_duplicate", "rows_written")


def run_sql(spark: SparkSession, data_dir: str, sql: str = batch.ORDERS_BY_YEAR_SQL, args: dict | None = None) -> DataFrame:
    """Any SQL over the tables (default: orders and revenue per order year)."""
    return batch.run_sql(spark, _t(spark, data_dir), sql, args)


def run_reports(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """The twenty standard reports as one batch as of ``as_of`` (default: today), with status rows."""
    out = f"{job_folder(spark, 'run_reports', data_dir)}/reports"
    return batch.run_reports(spark, _t(spark, data_dir), out, as_of=as_of)


def rebuild_and_report(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Rebuild the typed tables, then run the report batch on them as of ``as_of`` (default: today)."""
    return batch.rebuild_and_report(spark, data_dir, job_folder(spark, "rebuild_and_report", data_dir), as_of)


# Streaming jobs: each processes the whole feed available now and returns the table it
# maintains. A rerun resumes from its checkpoint and finds nothing new.
def _stream_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    return job_folder(spark, job, data_dir)


def stream_ingest_orderdetails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines loaded from the feed, each line once."""
    root = _stream_folder(spark, "stream_ingest_orderdetails", data_dir)
    feeds.run_ingest_orderdetails(spark, table_path(data_dir, "orderdetails"), f"{root}/table", f"{root}/checkpoint")
    return spark.read.schema(ORDERDETAILS.raw_struct).parquet(f"{root}/table")


def stream_payments_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest version of every payment, kept from the feed."""
    root = _stream_folder(spark, "stream_payments_upsert", data_dir)
    feeds.run_payments_upsert(spark, table_path(data_dir, "payments"), f"{root}/table", f"{root}/checkpoint")
    return feeds.read_payments(spark, f"{root}/table")


def stream_validate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantined payments of the feed, with their reasons."""
    root = _stream_folder(spark, "stream_validate_payments", data_dir)
    feeds.run_validate_payments(
        spark,
        table_path(data_dir, "payments"),
        read_raw(spark, data_dir, "shop_orders"),
        f"{root}/valid",
        f"{root}/quarantine",
        f"{root}/checkpoint",
    )
    return spark.read.schema(feeds.QUARANTINE).parquet(f"{root}/quarantine")


def stream_daily_revenue_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue from the line feed, split into on-time and late lines."""
    root = _stream_folder(spark, "stream_daily_revenue_late", data_dir)
    feeds.run_daily_revenue_late(
        spark,
        table_path(data_dir, "orderdetails"),
        read_raw(spark, data_dir, "shop_orders"),
        f"{root}/table",
        f"{root}/checkpoint",
    )
    return versioned.read_current(spark, f"{root}/table")


def stream_payment_method_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments per normalized method over the feed, corrections moving payments."""
    root = _stream_folder(spark, "stream_payment_method_usage", data_dir)
    feeds.run_payment_method_usage(spark, table_path(data_dir, "payments"), f"{root}/table", f"{root}/checkpoint")
    return feeds.read_method_counts(spark, f"{root}/table")


# Models.
def churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on customers outside the seeded 20% hold-out, save the model, score all."""
    model_path = f"{job_folder(spark, 'churn_model', data_dir)}/model"
    return models.churn_model(_t(spark, data_dir), cutoff="2024-07-01", horizon=180, model_path=model_path)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four recency, frequency and spend segments by k-means."""
    return models.customer_segments(_t(spark, data_dir), k=4)


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """28 days of daily units per product from the last two years."""
    return models.demand_forecast(_t(spark, data_dir), horizon=28)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 10 unbought products per customer, popular ones of the categories they buy from."""
    return models.product_recommendations(_t(spark, data_dir), k=10)


def reorder_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units to order per product so stock covers 14 days of forecast demand."""
    t = _t(spark, data_dir)
    return models.reorder_plan(t, models.demand_forecast(t, horizon=28), lead_time=14)


def basket_size_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basket counts, sizes and values per order month."""
    return revenue.basket_size_by_month(_t(spark, data_dir))


def monthly_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value ordered against value paid per order month."""
    return payments.monthly_collections(_t(spark, data_dir))


def payment_delay_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from order to payment per method, with payments over 30 days late."""
    return payments.payment_delay_by_method(_t(spark, data_dir), late_after=30)


def receivables_aging(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """What each customer owes, by age of the unpaid orders at ``as_of`` (default: today)."""
    return payments.receivables_aging(_t(spark, data_dir), as_of=as_of)


def supplier_delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from purchase order to delivery per supplier."""
    purchases = spark.read.schema(PURCHASE_ORDERS.raw_struct).parquet(table_path(data_dir, "purchase_orders"))
    return inventory.supplier_delivery_delays(_t(spark, data_dir).suppliers, purchases)


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, distinct, orphaned, smallest and largest values of every raw column."""
    return quality.profile_tables({name: read_raw(spark, data_dir, name) for name in TABLE_NAMES})


def merge_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who registered more than once merged into one record, with their orders."""
    out = f"{job_folder(spark, 'merge_duplicate_customers', data_dir)}/{uuid.uuid4().hex}"
    return quality.merge_duplicate_customers(_t(spark, data_dir), out)


def sales_mart(spark: SparkSession, data_dir: str, cutoff: str = "2024-01-01 00:00:00") -> DataFrame:
    """The wide sales table: lines that arrived before ``cutoff``, refreshed with the rest."""
    t, path = _t(spark, data_dir), f"{job_folder(spark, 'sales_mart', data_dir)}/{uuid.uuid4().hex}"
    early = F.col("ingested_at") < F.lit(cutoff).cast("timestamp_ntz")
    mart.create_sales_mart(t, t.orderdetails.where(early), path)
    mart.refresh_sales_mart(t, t.orderdetails.where(~early), path)
    return mart.read_sales_mart(t, path)


def refresh_changed_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide sales table after customers, products and suppliers were renamed."""
    t, path = _t(spark, data_dir), f"{job_folder(spark, 'refresh_changed_names', data_dir)}/{uuid.uuid4().hex}"
    mart.create_sales_mart(t, t.orderdetails, path)
    later = Tables.of(**{name: read_raw(spark, data_dir, name, f"{name}_later") for name in ("customers", "products", "suppliers")})
    mart.refresh_changed_names(t, later, path)
    return mart.read_sales_mart(t, path)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue at the price paid per supplier, category and product, with subtotals."""
    return revenue.revenue_rollup(_t(spark, data_dir))


def price_before_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line with what its product was last sold for before that day."""
    return history.price_before_sale(_t(spark, data_dir))


def sales_during_restocking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold of a product while a purchase order for it was open."""
    purchases = spark.read.schema(PURCHASE_ORDERS.raw_struct).parquet(table_path(data_dir, "purchase_orders"))
    return history.sales_during_restocking(_t(spark, data_dir), purchases)


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's events as visits, with their length and purchases."""
    return history.user_sessions(spark.read.parquet(table_path(data_dir, "events")))


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of a product's name, price, category and supplier over two extracts."""
    root = f"{job_folder(spark, 'product_history', data_dir)}/{uuid.uuid4().hex}"
    for day, extract in (("2025-01-01", "products"), ("2025-01-02", "products_later")):
        history.update_product_history(read_raw(spark, data_dir, "products", extract), dt.date.fromisoformat(day), root)
    return history.read_product_history(spark, root)


def customer_lifetime_value(spark: SparkSession, data_dir: str, cutoff: str = "2024-01-01") -> DataFrame:
    """Expected spend and churn of every customer in the year from ``cutoff``."""
    return models.customer_lifetime_value(_t(spark, data_dir), cutoff)


def next_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that at least one customer in fifty bought one after another."""
    return history.next_purchases(_t(spark, data_dir))
