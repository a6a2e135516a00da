"""Physical plans of the reports: built-in expressions only (no Python UDF), and no
nested-loop or cartesian join except the co-buyer report's bounded one."""

import contextlib
import io
import os
import re

import pytest

from tillroll import jobs
from tillroll.operators import dedup
from tillroll.plans import mart
from tillroll.sources import Tables

from locations import data_root

REPORTS = [
    "customer_payments", "recent_customers", "orders_with_payments", "products_in_price_range",
    "product_categories", "total_stock", "stock_value_by_category", "annual_category_revenue",
    "customer_spending", "churn_risk", "reorder_quantities", "product_pairs", "stock_status",
    "supplier_revenue", "category_sales_share", "payment_method_usage", "product_sales",
    "cheapest_product_suppliers", "top_revenue_category", "annual_category_revenue_paid_price",
    "supplier_revenue_paid_price", "category_sales_share_paid_price", "top_revenue_category_paid_price",
    "payment_method_usage_ci", "customers_without_orders", "unpaid_orders", "duplicate_names",
    "category_price_stats", "order_reconciliation", "customer_summary", "monthly_category_revenue",
    "daily_product_sales", "stock_cover_days", "supplier_scorecard", "payment_method_by_year",
    "price_deviation", "top_products_per_category", "cohort_retention", "late_payments",
    "customer_duplicates", "similar_customers", "category_year_growth", "approx_distinct_buyers_per_product",
    "approx_order_value_quantiles", "approx_frequent_product_pairs", "basket_size_by_month",
    "monthly_collections", "payment_delay_by_method",
    "co_buyers", "co_buyers_shared_only",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_report_plan_stays_in_the_jvm(spark, name):
    text = plan_text(getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001")))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in text
    assert "CartesianProduct" not in text
    if name != "co_buyers":
        assert "BroadcastNestedLoopJoin" not in text


def test_filters_reach_the_scan(spark):
    text = plan_text(jobs.products_in_price_range(spark, os.path.join(data_root(), "sf0.001")))
    assert "GreaterThanOrEqual(price,10.00)" in text and "LessThanOrEqual(price,100.00)" in text
    assert "ReadSchema: struct<product_name:string,price:decimal(10,2)>" in text


def test_scans_read_only_needed_columns(spark):
    text = plan_text(jobs.product_sales(spark, os.path.join(data_root(), "sf0.001")))
    assert "ReadSchema: struct<product_id:bigint,quantity:int,price_at_purchase:decimal(10,2)>" in text
    assert "ingested_at" not in text and "order_detail_id" not in text


def test_buyers_are_counted_in_sketches_that_start_small(spark):
    text = plan_text(jobs.approx_distinct_buyers_per_product(spark, os.path.join(data_root(), "sf0.001")))
    assert "hll_sketch_agg" in text and "approx_count_distinct" not in text


@pytest.mark.parametrize("name", ["basket_size_by_month", "revenue_rollup"])
def test_more_lines_take_more_tasks(spark, monkeypatch, name):
    folder = os.path.join(data_root(), "sf0.001")
    monkeypatch.setattr(dedup, "ROWS_PER_TASK", 100)
    lines = spark.read.parquet(f"{folder}/orderdetails.parquet")
    tasks = int(re.search(r"hashpartitioning\(order_id#\w+, (\d+)\), REPARTITION_BY_NUM", plan_text(getattr(jobs, name)(spark, folder)))[1])
    assert lines.where("order_id IS NOT NULL").count() <= 100 * tasks <= lines.count() + 100


def test_order_lines_are_shuffled_once_to_meet_their_orders(spark):
    t = Tables.at(spark, os.path.join(data_root(), "sf0.001"))
    text = plan_text(mart.wide_lines(t, t.orderdetails))
    assert "hashpartitioning(order_id" in text and "hashpartitioning(order_detail_id" not in text
