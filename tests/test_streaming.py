"""Streaming jobs: the feed arrives as several files; each job is stopped after part of
the feed and restarted, and its final table must equal the batch answer over the whole
feed, with nothing lost or repeated."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tillroll.functions import line_revenue, normalized_text
from tillroll.operators import latest_payments, unique_lines
from tillroll.schema import ORDERDETAILS, PAYMENTS, SHOP_ORDERS
from tillroll.sources import read_raw, versioned
from tillroll.streaming import feeds

from locations import data_dir

PARTS = 4


def _split_feed(name: str, dest) -> list[str]:
    """Write the odd copy of a table as PARTS files in arrival (file) order."""
    table = pq.read_table(os.path.join(data_dir("odd"), f"{name}.parquet"))
    step = -(-table.num_rows // PARTS)
    paths = []
    for i in range(PARTS):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


@pytest.fixture
def feed_dir(tmp_path):
    staging = tmp_path / "staging"
    feed = tmp_path / "feed"
    staging.mkdir()
    feed.mkdir()
    return staging, feed


def _arrive(paths, feed, upto):
    for p in paths[:upto]:
        target = os.path.join(feed, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _odd(spark, name):
    return read_raw(spark, data_dir("odd"), name)


def test_ingest_orderdetails_restart(spark, feed_dir, tmp_path):
    staging, feed = feed_dir
    paths = _split_feed("orderdetails", staging)
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    _arrive(paths, feed, 2)
    feeds.run_ingest_orderdetails(spark, str(feed), table, ckpt, max_files=1)
    _arrive(paths, feed, PARTS)
    feeds.run_ingest_orderdetails(spark, str(feed), table, ckpt, max_files=1)
    feeds.run_ingest_orderdetails(spark, str(feed), table, ckpt, max_files=1)
    got = spark.read.schema(ORDERDETAILS.raw_struct).parquet(table)
    assert got.count() == got.select("order_detail_id").distinct().count()
    assert _rows(got.select("order_detail_id")) == _rows(unique_lines(_odd(spark, "orderdetails")).select("order_detail_id"))


def test_payments_upsert_restart(spark, feed_dir, tmp_path):
    staging, feed = feed_dir
    paths = _split_feed("payments", staging)
    root, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    _arrive(paths, feed, 1)
    feeds.run_payments_upsert(spark, str(feed), root, ckpt, max_files=1, compact_every=0)
    _arrive(paths, feed, PARTS)
    feeds.run_payments_upsert(spark, str(feed), root, ckpt, max_files=1, compact_every=2)
    got = feeds.read_payments(spark, root).select(*PAYMENTS.raw_columns)
    assert _rows(got) == _rows(latest_payments(_odd(spark, "payments")).select(*PAYMENTS.raw_columns))


def test_validate_payments_restart(spark, feed_dir, tmp_path):
    staging, feed = feed_dir
    paths = _split_feed("payments", staging)
    orders = _odd(spark, "shop_orders")
    valid, quarantine, ckpt = (str(tmp_path / x) for x in ("valid", "quarantine", "ckpt"))
    _arrive(paths, feed, 3)
    feeds.run_validate_payments(spark, str(feed), orders, valid, quarantine, ckpt, max_files=1)
    _arrive(paths, feed, PARTS)
    feeds.run_validate_payments(spark, str(feed), orders, valid, quarantine, ckpt, max_files=1)
    pays = _odd(spark, "payments")
    known = orders.select("order_id")
    reason = (
        F.when(F.length("payment_method") > 50, "too_long:payment_method")
        .when(F.col("order_id").isNotNull() & F.col("_hit").isNull(), "orphan:order_id")
    )
    flagged = pays.join(known.withColumn("_hit", F.lit(1)), "order_id", "left").withColumn("reason", reason)
    want = flagged.where("reason IS NOT NULL").select("payment_id", "ingested_at", "reason")
    got = spark.read.parquet(quarantine).select("payment_id", "ingested_at", "reason")
    assert _rows(got) == _rows(want)
    assert spark.read.parquet(valid).count() + got.count() == pays.count()


def test_daily_revenue_late_restart(spark, feed_dir, tmp_path):
    staging, feed = feed_dir
    paths = _split_feed("orderdetails", staging)
    orders = _odd(spark, "shop_orders")
    root, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    _arrive(paths, feed, 2)
    feeds.run_daily_revenue_late(spark, str(feed), orders, root, ckpt, max_files=1)
    _arrive(paths, feed, PARTS)
    feeds.run_daily_revenue_late(spark, str(feed), orders, root, ckpt, max_files=1)
    lines = unique_lines(_odd(spark, "orderdetails")).join(
        orders.where("order_date IS NOT NULL").select("order_id", "order_date"), "order_id"
    )
    late = F.col("ingested_at") >= F.col("order_date").cast("timestamp_ntz") + F.expr("INTERVAL 7 DAYS")
    want = lines.groupBy("order_date").agg(
        F.coalesce(F.sum(F.when(~late, line_revenue())), F.lit(0)).cast("decimal(31,2)"),
        F.coalesce(F.sum(F.when(late, line_revenue())), F.lit(0)).cast("decimal(31,2)"),
        F.count(F.lit(1)),
    )
    assert _rows(versioned.read_current(spark, root)) == _rows(want)


def test_payment_method_usage_restart(spark, feed_dir, tmp_path):
    staging, feed = feed_dir
    paths = _split_feed("payments", staging)
    root, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    _arrive(paths, feed, 2)
    feeds.run_payment_method_usage(spark, str(feed), root, ckpt, max_files=1)
    _arrive(paths, feed, PARTS)
    feeds.run_payment_method_usage(spark, str(feed), root, ckpt, max_files=1)
    want = (
        latest_payments(_odd(spark, "payments"))
        .groupBy(normalized_text("payment_method").alias("m"))
        .agg(F.count(F.lit(1)))
    )
    assert _rows(feeds.read_method_counts(spark, root)) == _rows(want)


def test_new_checkpoint_over_the_same_table_loses_nothing(spark, tmp_path):
    rows = lambda keys, hour: spark.createDataFrame(
        [(k, 1, None, "Cash", None, dt.datetime(2024, 1, 1, hour)) for k in keys], PAYMENTS.raw_struct
    )
    feed, table = str(tmp_path / "feed"), str(tmp_path / "table")
    rows([1, 2], 1).coalesce(1).write.parquet(feed)
    feeds.run_payments_upsert(spark, feed, table, str(tmp_path / "first"))
    rows([2, 3], 2).coalesce(1).write.mode("append").parquet(feed)
    feeds.run_payments_upsert(spark, feed, table, str(tmp_path / "second"))
    found = {r.payment_id: r.ingested_at.hour for r in feeds.read_payments(spark, table).collect()}
    assert found == {1: 1, 2: 2, 3: 2}


def test_feed_without_invalid_or_any_rows(spark, tmp_path):
    # Payments made up for the test: one valid row, then no row at all.
    orders = spark.createDataFrame([(1, 1, None, None)], SHOP_ORDERS.raw_struct)
    one = [(1, 1, None, "Cash", None, dt.datetime(2024, 1, 1))]
    for name, rows in (("clean", one), ("empty", [])):
        feed, out = str(tmp_path / name), str(tmp_path / f"{name}-out")
        spark.createDataFrame(rows, PAYMENTS.raw_struct).coalesce(1).write.parquet(feed)
        feeds.run_validate_payments(spark, feed, orders, f"{out}/valid", f"{out}/quarantine", f"{out}/checkpoint")
        assert spark.read.schema(feeds.QUARANTINE).parquet(f"{out}/quarantine").count() == 0
        feeds.run_payments_upsert(spark, feed, f"{out}/table", f"{out}/upsert")
        assert feeds.read_payments(spark, f"{out}/table").count() == len(rows)
