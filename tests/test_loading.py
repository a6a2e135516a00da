"""Loading: schema checks, surrogate keys, foreign keys, the rebuild job, appends, merges
and the report batch."""

import datetime as dt
import os
from decimal import Decimal as D

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tillroll.operators import assign_keys, conform_rows, enforce_foreign_keys, line_keys, split_conforming
from tillroll.plans import batch, load, revenue
from tillroll.schema import CUSTOMERS, PAYMENTS, SPECS, TABLE_NAMES
from tillroll.sources import SchemaMismatch, Tables, read_raw, scan_table, versioned

from locations import data_dir, data_root
from bakery import bakery, frames

ARRIVED = dt.datetime(2024, 6, 1)


def test_conform_rows_reasons_and_split(spark):
    rows = bakery()
    rows["customers"] += [
        (11, None, None, None, None, None),
        (12, "x" * 101, None, None, None, None),
        (13, "Made Up", None, "0" * 16, "a" * 300, None),
    ]
    f = frames(spark, rows)
    got = {(r[0], r[1], r[2]) for r in conform_rows(f).collect()}
    assert got == {("customers", 11, "null:name"), ("customers", 12, "too_long:name"), ("customers", 13, "too_long:phone")}
    kept, rejected = split_conforming(f["customers"], CUSTOMERS)
    assert kept.count() + rejected.count() == f["customers"].count()


def test_assign_keys_independent_of_partitioning(spark):
    data = [(i, ARRIVED + dt.timedelta(seconds=(i * 7919) % 1000)) for i in range(1, 2001)]
    df = spark.createDataFrame(data, "order_detail_id long, ingested_at timestamp_ntz")
    one = {r[0]: r[1] for r in assign_keys(df.coalesce(1), "k", ["ingested_at", "order_detail_id"]).select("order_detail_id", "k").collect()}
    many = {r[0]: r[1] for r in assign_keys(df.repartition(8), "k", ["ingested_at", "order_detail_id"], partitions=5).select("order_detail_id", "k").collect()}
    assert one == many
    assert sorted(one.values()) == list(range(1, 2001))
    expected = [i for i, _ in sorted(data, key=lambda x: (x[1], x[0]))]
    assert [i for i, _ in sorted(one.items(), key=lambda kv: kv[1])] == expected


def test_line_keys_give_replays_one_key(spark):
    lines = frames(spark, bakery())["orderdetails"]
    keys = {r[0]: r[1] for r in line_keys(lines).collect()}
    assert keys == {6: 1, 7: 2, 1: 3, 2: 4, 3: 5, 4: 6, 5: 7, 8: 8, 9: 9, 10: 10, 11: 11}


def test_enforce_foreign_keys(spark):
    got = sorted(tuple(r) for r in enforce_foreign_keys(frames(spark, bakery())).collect())
    assert got == [
        ("orderdetails", 11, "order_id", 999), ("products", 15, "category_id", 99), ("products", 15, "supplier_id", 77),
        ("shop_orders", 106, "customer_id", 99),
    ]


def test_scan_table_rejects_changed_types(spark, tmp_path):
    path = tmp_path / "products.parquet"
    pq.write_table(pa.table({"product_id": pa.array([1], pa.int32()), "product_name": ["x"], "category_id": pa.array([1], pa.int64()),
                             "price": pa.array([D("1.00")], pa.decimal128(10, 2)), "stock_quantity": pa.array([1], pa.int32()),
                             "supplier_id": pa.array([1], pa.int64())}), path)
    with pytest.raises(SchemaMismatch):
        scan_table(spark, str(tmp_path), "products")


def _snapshot(spark, root):
    return {name: sorted(map(tuple, spark.read.parquet(f"{root}/{name}.parquet").collect()), key=repr) for name in TABLE_NAMES}


def test_rebuild_counts_and_rerun(spark, tmp_path):
    raw = data_dir("odd")
    target = str(tmp_path / "tables")
    first = {r["table_name"]: r for r in load.rebuild_dataset(spark, raw, target).collect()}
    for name in TABLE_NAMES:
        r = first[name]
        assert r["error"] is None
        assert r["rows_read"] == read_raw(spark, raw, name).count()
        assert r["rows_read"] == r["rows_rejected"] + r["rows_duplicate"] + r["rows_written"]
        written = spark.read.parquet(f"{target}/{name}.parquet")
        assert written.columns == SPECS[name].target_columns
        assert written.count() == written.select(SPECS[name].key).distinct().count()
    # Children of rejected or missing parents are rejected too.
    orders = spark.read.parquet(f"{target}/shop_orders.parquet").select("order_id")
    lines = spark.read.parquet(f"{target}/orderdetails.parquet")
    assert lines.where(F.col("order_id").isNotNull()).join(orders, "order_id", "left_anti").count() == 0
    before = _snapshot(spark, target)
    load.rebuild_dataset(spark, raw, target).collect()
    assert _snapshot(spark, target) == before
    assert spark.table("shop.products").count() == first["products"]["rows_written"]


def test_rebuild_records_failure_and_skips_dependants(spark, tmp_path):
    raw = tmp_path / "raw"
    raw.mkdir()
    src = os.path.join(data_root(), "sf0.001")
    for name in TABLE_NAMES:
        table = pq.read_table(os.path.join(src, f"{name}.parquet"))
        if name == "customers":
            table = table.set_column(0, "customer_id", table.column(0).cast(pa.int32()))
        pq.write_table(table, raw / f"{name}.parquet")
    status = {r["table_name"]: r for r in load.rebuild_dataset(spark, str(raw), str(tmp_path / "t"), database=None).collect()}
    assert "customer_id" in status["customers"]["error"]
    for name in ("shop_orders", "orderdetails", "payments"):
        assert status[name]["error"].startswith("skipped")
    for name in ("categories", "suppliers", "products"):
        assert status[name]["error"] is None


def _payments(spark, rows):
    return spark.createDataFrame(rows, PAYMENTS.raw_struct)


def test_append_is_idempotent(spark, tmp_path):
    f = frames(spark, bakery())
    table = str(tmp_path / "payments")
    f["payments"].where("payment_id in (1, 4)").select(*PAYMENTS.target_columns).write.parquet(table)
    batch_rows = [
        (4, 103, None, "Cash", D("9.00"), ARRIVED),  # key already stored
        (11, 100, None, "Cash", D("1.00"), ARRIVED),
        (11, 100, None, "Cash", D("2.00"), ARRIVED + dt.timedelta(hours=1)),  # later copy of a new key
        (12, 999, None, "Cash", D("1.00"), ARRIVED),  # orphan
        (13, None, None, "x" * 51, D("1.00"), ARRIVED),  # too long
        (14, None, None, None, D("1.00"), ARRIVED),
    ]
    first = load.append_valid_rows(spark, table, _payments(spark, batch_rows), f["shop_orders"]).first()
    assert (first["rows_in_batch"], first["rows_added"], first["rows_skipped"]) == (6, 2, 4)
    second = load.append_valid_rows(spark, table, _payments(spark, batch_rows), f["shop_orders"]).first()
    assert second["rows_added"] == 0
    stored = {r["payment_id"]: r["amount"] for r in spark.read.parquet(table).collect()}
    assert set(stored) == {1, 4, 11, 14} and stored[4] == D("60.00") and stored[11] == D("1.00")


def test_merge_is_idempotent_and_keeps_latest(spark, tmp_path):
    root = str(tmp_path / "payments")
    f = frames(spark, bakery())
    versioned.commit(f["payments"].where("payment_id <> 3"), root)
    corrections = f["payments"].where("payment_id = 3").unionAll(_payments(spark, [
        (1, 100, None, "PayPal", D("5.00"), ARRIVED),
        (4, 103, None, "PayPal", D("5.00"), dt.datetime(2020, 1, 1)),  # older than the stored row
    ]))
    load.merge_payment_corrections(spark, root, corrections)
    once = sorted(map(tuple, versioned.read_current(spark, root).collect()))
    load.merge_payment_corrections(spark, root, corrections)
    assert sorted(map(tuple, versioned.read_current(spark, root).collect())) == once
    by_id = {r[0]: r for r in once}
    assert {key: row[4] for key, row in by_id.items()} == {1: D("5.00"), 2: D("25.00"), 3: D("10.00"), 4: D("60.00"), 5: None, 6: D("2.00")}


def test_run_reports_records_failures(spark, tmp_path, monkeypatch):
    def broken(t, d):
        raise RuntimeError("made-up failure for the test")

    monkeypatch.setitem(batch.REPORTS, "total_stock", broken)
    t = Tables.of(**frames(spark, bakery()))
    status = {r["report_name"]: r for r in batch.run_reports(spark, t, str(tmp_path / "out"), as_of="2024-08-29").collect()}
    assert len(status) == 20
    assert status["total_stock"]["row_count"] is None and "made-up failure" in status["total_stock"]["error"]
    assert status["churn_risk"]["row_count"] == 2 and status["churn_risk"]["error"] is None
    assert spark.read.parquet(str(tmp_path / "out" / "product_sales")).count() == 2


def test_run_sql_binds_parameters(spark):
    t = Tables.of(**frames(spark, bakery()))
    rows = batch.run_sql(spark, t, "SELECT count(*) AS n FROM shop_orders WHERE order_date >= :d", {"d": dt.date(2024, 3, 1)}).collect()
    assert rows[0]["n"] == 4


def test_rebuild_and_report_matches_its_parts(spark, tmp_path):
    raw = os.path.join(data_root(), "sf0.001")
    work = str(tmp_path / "job")
    first = {(r["stage"], r["name"]): r for r in batch.rebuild_and_report(spark, raw, work, as_of="2025-06-30").collect()}
    assert len(first) == 27 and all(r["error"] is None for r in first.values())
    rebuilt = Tables.at(spark, f"{work}/tables")
    for name in TABLE_NAMES:
        assert first[("load", name)]["row_count"] == spark.read.parquet(f"{work}/tables/{name}.parquet").count()
    as_of = dt.date(2025, 6, 30)
    for name, report in batch.REPORTS.items():
        assert first[("report", name)]["row_count"] == report(rebuilt, as_of).count(), name
    again = {(r["stage"], r["name"]): r["row_count"] for r in batch.rebuild_and_report(spark, raw, work, as_of="2025-06-30").collect()}
    assert again == {k: r["row_count"] for k, r in first.items()}


def test_versioned_table_ignores_interrupted_write(spark, tmp_path):
    root = str(tmp_path / "t")
    versioned.commit(spark.range(3), root)
    # A version folder without the commit marker, as a stopped write leaves it.
    os.makedirs(os.path.join(root, "v000002"))
    pq.write_table(pa.table({"id": [99]}), os.path.join(root, "v000002", "part-0.parquet"))
    assert sorted(r[0] for r in versioned.read_current(spark, root).collect()) == [0, 1, 2]
    versioned.commit(spark.range(5), root)
    assert versioned.read_current(spark, root).count() == 5


def test_append_without_keys_numbers_after_stored(spark, tmp_path):
    f = frames(spark, bakery())
    table = str(tmp_path / "payments")
    f["payments"].select(*PAYMENTS.target_columns).write.parquet(table)
    keyless = spark.createDataFrame(
        [(100, None, "Cash", D("1.00"), ARRIVED + dt.timedelta(hours=2)), (101, None, "Cash", D("2.00"), ARRIVED)],
        "order_id long, payment_date date, payment_method string, amount decimal(10,2), ingested_at timestamp_ntz",
    )
    status = load.append_valid_rows(spark, table, keyless, f["shop_orders"]).first()
    assert status["rows_added"] == 2
    stored = {r["payment_id"]: r["amount"] for r in spark.read.parquet(table).collect()}
    assert stored[7] == D("2.00") and stored[8] == D("1.00")


def test_rebuild_numbers_keyless_feed_before_rejecting(spark, tmp_path):
    # Lines arrive without keys. Two name an unknown order or product: the eleventh to arrive,
    # and the tenth, whose order was rejected with its customer.
    rows = bakery()
    rows["orderdetails"] = [line for line in dict.fromkeys(rows["orderdetails"]) if line[0] != 9]
    rows["orderdetails"].append((12, 106, 10, 1, D("5.00"), dt.datetime(2024, 5, 5, 9, 35)))
    f = frames(spark, rows)
    raw = dict(f, orderdetails=f["orderdetails"].drop("order_detail_id"))
    status = {r["table_name"]: r for r in load.rebuild_dataset(spark, "", str(tmp_path / "t"), database=None, raw_frames=raw).collect()}
    assert status["orderdetails"]["rows_rejected"] == 2 and status["orderdetails"]["rows_written"] == 9
    keys = sorted(r[0] for r in spark.read.parquet(str(tmp_path / "t" / "orderdetails.parquet")).select("order_detail_id").collect())
    assert keys == list(range(1, 10))


def test_reports_read_the_rebuilt_catalog_tables(spark, tmp_path):
    from tillroll.plans import revenue

    load.rebuild_dataset(spark, os.path.join(data_root(), "sf0.001"), str(tmp_path / "t"), database="shop_catalog_test").collect()
    t = Tables.in_database(spark, "shop_catalog_test")
    assert t.products.count() == spark.read.parquet(str(tmp_path / "t" / "products.parquet")).count()
    assert revenue.product_sales(t).count() > 0


def test_split_by_foreign_keys_keeps_nulls_and_rejects_orphans(spark):
    from tillroll.operators import split_by_foreign_keys

    rows = bakery()
    rows["orderdetails"] += [(12, 101, 998, 1, D("1.00"), ARRIVED)]
    f = frames(spark, rows)
    kept, rejected = split_by_foreign_keys(f["orderdetails"], "orderdetails", f)
    assert kept.count() + rejected.count() == f["orderdetails"].count()
    assert {r[0]: r[1] for r in rejected.select("order_detail_id", "reject_reason").collect()} == {
        11: "orphan:order_id", 12: "orphan:product_id"
    }
    assert 10 in {r[0] for r in kept.select("order_detail_id").collect()}


def test_one_key_with_many_versions(spark, tmp_path):
    from tillroll.operators import latest_payments

    rows = bakery()
    # Payment 1 re-sent 400 times with rising arrival times and amounts (made up).
    rows["payments"] += [
        (1, 100, None, "Cash", D(f"{i}.00"), ARRIVED + dt.timedelta(days=30, minutes=i)) for i in range(1, 401)
    ]
    f = frames(spark, rows)
    latest = {r["payment_id"]: r["amount"] for r in latest_payments(f["payments"]).collect()}
    assert latest[1] == D("400.00") and len(latest) == 6
    status = {r["table_name"]: r for r in load.rebuild_dataset(spark, "", str(tmp_path / "t"), database=None, raw_frames=f).collect()}
    assert (status["payments"]["rows_duplicate"], status["payments"]["rows_written"]) == (401, 6)
    kept = {r["payment_id"]: r["amount"] for r in spark.read.parquet(str(tmp_path / "t" / "payments.parquet")).collect()}
    assert kept[1] == D("15.00")
    root = str(tmp_path / "merged")
    versioned.commit(f["payments"].where("payment_id <> 1"), root)
    load.merge_payment_corrections(spark, root, f["payments"].where("payment_id = 1"))
    merged = {r["payment_id"]: r["amount"] for r in versioned.read_current(spark, root).collect()}
    assert merged[1] == D("400.00")


def test_rebuild_keeps_rejected_rows_with_reasons(spark, tmp_path):
    raw = data_dir("odd")
    target = str(tmp_path / "tables")
    status = {r["table_name"]: r for r in load.rebuild_dataset(spark, raw, target, database=None).collect()}
    for name in TABLE_NAMES:
        rejects = spark.read.parquet(load.rejects_path(target, name))
        assert rejects.count() == status[name]["rows_rejected"]
        assert rejects.where(F.col("reject_reason").isNull()).count() == 0
        assert set(SPECS[name].raw_columns) <= set(rejects.columns)
    reasons = {r[0] for r in spark.read.parquet(load.rejects_path(target, "orderdetails")).select("reject_reason").distinct().collect()}
    assert reasons <= {"null:order_detail_id", "orphan:order_id", "orphan:product_id"}


def test_one_file_with_another_type_is_an_error(spark, tmp_path):
    folder = str(tmp_path / "products.parquet")
    empty = spark.createDataFrame([], SPECS["products"].raw_struct)
    empty.write.parquet(folder)
    empty.withColumn("product_id", empty["product_id"].cast("int")).write.mode("append").parquet(folder)
    with pytest.raises(SchemaMismatch):
        scan_table(spark, str(tmp_path), "products")


def test_rebuild_keeps_a_table_with_data_of_its_own(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS occupied")
    spark.sql("CREATE TABLE IF NOT EXISTS occupied.categories (own int) USING parquet")
    rows = frames(spark, bakery())
    try:
        with pytest.raises(ValueError):
            load.rebuild_dataset(spark, "", str(tmp_path / "t"), database="occupied", raw_frames=rows).collect()
        assert spark.table("occupied.categories").columns == ["own"]
    finally:
        spark.sql("DROP DATABASE occupied CASCADE")


def test_a_batch_joins_lines_to_orders_once_for_all_category_reports(spark, tmp_path, monkeypatch):
    t = Tables.of(**frames(spark, bakery()))
    names = ["annual_category_revenue", "category_sales_share", "top_revenue_category"]
    alone = {name: sorted(map(tuple, batch.REPORTS[name](t, None).collect()), key=repr) for name in names}
    calls, work_out = [], revenue._product_amounts
    monkeypatch.setattr(revenue, "_product_amounts", lambda *given: calls.append(given) or work_out(*given))
    status = batch.run_reports(spark, t, str(tmp_path), names, as_of="2025-06-30").collect()
    assert [tuple(r) for r in status] == [(name, len(alone[name]), None) for name in names]
    for name in names:
        assert sorted(map(tuple, spark.read.parquet(f"{tmp_path}/{name}").collect()), key=repr) == alone[name]
    assert len(calls) == 1


def test_foreign_keys_are_checked_without_moving_the_rows(spark, monkeypatch):
    f = frames(spark, bakery())
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        marked = load._mark(f["orderdetails"], SPECS["orderdetails"], f)
        assert "Exchange hashpartitioning" not in marked._jdf.queryExecution().toString()
        few = {tuple(r) for r in marked.where("reject_reason IS NOT NULL").select("order_detail_id", "reject_reason").collect()}
        monkeypatch.setattr(load, "MISSING_KEYS_TO_SEND", 0)
        marked = load._mark(f["orderdetails"], SPECS["orderdetails"], f)
        many = {tuple(r) for r in marked.where("reject_reason IS NOT NULL").select("order_detail_id", "reject_reason").collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert few == many == {(11, "orphan:order_id")}
