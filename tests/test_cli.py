"""The command-line runner lists the jobs and writes a job's result."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest

from tillroll.__main__ import available, main
from tillroll.plans import load
from tillroll.schema import PAYMENTS
from tillroll.sources import table_path

from bakery import bakery, frames
from locations import data_root


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    names = [line.split()[0] for line in lines]
    assert "product_sales" in names and "rebuild_dataset" in names and len(names) == len(available())
    assert all(len(line.split()) > 1 for line in lines)


def test_writes_result(spark, tmp_path):
    out = str(tmp_path / "out")
    assert main(["top_revenue_category", os.path.join(data_root(), "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1


def _new_payments(spark, path, rows):
    spark.createDataFrame(rows, PAYMENTS.raw_struct).write.parquet(path)
    return path


def test_appends_a_batch_to_a_loaded_dataset(spark, tmp_path):
    data, out = str(tmp_path / "tables"), str(tmp_path / "counts")
    load.rebuild_dataset(spark, "", data, database=None, raw_frames=frames(spark, bakery()))
    payments = lambda: {r.payment_id: r.amount for r in spark.read.parquet(table_path(data, "payments")).collect()}
    before, day = payments(), dt.datetime(2025, 1, 1)
    rows = [(900, 100, None, "Cash", D("7.00"), day), (901, 12345, None, "Cash", D("7.00"), day), (min(before), 100, None, "Cash", D("7.00"), day)]
    batch = _new_payments(spark, str(tmp_path / "batch"), rows)
    for added in (1, 0):
        assert main(["append_valid_rows", data, "--batch", batch, "--out", out]) == 0
        assert tuple(spark.read.parquet(out).first()) == (3, added, 3 - added)
        assert payments() == before | {900: D("7.00")}


def test_merges_corrections_into_the_latest_payments(spark, tmp_path):
    data, out = str(tmp_path / "raw"), str(tmp_path / "latest")
    old, new = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    _new_payments(spark, table_path(data, "payments"), [(1, 1, None, "Cash", D("1.00"), old), (2, 2, None, "Cash", D("2.00"), new)])
    batch = _new_payments(spark, str(tmp_path / "batch"), [(1, 1, None, "Card", D("1.50"), new), (2, 2, None, "Card", D("9.00"), old), (3, 3, None, None, None, new)])
    for _ in range(2):
        assert main(["merge_payment_corrections", data, "--batch", batch, "--out", out]) == 0
        assert {r.payment_id: r.amount for r in spark.read.parquet(out).collect()} == {1: D("1.50"), 2: D("2.00"), 3: None}


def test_refuses_to_append_to_an_extract_or_without_a_batch(spark, tmp_path):
    batch = _new_payments(spark, table_path(str(tmp_path), "payments"), [])
    with pytest.raises(ValueError, match="not a loaded table"):
        main(["append_valid_rows", str(tmp_path), "--batch", batch])
    with pytest.raises(SystemExit):
        main(["append_valid_rows", str(tmp_path)])
