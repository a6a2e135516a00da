"""Jobs that bring a batch of new payments into stored tables.

Each takes the folder of the stored tables and the path of the batch, a Parquet file or folder
with the columns of a payments extract. Running one again with the same batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.plans import load
from tillroll.schema import PAYMENTS
from tillroll.sources import Tables, read_raw, table_path, versioned
from tillroll.sources.tables import SchemaMismatch, check_stored_types


def _read_batch(spark: SparkSession, path: str, optional: tuple[str, ...] = ()) -> DataFrame:
    stored = check_stored_types(spark, path, PAYMENTS, optional)
    return spark.read.schema(T.StructType([f for f in PAYMENTS.raw_struct if f.name in stored])).parquet(path)


def append_valid_rows(spark: SparkSession, data_dir: str, batch: str) -> DataFrame:
    """Append new, valid payments to a loaded dataset; returns the rows added and skipped.

    ``data_dir`` holds tables written by ``rebuild_dataset``. Payments that are stored already,
    break a rule or name an unknown order are skipped. A batch without payment_id is numbered
    after the stored payments, so only such a batch is added again when it is repeated."""
    table = table_path(data_dir, "payments")
    if spark.read.parquet(table).columns != list(PAYMENTS.target_columns):
        raise SchemaMismatch(f"{table} is not a loaded table; write one with rebuild_dataset first")
    return load.append_valid_rows(spark, table, _read_batch(spark, batch, (PAYMENTS.key,)), Tables.at(spark, data_dir).shop_orders)


def merge_payment_corrections(spark: SparkSession, data_dir: str, batch: str) -> DataFrame:
    """Bring new and corrected payments into the table of latest versions, and return it.

    The table lies in ``payments_latest`` in ``data_dir`` and starts from the payments extract
    there. Each merge is committed as a whole, as a new version of the table."""
    root, rows = f"{data_dir.rstrip('/')}/payments_latest", _read_batch(spark, batch)
    if versioned.current_path(spark, root) is None:
        rows = read_raw(spark, data_dir, "payments").unionByName(rows)
    load.merge_payment_corrections(spark, root, rows)
    return versioned.read_current(spark, root, PAYMENTS.raw_struct)
