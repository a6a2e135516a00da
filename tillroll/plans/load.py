"""Loading the raw extracts into typed target tables, appending batches and merging
corrections.

A relational database enforces NOT NULL, lengths, foreign keys and unique keys on
insert; Parquet enforces none of them, so each load runs the checks as DataFrame
operators before writing. Rows are checked once, the checked rows are persisted, and
the rejects table (with reasons), the target table (one row per key) and the status
counts are all taken from them.
"""

from __future__ import annotations

import datetime as dt
import traceback
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.conform import reject_reason
from tillroll.operators.keys import assign_keys
from tillroll.operators.dedup import earliest_per_key, first_per_key, latest_per_key
from tillroll.schema import LOAD_ORDER, PAYMENTS, ForeignKey, TableSpec
from tillroll.session import shared_root
from tillroll.sources import versioned
from tillroll.sources.tables import check_stored_types, table_path

LOAD_STATUS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("rows_rejected", T.LongType()),
        T.StructField("rows_duplicate", T.LongType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)


@dataclass
class TableLoad:
    table_name: str
    rows_read: int | None = None
    rows_rejected: int | None = None
    rows_duplicate: int | None = None
    rows_written: int | None = None
    error: str | None = None

    def row(self):
        return (self.table_name, self.rows_read, self.rows_rejected, self.rows_duplicate, self.rows_written, self.error)


def _mark(raw: DataFrame, spec: TableSpec, parents: dict[str, DataFrame]) -> DataFrame:
    """Add ``reject_reason``: the first target-schema rule the row breaks, else the first
    foreign key that names no row written for its parent, else NULL."""
    marked = raw.withColumn("reject_reason", reject_reason(spec))
    for i, fk in enumerate(spec.foreign_keys):
        missing = _missing_keys(raw, fk, parents[fk.parent]).withColumnRenamed(fk.column, f"_missing{i}")
        marked = marked.join(missing, F.col(fk.column) == F.col(f"_missing{i}"), "left")
        orphan = F.col(f"_missing{i}").isNotNull()
        marked = marked.withColumn(
            "reject_reason",
            F.coalesce(F.col("reject_reason"), F.when(orphan, F.lit(f"orphan:{fk.column}"))),
        ).drop(f"_missing{i}")
    return marked


# Missing keys that fit in every task's memory, at most.
MISSING_KEYS_TO_SEND = 2_000_000


def _missing_keys(rows: DataFrame, fk: ForeignKey, parent: DataFrame) -> DataFrame:
    """The distinct values of a foreign key that name no parent row. Only keys are shuffled
    to find them; unless there are very many, they are then sent to the rows, which stay
    where they are."""
    shared_root(rows.sparkSession)
    named = rows.select(fk.column).where(F.col(fk.column).isNotNull()).distinct()
    keys = parent.select(F.col(fk.parent_key).alias(fk.column))
    missing = named.join(keys, fk.column, "left_anti").checkpoint(eager=True)
    return F.broadcast(missing) if missing.count() <= MISSING_KEYS_TO_SEND else missing


def _first_per_key(valid: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per key: the earliest arrival, ties among copies broken by all columns so
    the choice is repeatable. ``row_number() = 1`` is limited per key before the
    shuffle, so a key repeated on a large share of rows is thinned out map-side."""
    order = ([F.col(spec.arrival).asc_nulls_last()] if spec.arrival else []) + [
        F.col(c).asc_nulls_first() for c in spec.target_columns
    ]
    return first_per_key(valid, spec.key, order)


def target_path(target_root: str, name: str) -> str:
    return table_path(target_root, name)


def rejects_path(target_root: str, name: str) -> str:
    return f"{target_root.rstrip('/')}/_rejected/{name}.parquet"


def load_table(
    spark: SparkSession, raw: DataFrame, spec: TableSpec, parents: dict[str, DataFrame], target_root: str
) -> TableLoad:
    """Check, write the rejected rows and the target table, and count.

    The checked rows are persisted so both writes read them once. Counts are observed
    while writing: rows read and rejected on the rejects write, rows written on the
    target write; the rest were repeated keys.
    """
    marked = _mark(raw, spec, parents).persist(StorageLevel.MEMORY_AND_DISK)
    run = uuid.uuid4().hex
    seen = Observation(f"read_{spec.name}_{run}")
    kept = Observation(f"written_{spec.name}_{run}")
    bad = F.col("reject_reason").isNotNull()
    try:
        (
            marked.observe(seen, F.count(F.lit(1)).alias("read"), F.count(F.when(bad, 1)).alias("rejected"))
            .where(bad)
            .write.mode("overwrite")
            .parquet(rejects_path(target_root, spec.name))
        )
        valid = marked.where(~bad).drop("reject_reason")
        (
            _first_per_key(valid, spec)
            .observe(kept, F.count(F.lit(1)).alias("written"))
            .select(*spec.target_columns)
            .write.mode("overwrite")
            .parquet(target_path(target_root, spec.name))
        )
    finally:
        marked.unpersist()
    read, rejected, written = seen.get["read"], seen.get["rejected"], kept.get["written"]
    return TableLoad(spec.name, read, rejected, read - rejected - written, written)


def _with_keys(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Number a table that arrives without its key column: keys 1..n in arrival order,
    given before any row is checked, so a rejected row never shifts later keys."""
    if spec.key in raw.columns:
        return raw
    if not spec.arrival:
        raise ValueError(f"{spec.name} has no {spec.key} column and no arrival order to number rows by")
    keyed = assign_keys(raw, spec.key, [spec.arrival] + [c for c in raw.columns if c != spec.arrival])
    return keyed.select(*spec.raw_columns)


def _load_levels() -> list[list[TableSpec]]:
    """Tables grouped so that each group depends only on earlier groups."""
    levels: list[list[TableSpec]] = []
    placed: dict[str, int] = {}
    for spec in LOAD_ORDER:
        level = max((placed[fk.parent] + 1 for fk in spec.foreign_keys), default=0)
        placed[spec.name] = level
        while len(levels) <= level:
            levels.append([])
        levels[level].append(spec)
    return levels


def rebuild_dataset(
    spark: SparkSession,
    raw_root: str,
    target_root: str,
    database: str | None = "shop",
    raw_frames: dict[str, DataFrame] | None = None,
    parallelism: int = 4,
) -> DataFrame:
    """Rebuild the seven typed target tables under ``target_root`` from the raw extracts.

    Tables load parents first; tables that do not depend on each other load at the same
    time. Each raw file is read with its declared schema and its stored types are
    checked first. A table that fails is recorded with its error and every table
    depending on it is skipped. Rerunning on the same input rewrites the same rows.
    With ``database`` set, the database is created if absent and each table is
    registered in it. Returns one status row per table, in load order: table_name,
    rows_read, rows_rejected, rows_duplicate, rows_written, error.
    """
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{target_root.rstrip('/')}/_catalog'")
    results: dict[str, TableLoad] = {}
    written: dict[str, DataFrame] = {}

    def one(spec: TableSpec) -> TableLoad:
        missing = [fk.parent for fk in spec.foreign_keys if fk.parent not in written]
        if missing:
            return TableLoad(spec.name, error=f"skipped: parent table {missing[0]} was not loaded")
        try:
            if raw_frames is not None and spec.name in raw_frames:
                raw = raw_frames[spec.name]
            else:
                path = table_path(raw_root, spec.name)
                optional = (spec.key,) if spec.arrival else ()
                stored = check_stored_types(spark, path, spec, optional)
                struct = spec.raw_struct
                if spec.key not in stored:
                    struct = T.StructType([f for f in struct.fields if f.name != spec.key])
                raw = spark.read.schema(struct).parquet(path)
            raw = _with_keys(raw, spec)
            parents = {fk.parent: written[fk.parent] for fk in spec.foreign_keys}
            return load_table(spark, raw, spec, parents, target_root)
        except Exception as exc:
            return TableLoad(spec.name, error=_error_text(exc))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        for level in _load_levels():
            for spec, result in zip(level, pool.map(one, level)):
                results[spec.name] = result
                if result.error is None:
                    out = target_path(target_root, spec.name)
                    written[spec.name] = spark.read.schema(spec.target_struct).parquet(out)
                    if database:
                        # Only an external table's entry may be replaced: dropping any
                        # other table would delete files that this job did not write.
                        if spark.catalog.tableExists(f"`{database}`.`{spec.name}`"):
                            if spark.catalog.getTable(f"`{database}`.`{spec.name}`").tableType != "EXTERNAL":
                                raise ValueError(f"{database}.{spec.name} holds data of its own; choose another database")
                        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{spec.name}`")
                        spark.sql(f"CREATE TABLE `{database}`.`{spec.name}` USING parquet LOCATION '{out}'")
    return spark.createDataFrame([results[s.name].row() for s in LOAD_ORDER], LOAD_STATUS_SCHEMA)


def _error_text(exc: Exception) -> str:
    text = "".join(traceback.format_exception_only(type(exc), exc)).strip()
    return text


APPEND_STATUS_SCHEMA = "rows_in_batch bigint, rows_added bigint, rows_skipped bigint"


def append_valid_rows(
    spark: SparkSession,
    table: str,
    batch: DataFrame,
    parent: DataFrame,
    spec: TableSpec = PAYMENTS,
) -> DataFrame:
    """Append a batch to the stored table at ``table`` the way INSERT IGNORE would.

    A batch row is added when it passes the target schema rules, its foreign key is
    NULL or names a ``parent`` row, and its key is not stored yet; among added rows
    sharing a key only the earliest arrival is kept. A batch without the key column
    gets keys after the largest stored key, in arrival order. Stored rows are never touched,
    so a repeated append of the same batch adds nothing. The rows to add are
    checkpointed and counted before the write, so the counts cannot see the new rows.
    Returns one row: rows_in_batch, rows_added, rows_skipped.
    """
    (fk,) = spec.foreign_keys
    stored_keys = spark.read.schema(spec.target_struct).parquet(table).select(spec.key)
    if spec.key not in batch.columns:
        # A batch without keys is numbered after the stored keys in arrival order; such
        # a batch is new rows every time, so appending it twice adds it twice.
        start = (stored_keys.agg(F.max(spec.key)).first()[0] or 0) + 1
        batch = assign_keys(batch, spec.key, [spec.arrival], start=start)
    parent_keys = parent.select(F.col(fk.parent_key).alias(fk.column)).where(F.col(fk.column).isNotNull())
    valid = batch.where(reject_reason(spec).isNull())
    known = valid.where(F.col(fk.column).isNull()).unionByName(valid.join(parent_keys, fk.column, "left_semi"))
    fresh = known.join(stored_keys, spec.key, "left_anti")
    to_add = earliest_per_key(fresh, spec.key, spec.arrival).select(*spec.target_columns).checkpoint(eager=True)
    added = to_add.count()
    total = batch.count()
    to_add.write.mode("append").parquet(table)
    return spark.createDataFrame([(total, added, total - added)], APPEND_STATUS_SCHEMA)


def merge_payment_corrections(spark: SparkSession, table_root: str, batch: DataFrame, key: str = "payment_id", ts: str = "ingested_at") -> str:
    """Upsert ``batch`` into the versioned table at ``table_root`` so each key holds its
    latest version by ``ts``; equal (key, ts) rows are copies, so replays change
    nothing and merging the same batch twice leaves the rows unchanged. The merged
    table is committed as one new version; returns its path."""
    current = versioned.read_current(spark, table_root)
    incoming = batch if current is None else current.unionByName(batch.select(*current.columns))
    return versioned.commit(latest_per_key(incoming, key, ts), table_root)


def payments_before(payments: DataFrame, cutoff: str | dt.datetime, keep: str = "earliest") -> DataFrame:
    """Payments that arrived before ``cutoff``, one per payment_id (earliest or latest)."""
    early = payments.where(F.col("ingested_at") < _ts(cutoff))
    pick = earliest_per_key if keep == "earliest" else latest_per_key
    return pick(early, "payment_id", "ingested_at")


def payments_from(payments: DataFrame, cutoff: str | dt.datetime) -> DataFrame:
    """Payments that arrived at or after ``cutoff``."""
    return payments.where(F.col("ingested_at") >= _ts(cutoff))


def _ts(value: str | dt.datetime):
    """A timestamp without time zone, so the cutoff does not move with the session zone."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value
    return F.lit(text).cast("timestamp_ntz")


__all__ = [
    "append_valid_rows",
    "load_table",
    "merge_payment_corrections",
    "payments_before",
    "payments_from",
    "rebuild_dataset",
]


# Reference SQL (DuckDB) for the counts of rebuild_dataset: schema rules, then foreign
# keys against the keys written for each parent, then one row per key.
REBUILD_DATASET_SQL = """
WITH
cat_ok AS (SELECT * FROM categories WHERE category_id IS NOT NULL AND category_name IS NOT NULL
           AND length(category_name) <= 100),
sup_ok AS (SELECT * FROM suppliers WHERE supplier_id IS NOT NULL AND supplier_name IS NOT NULL
           AND length(supplier_name) <= 100 AND coalesce(length(contact_email), 0) <= 100
           AND coalesce(length(contact_phone), 0) <= 15 AND coalesce(length(address), 0) <= 255),
cus_ok AS (SELECT * FROM customers WHERE customer_id IS NOT NULL AND name IS NOT NULL AND length(name) <= 100
           AND coalesce(length(email), 0) <= 100 AND coalesce(length(phone), 0) <= 15
           AND coalesce(length(address), 0) <= 255),
prod_ok AS (SELECT * FROM products WHERE product_id IS NOT NULL AND product_name IS NOT NULL
            AND length(product_name) <= 100
            AND (category_id IS NULL OR category_id IN (SELECT category_id FROM cat_ok))
            AND (supplier_id IS NULL OR supplier_id IN (SELECT supplier_id FROM sup_ok))),
ord_ok AS (SELECT * FROM shop_orders WHERE order_id IS NOT NULL
           AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM cus_ok))),
line_ok AS (SELECT * FROM orderdetails WHERE order_detail_id IS NOT NULL
            AND (order_id IS NULL OR order_id IN (SELECT order_id FROM ord_ok))
            AND (product_id IS NULL OR product_id IN (SELECT product_id FROM prod_ok))),
pay_ok AS (SELECT * FROM payments WHERE payment_id IS NOT NULL AND coalesce(length(payment_method), 0) <= 50
           AND (order_id IS NULL OR order_id IN (SELECT order_id FROM ord_ok))),
counts AS (
  SELECT 'categories' AS table_name, (SELECT count(*) FROM categories) AS rows_read,
         (SELECT count(*) FROM cat_ok) AS ok, (SELECT count(DISTINCT category_id) FROM cat_ok) AS written
  UNION ALL SELECT 'suppliers', (SELECT count(*) FROM suppliers), (SELECT count(*) FROM sup_ok),
         (SELECT count(DISTINCT supplier_id) FROM sup_ok)
  UNION ALL SELECT 'customers', (SELECT count(*) FROM customers), (SELECT count(*) FROM cus_ok),
         (SELECT count(DISTINCT customer_id) FROM cus_ok)
  UNION ALL SELECT 'products', (SELECT count(*) FROM products), (SELECT count(*) FROM prod_ok),
         (SELECT count(DISTINCT product_id) FROM prod_ok)
  UNION ALL SELECT 'shop_orders', (SELECT count(*) FROM shop_orders), (SELECT count(*) FROM ord_ok),
         (SELECT count(DISTINCT order_id) FROM ord_ok)
  UNION ALL SELECT 'orderdetails', (SELECT count(*) FROM orderdetails), (SELECT count(*) FROM line_ok),
         (SELECT count(DISTINCT order_detail_id) FROM line_ok)
  UNION ALL SELECT 'payments', (SELECT count(*) FROM payments), (SELECT count(*) FROM pay_ok),
         (SELECT count(DISTINCT payment_id) FROM pay_ok))
SELECT table_name, rows_read, rows_read - ok AS rows_rejected, ok - written AS rows_duplicate, written AS rows_written
FROM counts
"""
