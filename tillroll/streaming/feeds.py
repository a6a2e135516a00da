"""Structured Streaming jobs over the order-line and payment feeds.

Every job keeps its progress in a checkpoint folder, so stopping and restarting at any
point neither loses nor repeats rows:

* sinks are exactly-once: Spark's file sink with its commit log, or ``foreachBatch``
  writes that replace exactly the output of their own epoch, so a replayed epoch
  overwrites what its first attempt wrote;
* state (keys already seen, per-day sums) lives in Spark's checkpointed state store,
  and the latest version of each payment lives in a keyed table (a compacted base plus
  a log of later batches, see ``sources/keyed_log.py``); nothing is held in driver
  memory.

Each ``run_*`` function processes everything available (``availableNow``) and returns
when done; the same query started with a processing-time trigger runs continuously.
Late rows are never dropped: no watermark discards them, since each result is defined
over the whole feed.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import from_cents, line_cents, normalized_text
from tillroll.operators.conform import reject_reason
from tillroll.schema import ORDERDETAILS, PAYMENTS
from tillroll.sources import keyed_log, versioned

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
METHODS = T.StructType([PAYMENTS.raw_struct[name] for name in ("payment_id", "payment_method", "ingested_at")])
QUARANTINE = T.StructType([PAYMENTS.raw_struct[name] for name in ("payment_id", "ingested_at")]).add("reason", T.StringType())


def read_feed(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A streaming DataFrame over a Parquet feed: a folder that files are added to, or a
    single file (watched through its folder with a file-name filter)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if path.endswith(".parquet") and not _is_dir(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _run(writer, name: str, spark: SparkSession, partitions: int | None = None) -> None:
    """Start a query, process everything available, and return when it is done.

    A stream fixes its number of state partitions when it first starts; it gets as many
    as the cluster has cores (or ``partitions``), rather than whatever the session's
    shuffle setting happens to be. State lives in RocksDB, on disk beside the executors'
    memory, since deduplication keeps every key. The session's settings are restored right
    after the start, which snapshots the configuration for the stream."""
    settings = {
        "spark.sql.shuffle.partitions": str(partitions or spark.sparkContext.defaultParallelism),
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
    }
    previous = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        # Active query names must be unique in a session, so each run gets its own.
        query = writer.queryName(f"{name}_{uuid.uuid4().hex[:12]}").trigger(availableNow=True).start()
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
    query.awaitTermination()


def run_ingest_orderdetails(
    spark: SparkSession, feed: str, table: str, checkpoint: str, max_files: int | None = None
) -> None:
    """Append order lines to the Parquet table at ``table``, each order_detail_id once.

    The keys already written are the streaming dedup state; a replay arriving any time
    later is dropped. The file sink's commit log makes the append exactly-once.
    """
    lines = read_feed(spark, feed, ORDERDETAILS.raw_struct, max_files).dropDuplicates(["order_detail_id"])
    writer = (
        lines.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    _run(writer, "ingest_orderdetails", spark)


def _epoch_write(df: DataFrame, path: str, epoch: int) -> None:
    """Write one epoch's rows to ``path/batch_id=<epoch>``, replacing only that folder."""
    (
        df.withColumn("batch_id", F.lit(epoch).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def run_payments_upsert(
    spark: SparkSession,
    feed: str,
    table_root: str,
    checkpoint: str,
    max_files: int | None = None,
    compact_every: int = 10,
) -> None:
    """Keep one row per payment_id, its latest version by ingested_at, in the keyed table
    at ``table_root`` (read it with ``read_payments``). Each micro-batch appends its rows
    as one log partition, so a batch costs O(batch); every ``compact_every`` batches,
    and when the feed is drained, the log is folded into a new base version."""
    _run_keyed_upsert(spark, read_feed(spark, feed, PAYMENTS.raw_struct, max_files), table_root, checkpoint,
                      "payments_upsert", compact_every)


def read_payments(spark: SparkSession, table_root: str) -> DataFrame:
    """The upserted payments: the latest version of every payment_id."""
    return keyed_log.read_latest(spark, table_root, "payment_id", "ingested_at", PAYMENTS.raw_struct)


def _run_keyed_upsert(spark, stream: DataFrame, table_root: str, checkpoint: str, name: str, compact_every: int) -> None:
    last = {}

    def upsert(batch: DataFrame, epoch: int) -> None:
        # A query keeps its id for as long as it resumes from the same checkpoint.
        last["id"] = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId").replace("-", "")
        last["epoch"] = epoch
        keyed_log.append_batch(batch, table_root, last["id"], epoch, "payment_id", "ingested_at")
        if compact_every and (epoch + 1) % compact_every == 0:
            fold(batch.sparkSession)

    def fold(session: SparkSession) -> None:
        keyed_log.compact(session, table_root, "payment_id", "ingested_at", stream.schema, last["id"], last["epoch"])

    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    _run(writer, name, spark)
    if last:
        fold(spark)


def run_validate_payments(
    spark: SparkSession,
    feed: str,
    orders: DataFrame,
    valid_path: str,
    quarantine_path: str,
    checkpoint: str,
    max_files: int | None = None,
) -> None:
    """Split the payment feed into valid rows and a quarantine with a reason:
    'too_long:payment_method', else 'orphan:order_id' when order_id names no order.

    The order keys are a fixed table joined to each micro-batch (a stream-static join).
    """
    keys = orders.select(F.col("order_id").alias("_known")).where("_known IS NOT NULL").distinct()
    payments = read_feed(spark, feed, PAYMENTS.raw_struct, max_files)
    checked = payments.join(keys, F.col("order_id") == F.col("_known"), "left")
    reason = F.coalesce(
        reject_reason(PAYMENTS),
        F.when(F.col("order_id").isNotNull() & F.col("_known").isNull(), F.lit("orphan:order_id")),
    )
    checked = checked.withColumn("reason", reason).drop("_known")

    def split(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            _epoch_write(batch.where("reason IS NULL").select(*PAYMENTS.raw_columns), valid_path, epoch)
            _epoch_write(
                batch.where("reason IS NOT NULL").select("payment_id", "ingested_at", "reason"),
                quarantine_path,
                epoch,
            )
        finally:
            batch.unpersist()

    writer = checked.writeStream.foreachBatch(split).option("checkpointLocation", checkpoint)
    _run(writer, "validate_payments", spark)


def run_daily_revenue_late(
    spark: SparkSession,
    feed: str,
    orders: DataFrame,
    table_root: str,
    checkpoint: str,
    late_after_days: int = 7,
    max_files: int | None = None,
) -> None:
    """Daily revenue at the price paid per order date, split into lines that arrived on
    time and late (ingested at least ``late_after_days`` days after midnight of the order
    date). Replays are dropped by the dedup state; the per-day sums are streaming state
    with one entry per day, and each batch commits the whole small table as a version."""
    dated = orders.select("order_id", "order_date").where(
        F.col("order_id").isNotNull() & F.col("order_date").isNotNull()
    )
    lines = read_feed(spark, feed, ORDERDETAILS.raw_struct, max_files).dropDuplicates(["order_detail_id"])
    joined = lines.join(dated, "order_id")
    due = F.col("order_date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(late_after_days))
    late = F.col("ingested_at") >= due
    daily = joined.groupBy("order_date").agg(
        F.sum(F.when(~late, line_cents())).alias("on_time"),
        F.sum(F.when(late, line_cents())).alias("late"),
        F.count(F.lit(1)).alias("line_count"),
    )

    def publish(batch: DataFrame, epoch: int) -> None:
        out = batch.select(
            "order_date",
            from_cents(F.coalesce("on_time", F.lit(0))).alias("on_time_revenue"),
            from_cents(F.coalesce("late", F.lit(0))).alias("late_revenue"),
            "line_count",
        )
        versioned.commit(out, table_root)

    writer = daily.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    _run(writer, "daily_revenue_late", spark)


def run_payment_method_usage(
    spark: SparkSession,
    feed: str,
    table_root: str,
    checkpoint: str,
    max_files: int | None = None,
    compact_every: int = 10,
) -> None:
    """Running count of payments per normalized method; each payment_id counts once,
    under the method of its latest version, so a correction moves it.

    The latest (method, arrival) of every payment is kept as a keyed table: each
    micro-batch appends one log partition (a replayed batch rewrites the same one), and
    the log is folded into a base every ``compact_every`` batches. ``read_method_counts``
    counts that table per method.
    """
    payments = read_feed(spark, feed, PAYMENTS.raw_struct, max_files).select(
        "payment_id", normalized_text("payment_method").alias("payment_method"), "ingested_at"
    )
    _run_keyed_upsert(spark, payments, table_root, checkpoint, "payment_method_usage", compact_every)


def read_method_counts(spark: SparkSession, table_root: str) -> DataFrame:
    """payment_method, payment_count from the table of run_payment_method_usage."""
    current = keyed_log.read_latest(spark, table_root, "payment_id", "ingested_at", METHODS)
    return current.groupBy("payment_method").agg(F.count(F.lit(1)).alias("payment_count"))
