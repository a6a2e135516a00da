"""A keyed table kept as a compacted base plus a log of later batches (merge on read).

Upserting into Parquet means rewriting files. Rewriting the whole table for every
micro-batch would cost O(table) per batch, so a stream instead appends each batch's
rows to its own log partition (``log/stream=<id>/batch_id=<n>``, replaced as a unit when a
batch is replayed; the id is that of the stream's checkpoint, since a new checkpoint counts
its batches from 0 again) and readers resolve the latest version of each key over the base and the
newer log partitions. Every few batches the log is folded into a new base version
(``base/v<version>-<stream>-upto<batch>``), committed as one whole version; that stream's
log partitions up to this batch are then ignored. Those of earlier streams are still read,
which changes nothing, as the latest version of a key stays the latest. Writes are O(batch) and the
periodic compaction is O(table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.dedup import latest_per_key

_BASE = "base"
_LOG = "log"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _bases(spark: SparkSession, root: str) -> list[tuple[int, str, int, str]]:
    """Committed base versions as (version, stream and last batch folded in, path), ascending."""
    fs, p, jvm = _fs(spark, f"{root}/{_BASE}")
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith("v") and "-upto" in name):
            continue
        head, upto = name[1:].split("-upto")
        version, _, stream = head.partition("-")
        if version.isdigit() and upto.isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append((int(version), stream, int(upto), status.getPath().toString()))
    return sorted(found)


def _log_exists(spark: SparkSession, root: str) -> bool:
    fs, p, _ = _fs(spark, f"{root}/{_LOG}")
    return fs.exists(p) and len(fs.listStatus(p)) > 0


def append_batch(batch: DataFrame, root: str, stream: str, batch_id: int, key: str, ts: str) -> None:
    """Write one batch's rows (its latest version per key) as the log partition of this
    stream and batch, replacing that partition only, so a replayed batch writes the same
    rows again instead of adding them twice."""
    (
        latest_per_key(batch, key, ts)
        .withColumn("stream", F.lit(stream))
        .withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("stream", "batch_id")
        .parquet(f"{root}/{_LOG}")
    )


def read_latest(spark: SparkSession, root: str, key: str, ts: str, schema: T.StructType) -> DataFrame:
    """The latest version of every key: the newest base plus the log written after it.
    Without any batch so far the table is empty."""
    rows = spark.createDataFrame([], schema)
    bases = _bases(spark, root)
    if bases:
        rows = rows.unionAll(spark.read.schema(schema).parquet(bases[-1][3]))
    if _log_exists(spark, root):
        marked = T.StructType([*schema.fields, T.StructField("stream", T.StringType()), T.StructField("batch_id", T.LongType())])
        log = spark.read.schema(marked).parquet(f"{root}/{_LOG}")
        if bases:
            log = log.where((F.col("stream") != bases[-1][1]) | (F.col("batch_id") > bases[-1][2]))
        rows = rows.unionAll(log.select(*schema.names))
    return latest_per_key(rows, key, ts)


def compact(spark: SparkSession, root: str, key: str, ts: str, schema: T.StructType, stream: str, upto: int) -> None:
    """Fold the newest base and the log into a new base version, committed as a whole.
    ``upto`` is the last batch that ``stream`` has written."""
    bases = _bases(spark, root)
    if bases and bases[-1][1] == stream and upto <= bases[-1][2]:
        return
    version = (bases[-1][0] + 1) if bases else 1
    path = f"{root}/{_BASE}/v{version:06d}-{stream}-upto{upto:012d}"
    read_latest(spark, root, key, ts, schema).write.mode("overwrite").parquet(path)
