"""Dense surrogate keys 1..n in a given order, computed without a single-task window.

Rows are range-partitioned on the ordering columns and sorted within each partition;
``monotonically_increasing_id`` then encodes (partition, position in partition). The
numbered rows are checkpointed to the shared checkpoint folder so that the sampled
range boundaries cannot move between the counting pass and the numbering pass. A
small table of per-partition counts (one row per partition) gives each partition its
offset and is broadcast back. Ties in the ordering are broken by the key itself, so
the keys do not depend on how the input is split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import shared_root

_POSITION_BITS = 33  # monotonically_increasing_id keeps the in-partition position in its low 33 bits


def assign_keys(
    df: DataFrame,
    key_name: str,
    order_by: list[str],
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """``df`` with ``key_name`` = start, start+1, ... following ``order_by`` ascending.

    ``order_by`` must identify rows uniquely for the keys to be repeatable.
    """
    spark = df.sparkSession
    shared_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    located = ordered.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    located = located.withColumn("_part", F.shiftright("_mid", _POSITION_BITS)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    )
    counts = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, safe to order in one task and broadcast.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    numbered = located.join(F.broadcast(offsets), "_part")
    key: Column = (F.col("_offset") + F.col("_pos") + F.lit(start)).cast("bigint")
    return numbered.withColumn(key_name, key).drop("_mid", "_part", "_pos", "_offset")


def line_keys(lines: DataFrame) -> DataFrame:
    """order_detail_id and line_key: the position of each distinct line by
    (ingested_at, order_detail_id). Replays of a line share its key."""
    distinct = lines.select("order_detail_id", "ingested_at").dropDuplicates(["order_detail_id"])
    keyed = assign_keys(distinct, "line_key", ["ingested_at", "order_detail_id"])
    return keyed.select("order_detail_id", "line_key")


# Reference SQL (DuckDB) for line_keys: each distinct line's position by arrival.
LINE_KEYS_SQL = """
WITH lines AS (SELECT DISTINCT order_detail_id, ingested_at FROM orderdetails)
SELECT order_detail_id, row_number() OVER (ORDER BY ingested_at, order_detail_id) AS line_key FROM lines
"""
