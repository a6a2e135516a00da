"""Picking one row per key from feeds that replay and correct rows.

Both helpers shuffle once on the key. ``first_per_key`` filters ``row_number() = 1``,
which Spark turns into a per-partition group limit before the shuffle, so replays are
thinned out map-side.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, key: str | list[str], order_by: list[Column]) -> DataFrame:
    """The first row of each key under ``order_by``. Ties must be copies of one row."""
    keys = [key] if isinstance(key, str) else key
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def latest_per_key(df: DataFrame, key: str = "payment_id", ts: str = "ingested_at") -> DataFrame:
    """The latest version of each key by arrival time; later rows are corrections."""
    return first_per_key(df, key, [F.col(ts).desc()])


def earliest_per_key(df: DataFrame, key: str, ts: str = "ingested_at") -> DataFrame:
    """The earliest version of each key by arrival time."""
    return first_per_key(df, key, [F.col(ts).asc()])


def unique_lines(lines: DataFrame) -> DataFrame:
    """Order lines once per order_detail_id; rows sharing the id are replays of one line."""
    return lines.dropDuplicates(["order_detail_id"])


# Rows of a partition where a task has to remember all of them.
ROWS_PER_TASK = 250_000


def tasks_for(rows: DataFrame) -> int:
    """Partitions that keep a task to about ROWS_PER_TASK rows, however many there are."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / ROWS_PER_TASK))


def unique_lines_by_order(lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """``unique_lines`` with all lines of an order in one of ``tasks`` partitions (default: as
    the session shuffles). Replays of a line name the same order, so one shuffle serves both."""
    spread = lines.repartition(tasks, "order_id") if tasks else lines.repartition("order_id")
    return spread.dropDuplicates(["order_id", "order_detail_id"])


def latest_payments(payments: DataFrame) -> DataFrame:
    """Payments once per payment_id, the row with the latest ingested_at."""
    return latest_per_key(payments, "payment_id", "ingested_at")
