"""Exact duplicates by two passes over a Bloom filter.

The first pass adds every text's hash to a filter that remembers for each bit whether it
was set once or more often. The second looks every hash up: a hash with all its bits set
more than once may be repeated, any other is certainly the only one of its kind. Only
rows that may be repeated are shuffled and compared; the rest pass straight through.

The filter has 16 bits for each row and at most ``most_bytes`` bytes for each of its two
halves, whatever the size of the input, so it is safe to broadcast. Beyond that size more rows take
the shuffle, and the result stays the same.

Texts are equal when they match after each run of ASCII white space became one space; a
null text counts as empty. Of equal texts the row with the smallest key stays (a null key
comes last; of rows that share the key too, one stays). An empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import shared_root

BLOCK_BITS = 1 << 16
PROBES = 4
# A group with more than one in so many of the repeated rows is large; there are fewer than this.
LARGE_GROUPS = 1000


def normalised(text: str | Column) -> Column:
    """The text with each run of ASCII white space as one space; null as empty."""
    column = F.col(f"`{text}`") if isinstance(text, str) else text
    return F.regexp_replace(F.coalesce(column.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _bits(hashes: np.ndarray, size: int) -> np.ndarray:
    """PROBES bit positions below ``size`` (a power of two) for each 64-bit hash."""
    hashes = hashes.astype(np.int64).view(np.uint64)
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    return (hashes[:, None] + step[:, None] * np.arange(PROBES, dtype=np.uint64)) & np.uint64(size - 1)


def _set(filters: np.ndarray, bits: np.ndarray) -> None:
    """Add bits: row 0 of ``filters`` holds those seen, row 1 those seen again."""
    bits, counts = np.unique(bits, return_counts=True)
    for row, chosen in ((1, bits[counts > 1]), (1, bits[filters[0, bits >> 3] >> (bits & 7).astype(np.uint8) & 1 == 1]), (0, bits)):
        np.bitwise_or.at(filters[row], chosen >> 3, np.left_shift(1, chosen & 7).astype(np.uint8))


def repeated_bits(hashes: DataFrame, most_bytes: int = 1 << 26) -> np.ndarray:
    """The filter's bits that were set more than once, from a DataFrame with one bigint
    column. Tasks fill only the blocks of the filter that their rows touch."""
    wanted = 16 * max(hashes.count(), 1)
    size = min(max(BLOCK_BITS, 1 << (wanted - 1).bit_length()), 8 * most_bytes)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, np.ndarray] = {}
        for batch in batches:
            # Each row counts once for a bit, even if two of its probes agree.
            bits = np.sort(_bits(batch.column(0).to_numpy(), size).astype(np.int64), axis=1)
            bits = bits[np.c_[np.ones(len(bits), bool), np.diff(bits, axis=1) > 0]]
            bits.sort()
            for part in np.split(bits, np.flatnonzero(np.diff(bits // BLOCK_BITS)) + 1):
                if len(part):
                    _set(blocks.setdefault(int(part[0] // BLOCK_BITS), np.zeros((2, BLOCK_BITS // 8), np.uint8)), part % BLOCK_BITS)
        yield from _rows(blocks)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, data in zip(batch["block"].to_pylist(), batch["bits"]):
                once, again = np.frombuffer(data.as_buffer(), np.uint8).reshape(2, -1)
                own = blocks.setdefault(block, np.zeros((2, BLOCK_BITS // 8), np.uint8))
                own[1] |= again | (own[0] & once)
                own[0] |= once
        yield from _rows(blocks)

    kind = "block long, bits binary"
    joined = hashes.mapInArrow(fill, kind).repartition("block").mapInArrow(join, kind)
    found = np.zeros(size // 8, np.uint8)
    for row in joined.select("block", F.expr(f"substring(bits, {BLOCK_BITS // 8 + 1})").alias("bits")).toLocalIterator():
        found[row.block * BLOCK_BITS // 8 :][: BLOCK_BITS // 8] = np.frombuffer(row.bits, np.uint8)
    return found


def _rows(blocks: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for block, bits in blocks.items():
        yield pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), pa.array([bits.tobytes()], pa.binary())], ["block", "bits"])


def may_repeat(found: Broadcast):
    """A function of a bigint hash column: false only for hashes that occur once."""

    @F.pandas_udf("boolean")
    def look_up(hashes):
        bits = _bits(hashes.to_numpy(), 8 * len(found.value)).astype(np.int64)
        return pd.Series((found.value[bits >> 3] >> (bits & 7).astype(np.uint8) & 1).all(axis=1))

    return look_up


def duplicate_groups(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``df``: the key, ``keep_id`` (key of the row that stays),
    ``group_size``, ``kept`` and ``text_sha256`` (of the normalised text)."""
    spark = df.sparkSession
    shared_root(spark)
    # Only digests are kept from the texts. The checkpoint also fixes the row numbers.
    rows = df.select(
        F.col(f"`{key}`").alias("key"), F.unhex(F.sha2(normalised(text), 256)).alias("sha"), F.monotonically_increasing_id().alias("row")
    ).checkpoint()
    hashed = rows.withColumn("hash", F.xxhash64("sha"))
    found = spark.sparkContext.broadcast(repeated_bits(hashed.select("hash")))
    flagged = hashed.withColumn("again", may_repeat(found)("hash"))
    single = flagged.where(~F.col("again")).select("key", F.col("key").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "sha")
    again = flagged.where("again").select("key", "sha", "row")
    groups = again.groupBy("sha").agg(F.min(F.struct(F.col("key").isNull().alias("last"), "key", "row")).alias("first"), F.count("*").alias("group_size")).checkpoint()
    # Rows of the largest groups stay where they are: sent to their group, they would all meet
    # in one task.
    total = groups.agg(F.sum("group_size")).first()[0] or 0
    large = groups.where(F.col("group_size") * LARGE_GROUPS > total)
    others = again.join(F.broadcast(large.select("sha")), "sha", "left_anti").join(groups, "sha")
    several = again.join(F.broadcast(large), "sha").unionByName(others).select(
        "key", F.col("first.key").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "sha"
    )
    return single.unionAll(several).select(F.col("key").alias(key), "keep_id", "group_size", "kept", F.lower(F.hex("sha")).alias("text_sha256"))


def drop_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``df`` that stay, with all their columns."""
    spark = df.sparkSession
    hashed = F.xxhash64(F.sha2(normalised(text), 256))
    found = spark.sparkContext.broadcast(repeated_bits(df.select(hashed.alias("hash"))))
    rows = df.select(F.struct("*").alias("row"), F.col(f"`{key}`").alias("key"), F.sha2(normalised(text), 256).alias("sha"))
    flagged = rows.withColumn("again", may_repeat(found)(F.xxhash64("sha")))
    # Only the first row of each group leaves its task, so a huge group is no hot spot.
    first = flagged.where("again").withColumn("place", F.expr("row_number() over (partition by sha order by key nulls last)"))
    return flagged.where(~F.col("again")).select("row.*").unionAll(first.where("place = 1").select("row.*"))
