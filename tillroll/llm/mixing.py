"""Mixing sources to target weights by repeating documents.

The sizes of each source are added up and turned into a repetition rate, target / size.
Every document is emitted floor(rate) times plus one copy drawn with the remaining
fraction as its probability. A document's draw is seeded by a hash of its key, so reruns
agree. The draws of a source are spread evenly: a draw is the share of the source's words
that documents of a smaller hash hold, which is uniform like the hash itself but keeps
even a small source's total within about one document of its target.

Null sources form a source of their own; a null text has size 0 and is emitted by the
same rule. Rows that share a key share their draw, and an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import shared_root

# Draws are whole numbers below 2^62; a source's draws are first summed up in 4096 buckets.
DRAW_BITS, BUCKET_SHIFT = 62, 50
# A plan of at most this many sources is broadcast; a larger one is joined by shuffling.
BROADCAST_SOURCES = 100_000


def words(text: str = "text") -> Column:
    """The number of words: runs of anything but ASCII white space. Null has none."""
    return F.coalesce(F.regexp_count(F.col(f"`{text}`").cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Adds ``target`` to one row per source with its ``source_size``.

    Sources in code point order (null last) weigh ``weights``, repeating, and divide
    ``share`` times the total size. No target exceeds ``most`` times its source's size;
    what is cut off goes to the other sources by weight. With sources sorted by limit per
    weight, that means: a first stretch of them gets its limit and all others get one
    common amount per unit of weight."""
    order = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    full = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before, rest = full.rowsBetween(Window.unboundedPreceding, -1), full.rowsBetween(0, Window.unboundedFollowing)
    ranked = (
        sizes.withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * float(most))
        .withColumn("left", F.sum("source_size").over(Window.partitionBy()) * float(share) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(rest))
        .withColumn("open", F.col("level") * F.col("weight") <= F.col("limit"))
    )
    level = F.first(F.when(F.col("open"), F.col("level")), ignorenulls=True).over(full.rowsBetween(Window.unboundedPreceding, 0))
    return ranked.select("source", "source_size", F.coalesce(F.least(level * F.col("weight"), F.col("limit")), F.col("limit")).alias("target"))


def draw(key: str, seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(f"`{key}`")), 64 - DRAW_BITS)


def plan(rows: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """For rows (source, size, draw): each source's ``source_size`` and ``target``, how
    often each of its documents is emitted at least (``times``), and the draw below which
    a document gets one more copy (``cut``)."""
    same = lambda a, b: F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))
    bucket = F.shiftright("draw", BUCKET_SHIFT)
    buckets = rows.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("size")).checkpoint()
    goals = targets(buckets.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    goals = goals.withColumn("rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))).withColumn("times", F.floor("rate"))
    goals = goals.withColumn("extra", (F.col("rate") - F.col("times")) * F.col("source_size")).checkpoint()
    # The bucket in which the source's extra words run out, then the exact draw within it.
    up_to = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
    last = (
        buckets.withColumn("up_to", up_to).alias("b").join(goals.where("extra > 0").alias("g"), same("b", "g"))
        .where("b.up_to > g.extra and b.up_to - b.size <= g.extra")
        .select("g.source", "b.bucket", (F.col("g.extra") - F.col("b.up_to") + F.col("b.size")).alias("wanted"))
    )
    middle = F.sum("size").over(Window.partitionBy("source").orderBy("draw")) - F.col("size") / 2
    inside = rows.withColumn("bucket", bucket).alias("r").join(last.alias("l"), same("r", "l") & (F.col("r.bucket") == F.col("l.bucket")))
    cuts = inside.select("r.source", "r.size", "r.draw", "r.bucket", "l.wanted").withColumn("middle", middle).groupBy("source").agg(
        F.coalesce(F.min(F.when(F.col("middle") > F.col("wanted"), F.col("draw"))), F.shiftleft(F.max("bucket") + 1, BUCKET_SHIFT)).alias("cut")
    )
    return goals.alias("g").join(cuts.alias("c"), same("g", "c"), "left").select(
        "g.source", "g.source_size", "g.target", "g.times", F.coalesce("c.cut", F.lit(0).cast("long")).alias("cut")
    )


def copies(
    df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """How often the mix emits each document: rows (key, source, size, draw), and the plan
    with one row for each source that ``emitted`` applies to rows."""
    shared_root(df.sparkSession)
    rows = df.select(F.col(f"`{key}`").alias("key"), F.col(f"`{source}`").alias("source"), words(text).alias("size"), draw(key, seed).alias("draw")).checkpoint()
    made = plan(rows, weights, share, most).checkpoint()
    return rows, F.broadcast(made) if made.count() <= BROADCAST_SOURCES else made


def emitted(rows: DataFrame, made: DataFrame) -> DataFrame:
    """``rows`` (with source and draw) joined with their source's plan and ``copies``."""
    joined = rows.alias("r").join(made.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source")))
    number = F.col("p.times") + (F.col("r.draw") < F.col("p.cut")).cast("long")
    return joined.select("r.*", "p.source_size", "p.target", number.alias("copies"))


def mixed_sizes(df: DataFrame, key: str = "doc_id", **how) -> DataFrame:
    """One row for each document: its key, ``size``, ``source_size``, ``target`` (both of
    its source), ``copies`` and ``taken`` (the words that all its copies bring)."""
    rows = emitted(*copies(df, key, **how))
    return rows.select(F.col("key").alias(key), "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mix(df: DataFrame, key: str = "doc_id", source: str = "source", seed: int = 0, **how) -> DataFrame:
    """The mixed corpus: every row of ``df`` as often as the mix takes it."""
    _, made = copies(df, key, source=source, seed=seed, **how)
    rows = df.select(F.struct("*").alias("row"), F.col(f"`{source}`").alias("source"), draw(key, seed).alias("draw"))
    return emitted(rows, made).select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")
