"""A manifest of a dataset: a Merkle tree over its rows, by which a copy is checked.

Every row is a leaf. The rows of a group (a source) form a tree in which up to three
neighbours share a parent, and the groups' roots form a tree above them. A node is the
SHA-256 of its children's digests (hex), a leaf that of its columns: ``-`` for null, else
the length in bytes, ``:`` and the value.

The tree is stored in aligned blocks of up to ``BLOCK`` nodes and all that is above them up
to the block's root; the roots of a level of blocks are the nodes of the next. Within a
block nodes lie in van Emde Boas order: a tree is cut at half its height, and the upper
half is followed by the lower subtrees, each laid out likewise. So a path from leaf to root
stays within few neighbouring stretches, whatever the size of a page or cache line.

Only digests are shuffled, never texts. A block is built by one task and no task holds more
than one, so a group of any size is spread over many.

Leaves are ordered by key (null first), rows that share a key by digest; a null group is a
group of its own and comes first. An empty table has a manifest without nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.arrow import small_batches
from tillroll.operators import assign_keys

FAN = 3
LEVELS = 7  # of a full block, its root included
BLOCK = FAN ** (LEVELS - 1)


def leaf(columns: Sequence[str]) -> Column:
    """The digest of a row, in hex."""
    values = [F.col(f"`{name}`").cast("string") for name in columns]
    told = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*told), 256)


def digest(parts: Sequence[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def size(levels: int) -> int:
    """Nodes of a full tree."""
    return (FAN**levels - 1) // (FAN - 1)


@lru_cache(maxsize=None)
def addresses(levels: int, depth: int) -> np.ndarray:
    """Where the nodes of one depth (the root has 0) are stored, from left to right."""
    if levels == 1:
        return np.zeros(1, np.int64)
    upper = levels // 2
    if depth < upper:
        return addresses(upper, depth)
    within = addresses(levels - upper, depth - upper)
    subtrees = size(upper) + np.arange(FAN**upper) * size(levels - upper)
    return (subtrees[:, None] + within).ravel()


def shape(block: int, n: int) -> list[int]:
    """How many nodes a block has at each depth, in a level of ``n`` nodes."""
    levels, most = 1, 1
    while most < min(n, BLOCK):
        levels, most = levels + 1, most * FAN
    counts = [min(BLOCK, n - block * BLOCK)]
    while len(counts) < levels:
        counts.append(-(-counts[-1] // FAN))
    return counts[::-1]


def store(nodes: list[str], counts: list[int]) -> bytes:
    """A block: the given nodes and all above them. Places of missing nodes are zero."""
    stored = np.zeros((size(len(counts)), 32), np.uint8)
    for depth in reversed(range(len(counts))):
        if depth < len(counts) - 1:
            nodes = [digest(nodes[i : i + FAN]) for i in range(0, len(nodes), FAN)]
        stored[addresses(len(counts), depth)[: len(nodes)]] = np.frombuffer(bytes.fromhex("".join(nodes)), np.uint8).reshape(-1, 32)
    return stored.tobytes()


def paths(stored: bytes, counts: list[int], above: list[tuple[str, str]]) -> list[tuple[str, list[tuple[str, str]]]]:
    """For each lowest node of a block: its digest, and its path to the root of all, which
    continues the block's own (``above``). A step of a path holds the digests, joined, of the
    siblings before and after the node."""
    found = [(stored[:32].hex(), above)]
    for depth in range(1, len(counts)):
        level = [stored[32 * at : 32 * at + 32].hex() for at in addresses(len(counts), depth)[: counts[depth]].tolist()]
        found = [
            (own, [("".join(level[i - i % FAN : i]), "".join(level[i + 1 : i - i % FAN + FAN])), *found[i // FAN][1]])
            for i, own in enumerate(level)
        ]
    return found


def fold(node: str, path: list[tuple[str, str]]) -> str:
    """The root that follows from a leaf and its path."""
    for before, after in path:
        node = digest((before, node, after))
    return node


def _store_blocks(nodes: DataFrame, folder: str) -> DataFrame:
    """Write one level of blocks over ``nodes`` (tree, at, n, digest, key)."""
    own = F.sort_array(F.collect_list(F.struct("at", "digest", "key")))
    blocks = nodes.groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block"), "n").agg(own.alias("own"))
    blocks = blocks.select("tree", "block", "n", F.col("own.digest").alias("digests"), F.col("own.key").alias("keys"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tree, block, n, digests, keys = batch.columns
            nodes = [store([one.hex() for one in own.as_py()], shape(b, all_)) for own, b, all_ in zip(digests, block.to_pylist(), n.to_pylist())]
            roots = [one[:32] for one in nodes]
            yield pa.RecordBatch.from_arrays([tree, block, n, keys, pa.array(nodes, pa.binary()), pa.array(roots, pa.binary())], ["tree", "block", "n", "keys", "nodes", "digest"])

    kind = nodes.select("tree", F.col("tree").alias("block"), "n", F.array("key").alias("keys"), F.col("digest").alias("nodes"), "digest")
    blocks.mapInArrow(build, kind.schema).write.parquet(folder)
    return nodes.sparkSession.read.parquet(folder)


def build(df: DataFrame, folder: str, columns: Sequence[str], key: str, group: str) -> None:
    """Write the manifest of ``df`` to a new folder: ``rows/<level>`` and ``groups/<level>``
    hold the blocks of the groups' trees and of the tree above them."""
    spark = df.sparkSession
    small_batches(spark)
    leaves = df.select(F.col(f"`{group}`").alias("group"), F.col(f"`{key}`").alias("key"), F.unhex(leaf(columns)).alias("digest"))
    placed = assign_keys(leaves, "place", ["group", "key", "digest"], start=0)
    groups = placed.groupBy("group").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    groups = assign_keys(groups, "tree", ["first"], start=0).select(F.col("group").alias("name"), "first", "n", "tree")
    most, trees = groups.agg(F.coalesce(F.max("n"), F.lit(0)), F.count("*")).first()
    nodes = placed.join(groups, F.col("group").eqNullSafe(F.col("name"))).select("tree", (F.col("place") - F.col("first")).alias("at"), "n", "digest", "key")
    for part, count in (("rows", most), ("groups", trees)):
        level = 0
        while True:
            blocks = _store_blocks(nodes, f"{folder}/{part}/{level}")
            nodes = blocks.select("tree", F.col("block").alias("at"), F.ceil(F.col("n") / BLOCK).alias("n"), "digest", F.lit(None).cast(leaves.schema["key"].dataType).alias("key"))
            level, count = level + 1, -(-count // BLOCK)
            if count <= 1:
                break
        nodes = nodes.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), F.lit(trees).cast("long").alias("n"), "digest", "key")
    spark.createDataFrame([(_levels(most), _levels(trees))], "rows int, groups int").write.parquet(f"{folder}/levels")


def _levels(count: int) -> int:
    """How many levels of blocks a tree with so many leaves has."""
    levels = 1
    while count > BLOCK:
        levels, count = levels + 1, -(-count // BLOCK)
    return levels


STEPS = "array<struct<before: string, after: string>>"
_STEP = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def _steps(value: pa.Scalar) -> list[tuple[str, str]]:
    return [(step["before"], step["after"]) for step in value.as_py()]


def _descend(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """From the paths of blocks (tree, block, path, subroot, root) to those of their nodes,
    which are the blocks of the level below (tree, at, digest, path, subroot, root)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                tree, block, n, nodes, path, subroot, root = (column[i] for column in batch.columns)
                found = paths(nodes.as_py(), shape(block.as_py(), n.as_py()), _steps(path))
                same = lambda value: pa.array([value.as_py()] * len(found), value.type)
                at = pa.array(range(block.as_py() * BLOCK, block.as_py() * BLOCK + len(found)), pa.int64())
                steps = pa.array([[{"before": b, "after": a} for b, a in own] for _, own in found], _STEP)
                yield pa.RecordBatch.from_arrays([same(tree), at, pa.array([own for own, _ in found]), steps, same(subroot), same(root)], ["tree", "at", "digest", "path", "subroot", "root"])

    known = blocks.join(above, ["tree", "block"]).select("tree", "block", "n", "nodes", "path", "subroot", "root")
    return known.mapInArrow(run, f"tree long, at long, digest string, path {STEPS}, subroot string, root string")


def verify(df: DataFrame, folder: str, columns: Sequence[str], key: str) -> DataFrame:
    """Check a copy of the dataset against its manifest. One row for each leaf: its key,
    ``leaf``, ``subroot`` and ``root`` as stored; ``proof_sha256``, the digest of the
    siblings on its path; ``folded_root``, the root that follows from the copy's row and this
    path; and ``verified``, whether it is the stored root.

    A row that the copy lacks has no folded root and is not verified; rows that only the copy
    has are not reported. Rows that share a key are compared in the order of their digests."""
    spark = df.sparkSession
    small_batches(spark)
    rows, groups = spark.read.parquet(f"{folder}/levels").first()
    level = lambda part, i: spark.read.parquet(f"{folder}/{part}/{i}")
    top = level("groups", groups - 1)
    above = top.select("tree", "block", F.array().cast(STEPS).alias("path"), F.lit(None).cast("string").alias("subroot"), F.lower(F.hex("digest")).alias("root"))
    for i in reversed(range(groups)):
        above = _descend(level("groups", i), above).withColumnRenamed("at", "block")
    above = above.select(F.col("block").alias("tree"), F.lit(0).cast("long").alias("block"), "path", F.col("digest").alias("subroot"), "root")
    for i in reversed(range(1, rows)):
        above = _descend(level("rows", i), above).withColumnRenamed("at", "block").drop("digest")

    blocks = level("rows", 0)
    nth = lambda *order: F.row_number().over(Window.partitionBy("key").orderBy(*order))
    leaves = blocks.select("tree", "block", F.posexplode("keys").alias("slot", "key")).withColumn("nth", nth("tree", "block", "slot"))
    found = df.select(F.col(f"`{key}`").alias("key"), F.unhex(leaf(columns)).alias("found")).withColumn("nth", nth("found"))
    found = found.select(F.col("key").alias("own"), F.col("nth").alias("own_nth"), "found")
    matched = leaves.join(found, F.col("key").eqNullSafe(F.col("own")) & (F.col("nth") == F.col("own_nth")), "left")
    matched = matched.groupBy("tree", "block").agg(F.sort_array(F.collect_list(F.struct("slot", "found"))).alias("found"))
    known = blocks.join(matched, ["tree", "block"]).join(above, ["tree", "block"])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block, n, keys, nodes, found, path, subroot, root = (column[i] for column in batch.columns)
                own = paths(nodes.as_py(), shape(block.as_py(), n.as_py()), _steps(path))
                proofs = [digest([part for step in steps for part in step]) for _, steps in own]
                folded = [one["found"] and fold(one["found"].hex(), steps) for one, (_, steps) in zip(found.as_py(), own)]
                same = lambda value: pa.array([value.as_py()] * len(own), pa.string())
                checked = pa.array([one == root.as_py() for one in folded])
                yield pa.RecordBatch.from_arrays(
                    [keys.values, pa.array([one for one, _ in own]), same(subroot), same(root), pa.array(proofs), pa.array(folded, pa.string()), checked],
                    [key, "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"],
                )

    kind = df.select(key).schema
    for name in ("leaf", "subroot", "root", "proof_sha256", "folded_root"):
        kind = kind.add(name, "string")
    return known.select("block", "n", "keys", "nodes", "found", "path", "subroot", "root").mapInArrow(check, kind.add("verified", "boolean"))
