"""Near duplicates by an LSH forest over MinHash signatures.

A text's set holds its distinct runs of five words. Texts are linked when their sets
overlap by at least ``similarity`` (intersection / union), and linked texts form groups.

Each signature is cut into 16 short sequences, and each sequence's order is one tree of
the forest: sorted by it, similar texts stand side by side, the more so the longer the
prefix they share. Candidates are the next few rows that share at least two values. Where
a region of an order is sparse, that is everything with this prefix, and a group's size
adds rows in proportion, never pairs. Two texts at a similarity of 0.75 share two values in
one order or more with a probability over 0.99999.

Where a region is dense, such as among texts made from one template, the next few rows are
not everything. Texts of such regions that still lie in different groups are joined on
the rarest runs of their sets (a prefix filter), which misses no link between them.

Equal sets are folded into one first. Candidates whose whole signatures agree on less than
half cannot be links (that is over five standard deviations below 0.75). All others are
confirmed on full sets: first nearest neighbours, then those of the rest that still lie in
different groups, so a large group costs little more than its members.

Null and empty texts, and texts of white space, have empty sets and are linked with
nothing. Rows with a null key are in no group. Rows that share a key count as one
document. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrow import chunks, small_batches
from tillroll.llm.shingles import multipliers, shingles, signature
from tillroll.operators.components import connected_components
from tillroll.session import shared_root

ORDERS, DEPTH = 16, 6
LEAST_PREFIX = 2
NEIGHBOURS = 4
LEAST_ESTIMATE = 0.5
# Runs are counted in so many buckets to tell rare ones from frequent ones.
BUCKETS = 1 << 22
# A run that more texts hold is joined in several parts.
PART_ROWS = 5000
# Up to this many keys are broadcast to pick texts; more are joined by shuffling.
BROADCAST_KEYS = 1_000_000


def _binary(rows: list[bytes]) -> pa.Array:
    return pa.array(rows, pa.binary())


def _broadcast(rows: DataFrame) -> DataFrame:
    return F.broadcast(rows) if rows.count() <= BROADCAST_KEYS else rows


def _orders(length: int) -> Column:
    """For each order its number ``tree`` and ``path``, its first ``length`` values."""
    path = lambda i: F.substring("signature", i * 4 * DEPTH + 1, F.lit(4 * length))
    return F.inline(F.transform(F.sequence(F.lit(0), F.lit(ORDERS - 1)), lambda i: F.struct(i.alias("tree"), path(i).alias("path"))))


def signatures(docs: DataFrame) -> DataFrame:
    """(key, n_shingles, digest of the set, signature) of (key, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        functions = multipliers(ORDERS * DEPTH)
        for batch in chunks(batches, "text"):
            sets = [shingles(text.as_buffer().to_pybytes() if text.is_valid else b"") for text in batch["text"].cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["key"],
                    pa.array([len(s) for s in sets], pa.int64()),
                    _binary([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]),
                    _binary([signature(s, functions).tobytes() for s in sets]),
                ],
                ["key", "n_shingles", "digest", "signature"],
            )

    return docs.mapInArrow(run, f"key {docs.schema['key'].dataType.simpleString()}, n_shingles long, digest binary, signature binary")


def candidates(signed: DataFrame) -> DataFrame:
    """Pairs (a, b) of keys that stand near each other in an order of the forest, with the
    least distance at which they do. Rows without a pair name the regions (tree, path) that
    have more rows than were compared.

    Each task compares the rows of its part of the orders. The first and last few rows of every
    part are then compared with each other, so that no neighbours are lost between two parts."""
    # One byte of every value is enough to estimate the similarity.
    sketch = F.unhex(F.regexp_replace(F.hex("signature"), "(..)......", "$1"))
    rows = signed.select("key", sketch.alias("sketch"), _orders(DEPTH))
    ordered = rows.repartitionByRange("tree", "path", "key").sortWithinPartitions("tree", "path", "key")
    kind, reach = signed.schema["key"].dataType.simpleString(), NEIGHBOURS + 1
    names = ["a", "b", "step", "tree", "path", "sketch"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, seen = None, 0

        def found(a: pa.Array, b: pa.Array, step: int) -> pa.RecordBatch:
            none = [pa.nulls(len(a), kind) for kind in (pa.int32(), pa.binary(), pa.binary())]
            return pa.RecordBatch.from_arrays([a, b, pa.array(np.full(len(a), step), pa.int32()), *none], names)

        def border(rows: pa.Table) -> list[pa.RecordBatch]:
            rows = rows.combine_chunks()
            none = [pa.nulls(rows.num_rows, kind) for kind in (rows["key"].type, pa.int32())]
            return pa.table([rows["key"], *none, rows["tree"], rows["path"], rows["sketch"]], names).to_batches()

        def dense(rows: np.ndarray) -> pa.RecordBatch:
            regions = sorted({(int(tree[i]), path[i].tobytes()) for i in rows})
            none = pa.nulls(len(regions), held["key"].type)
            places = [pa.array([t for t, _ in regions], pa.int32()), _binary([p for _, p in regions])]
            return pa.RecordBatch.from_arrays([none, none, pa.nulls(len(regions), pa.int32()), *places, pa.nulls(len(regions), pa.binary())], names)

        for batch in batches:
            if seen < reach:
                yield from border(pa.Table.from_batches([batch.slice(0, reach - seen)]))
            seen += batch.num_rows
            held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            wide = lambda name, kind: np.frombuffer(b"".join(held[name].to_pylist()), kind).reshape(held.num_rows, -1)
            path, sketch = wide("path", np.uint32)[:, :LEAST_PREFIX], wide("sketch", np.uint8)
            tree, old = held["tree"].to_numpy(), held.num_rows - batch.num_rows
            for step in range(1, NEIGHBOURS + 2):
                later = np.arange(max(old, step), held.num_rows)
                later = later[(tree[later] == tree[later - step]) & (path[later] == path[later - step]).all(axis=1)]
                if step > NEIGHBOURS:
                    yield dense(later)
                    break
                later = later[(sketch[later] == sketch[later - step]).mean(axis=1) >= LEAST_ESTIMATE]
                keys = held["key"].combine_chunks()
                yield found(keys.take(pa.array(later - step)), keys.take(pa.array(later)), step)
            held = held.slice(max(held.num_rows - reach, 0))
        if held is not None:
            yield from border(held)

    columns = f"a {kind}, b {kind}, step int, tree int, path binary, sketch binary"
    parts = ordered.mapInArrow(run, columns).checkpoint()
    # At most ten rows a part. A short part's rows are both its first and its last.
    borders = parts.where("sketch is not null").select(F.col("a").alias("key"), "sketch", "tree", "path").distinct()
    between = borders.repartition(1).sortWithinPartitions("tree", "path", "key").mapInArrow(run, columns)
    pairs = parts.unionAll(between).where("sketch is null and (a <> b or a is null)")
    return pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "tree", "path").agg(F.min("step").alias("step"))


def crowded(signed: DataFrame, regions: DataFrame, group: DataFrame) -> DataFrame:
    """(key, group) of all texts in those ``regions`` that hold more than one group."""
    own = signed.join(group, signed["key"] == group["vertex"], "left").select("key", F.coalesce("component", "key").alias("group"), "signature")
    rows = own.select("key", "group", _orders(LEAST_PREFIX)).join(_broadcast(regions), ["tree", "path"]).checkpoint()
    mixed = rows.groupBy("tree", "path").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high").select("tree", "path").checkpoint()
    return rows.join(_broadcast(mixed), ["tree", "path"], "left_semi").select("key", "group").distinct().checkpoint()


def rare_run_pairs(docs: DataFrame, chosen: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of ``chosen`` (key, group) in different groups, among them all that are
    similar enough.

    With every set in one order, rarest runs first, two similar sets share a run among the
    first few of both: so many that the rest alone would be too small an overlap. For the
    smaller set these are fewer than for the larger one."""
    percent = round(100 * similarity)
    texts = docs.join(_broadcast(chosen), "key").select("key", "group", "text")

    def sets(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [shingles(text.as_buffer().to_pybytes() if text.is_valid else b"") for text in batch["text"].cast(pa.binary())]

    bucket = lambda runs: (runs % np.uint64(BUCKETS)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(BUCKETS, np.int64)
        for batch in chunks(batches, "text"):
            for runs in sets(batch):
                np.add.at(held, bucket(runs), 1)
        full = np.flatnonzero(held)
        for first in range(0, len(full), 100_000):
            some = full[first : first + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], ["bucket", "texts"])

    counted = texts.mapInArrow(count, "bucket long, texts long").groupBy("bucket").agg(F.sum("texts").alias("texts")).toArrow()
    often = np.zeros(BUCKETS, np.int64)
    often[counted["bucket"].to_numpy()] = counted["texts"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(often)

    def first_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = shared.value
        for batch in chunks(batches, "text"):
            rows, found, places, sizes, small = [], [], [], [], []
            for row, runs in enumerate(sets(batch)):
                size, texts = len(runs), often[bucket(runs)]
                order = np.lexsort((runs, texts))[: size + 1 + -percent * size // 100]
                # A run that no other text holds cannot be shared.
                place = np.flatnonzero(texts[order] > 1)
                rows.append(np.full(len(place), row))
                found.append(runs[order[place]].view(np.int64))
                places.append(place)
                sizes.append(np.full(len(place), size))
                small.append(place < size + 1 + -2 * percent * size // (100 + percent))
            rows = pa.array(np.concatenate(rows))
            columns = [pa.array(np.concatenate(x)) for x in (found, places, sizes, small)]
            yield pa.RecordBatch.from_arrays([batch["key"].take(rows), batch["group"].take(rows), *columns], ["key", "group", "run", "place", "size", "small"])

    kind = docs.schema["key"].dataType.simpleString()
    held = texts.mapInArrow(first_runs, f"key {kind}, group {kind}, run long, place long, size long, small boolean").checkpoint()
    # Members of a run's largest group are compared with others only, not with each other,
    # so that a large group costs no more than its members.
    groups = held.groupBy("run", "group").agg(F.count(F.lit(1)).alias("texts")).groupBy("run")
    mixed = groups.agg(F.max_by("group", "texts").alias("largest"), F.sum("texts").alias("texts"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
    mixed = mixed.select("run", "largest", F.ceil(F.col("texts") / PART_ROWS).cast("int").alias("parts")).checkpoint()
    rows = held.join(_broadcast(mixed), "run").withColumn("inside", F.col("group") == F.col("largest"))
    one = rows.select("run", F.col("key").alias("a"), F.col("group").alias("group_a"), F.col("size").alias("size_a"), F.col("place").alias("place_a"), "inside", "parts")
    one = one.withColumn("with", F.explode(F.when(F.col("inside"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))))
    one = one.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("inside", "parts")
    two = rows.where("small").select("run", F.col("key").alias("b"), F.col("group").alias("group_b"), F.col("size").alias("size_b"), F.col("place").alias("place_b"), F.col("inside").alias("with"), F.pmod(F.xxhash64("key"), "parts").cast("int").alias("part"))
    larger = (F.col("size_a") > F.col("size_b")) | ((F.col("size_a") == F.col("size_b")) & (F.col("a") > F.col("b")))
    # What two sets can share from their first common run on.
    enough = (100 + percent) * F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b")) >= percent * (F.col("size_a") + F.col("size_b"))
    both = one.join(two, ["run", "with", "part"]).where((F.col("group_a") != F.col("group_b")) & larger & enough)
    return both.select("a", "b").distinct().checkpoint()


def confirmed(docs: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """Those pairs (a, b) whose full sets are similar enough."""
    keys = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct().checkpoint()
    keys = _broadcast(keys)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            sets = [shingles(text.as_buffer().to_pybytes() if text.is_valid else b"").tobytes() for text in batch["text"].cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch["key"], _binary(sets)], ["key", "runs"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        percent = round(100 * similarity)
        for batch in batches:
            linked = []
            for one, two in zip(batch["runs_a"], batch["runs_b"]):
                one, two = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(two.as_buffer(), np.uint64)
                shared = len(np.intersect1d(one, two, assume_unique=True))
                linked.append(100 * shared >= percent * (len(one) + len(two) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    kind = docs.schema["key"].dataType.simpleString()
    sets = docs.join(keys, "key", "left_semi").mapInArrow(read, f"key {kind}, runs binary").checkpoint()
    both = pairs.join(sets.select(F.col("key").alias("a"), F.col("runs").alias("runs_a")), "a")
    both = both.join(sets.select(F.col("key").alias("b"), F.col("runs").alias("runs_b")), "b").select("a", "b", "runs_a", "runs_b")
    return both.mapInArrow(compare, f"a {kind}, b {kind}").checkpoint()


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.75) -> DataFrame:
    """One row for each row of ``df``: the key, ``n_shingles`` (size of the set),
    ``component_id`` (smallest key of the group) and ``kept`` (true for that key's row)."""
    shared_root(df.sparkSession)
    small_batches(df.sparkSession)
    docs = df.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    signed = signatures(docs).checkpoint()
    filled = signed.where("n_shingles > 0 and key is not null")
    folded = filled.join(filled.groupBy("digest").agg(F.min("key").alias("first")), "digest")
    distinct = folded.where("key = first").select("key", "signature")
    found = candidates(distinct).checkpoint()

    def groups(links: list[DataFrame]) -> DataFrame:
        return connected_components(reduce(DataFrame.unionAll, links), "a", "b").checkpoint()

    links = [confirmed(docs, found.where("step = 1"), similarity)]
    group = groups(links)
    of = lambda name: group.select(F.col("vertex").alias(name), F.col("component").alias(f"group_{name}"))
    apart = F.coalesce("group_a", "a") != F.coalesce("group_b", "b")
    rest = found.where("step > 1").join(of("a"), "a", "left").join(of("b"), "b", "left").where(apart).select("a", "b").checkpoint()
    if not rest.isEmpty():
        links.append(confirmed(docs, rest, similarity))
        group = groups(links)
    dense = found.where("a is null").select("tree", "path")
    chosen = dense if dense.isEmpty() else crowded(distinct, dense, group)
    if not chosen.isEmpty():
        links.append(confirmed(docs, rare_run_pairs(docs, chosen, similarity), similarity))
        group = groups(links)
    grouped = folded.join(group, folded["first"] == group["vertex"], "left").select("key", "n_shingles", F.coalesce("component", "first").alias("component_id"))
    alone = signed.where("n_shingles = 0 or key is null").select("key", "n_shingles", F.col("key").alias("component_id"))
    out = grouped.unionAll(alone)
    return out.select(F.col("key").alias(key), "n_shingles", "component_id", F.col("key").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.75) -> DataFrame:
    """The rows of ``df`` without those that have an earlier near duplicate."""
    dropped = near_duplicates(df, key, text, similarity).where("not kept").select(F.col(key).alias("key")).distinct().checkpoint()
    rows = df.select(F.struct("*").alias("row"), F.col(f"`{key}`").alias("key"))
    return rows.join(_broadcast(dropped), "key", "left_anti").select("row.*")
