"""Texts that differ by a typing error or two.

Comparing every text with every other grows with the square of their number. Here two texts
are compared if the same is left of their first 24 characters once two of them are dropped.
Texts up to two edits apart always share such a rest: an edit costs each of them one character
at most, those pushed across the end of the window included.

A text has up to 276 rests, too many to shuffle. Rests are dealt out by four of their characters
instead, which takes 15 copies of a text: each of the four is the text's own at that place, or
one or two places on, where characters before it were dropped. A task makes the rests of the
copies that it gets and sorts them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.dedup import ROWS_PER_TASK

WINDOW = 24
# Places in a rest, from 0, whose characters say where it is dealt to.
PLACES = (3, 8, 13, 18)
# Pairs of rows that a task hands on at once.
CHUNK = 10_000


def _drops() -> dict[tuple[int, ...], np.ndarray]:
    """The pairs of characters to drop, by how far each of PLACES moves in the text."""
    by_moves: dict[tuple[int, ...], list[tuple[int, int]]] = {}
    for i, j in combinations(range(WINDOW), 2):
        by_moves.setdefault(tuple((i <= p) + (j <= p + 1) for p in PLACES), []).append((i, j))
    return {moves: np.array(pairs).T for moves, pairs in by_moves.items()}


DROPS = _drops()


def _rests(texts: list[str], drops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the rests of all texts, and the number of the text that each belongs to."""
    # Short texts are filled up with a code that no character has.
    codes = np.full((len(texts), WINDOW), 0x110000, np.uint64)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)).clip(max=WINDOW)
    joined = "".join(text[:WINDOW] for text in texts).encode("utf-32-le", "surrogatepass")
    codes[np.arange(WINDOW) < sizes[:, None]] = np.frombuffer(joined, np.uint32)
    codes = (codes + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    codes = (codes ^ codes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    powers = np.cumprod(np.full(WINDOW + 2, 0x94D049BB133111EB, np.uint64))
    # A rest's hash is a sum over its characters; those behind a dropped one move up.
    sums = np.zeros((3, len(texts), WINDOW + 1), np.uint64)
    for moved in range(3):
        np.cumsum(codes * powers[2 - moved : WINDOW + 2 - moved], axis=1, out=sums[moved, :, 1:])
    i, j = drops
    rests = sums[0][:, i] + sums[1][:, j] - sums[1][:, i + 1] + sums[2][:, -1:] - sums[2][:, j + 1]
    # Of the fillers only two are worth dropping.
    owner, drop = np.nonzero(j < sizes[:, None] + 2)
    return rests[owner, drop], owner


def _sharing(rests: np.ndarray, owners: np.ndarray) -> Iterator[np.ndarray]:
    """Pairs of different owners of one rest, as two rows of an array."""
    order = np.argsort(rests)
    rests, owners = rests[order], owners[order]
    at, apart = np.arange(len(rests)), 1
    while len(at := at[at + apart < len(rests)]) and len(at := at[rests[at] == rests[at + apart]]):
        pairs = np.sort(np.stack([owners[at], owners[at + apart]]), axis=0)
        yield np.unique(pairs[:, pairs[0] < pairs[1]], axis=1)
        apart += 1


def _each_with(left: np.ndarray, right: np.ndarray, first: np.ndarray, count: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every ``left`` value with all places of its group ``right``, which begins at ``first`` and has
    ``count`` places: about CHUNK pairs at a time, or one group."""
    sizes = count[right]
    chunk = np.cumsum(sizes) // CHUNK
    for part in np.split(np.arange(len(left)), np.flatnonzero(np.diff(chunk)) + 1):
        own = sizes[part]
        within = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
        yield np.repeat(left[part], own), np.repeat(first[right[part]], own) + within


def near_rows(rows: DataFrame, column: str) -> DataFrame:
    """Pairs of rows whose texts in ``column`` are one or two edits apart: all columns with _a and
    _b behind their names, and ``edits``. Either row may come first, and a pair may be listed more
    than once. NULL and empty texts have no pairs."""
    rows = rows.where(F.col(column) != "")
    names = rows.columns
    copies = [
        F.struct(F.lit(n).cast("byte").alias("moves"), F.hash(*(F.substring(column, p + m + 1, 1) for p, m in zip(PLACES, moves))).alias("place"))
        for n, moves in enumerate(DROPS)
    ]
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() * len(copies) / ROWS_PER_TASK))
    dealt = rows.select("*", F.inline(F.array(*copies))).repartition(tasks, "place").drop("place")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (received := list(batches)):
            return
        table = pa.Table.from_batches(received).combine_chunks()
        moves, texts = table["moves"].to_numpy(), pc.dictionary_encode(table[column]).combine_chunks()
        text_of, texts = texts.indices.to_numpy(), texts.dictionary
        found = []
        for n, drops in enumerate(DROPS.values()):
            own = np.unique(text_of[moves == n])
            rests, owner = _rests(texts.take(pa.array(own)).to_pylist(), drops)
            found.append((rests, own[owner]))
        # Rows that share a text are not compared with each other. Each counts once, however many
        # of its copies came here.
        least = np.full(len(texts), len(DROPS))
        np.minimum.at(least, text_of, moves)
        once = np.flatnonzero(moves == least[text_of])
        once = once[np.argsort(text_of[once], kind="stable")]
        count = np.bincount(text_of[once], minlength=len(texts))
        first = np.cumsum(count) - count
        for one, two in _sharing(*(np.concatenate(part) for part in zip(*found))):
            for other, a in _each_with(two, one, first, count):
                for pair in _each_with(a, other, first, count):
                    sides = [table.select(names).take(pa.array(once[side])) for side in pair]
                    columns = [side[name] for side in sides for name in names]
                    yield from pa.table(columns, [f"{name}_{x}" for x in "ab" for name in names]).to_batches()

    kinds = ", ".join(f"`{f.name}_{x}` {f.dataType.simpleString()}" for x in "ab" for f in rows.schema)
    return dealt.mapInArrow(compare, kinds).withColumn("edits", F.levenshtein(f"{column}_a", f"{column}_b", 2)).where("edits > 0")


def within_two_edits(texts: DataFrame, column: str) -> DataFrame:
    """(text_a, text_b, edits): all pairs of different values of ``column`` that one or two
    inserted, deleted or replaced characters turn into each other, with text_a < text_b.
    NULL and empty values have no pairs."""
    near = near_rows(texts.select(F.col(column).alias("text")).distinct(), "text")
    return near.select(F.least("text_a", "text_b").alias("text_a"), F.greatest("text_a", "text_b").alias("text_b"), "edits").distinct()
