"""Vectors as short codes: each part of a vector is replaced by the nearest entry of a
codebook (product quantisation), learned by a few rounds of k-means over all vectors.

All arithmetic is exact. Components are scaled to whole numbers, and inner products come
from fast float64 matrix products: numbers are split into limbs so small that no sum in a
product reaches 2^53, and the limbs' products are put together again in 64-bit integers.
So results do not depend on the machine, the order of rows or the number of tasks. Equal
distances go to the entry with the lower index.

Rows whose vector is null or empty or holds null or non-finite components take no part, nor do
those without a key, with components so large that squared distances would not fit in 64
bits, or with another length than the vector of the smallest key. A length that the number
of parts does not divide gives parts that differ by one component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

BLOCK_ROWS = 4096


def limbs(numbers: np.ndarray, bits: int) -> list[np.ndarray]:
    """float64 arrays whose sum, the i-th times 2^(bits * i), is ``numbers``. All but the
    last are in 0..2^bits - 1; the last one keeps the sign."""
    split = []
    while np.abs(numbers).max(initial=0) >> bits:
        split.append((numbers & ((1 << bits) - 1)).astype(np.float64))
        numbers = numbers >> bits
    return [*split, numbers.astype(np.float64)]


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """left @ right.T of whole numbers, exact where the result fits in 64 bits."""
    bits = (53 - max(left.shape[1] - 1, 0).bit_length()) // 2
    total = np.zeros((len(left), len(right)), np.int64)
    for i, a in enumerate(limbs(left, bits)):
        for j, b in enumerate(limbs(right, bits)):
            total += (a @ b.T).astype(np.int64) << (bits * (i + j))
    return total


def nearest(rows: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of each row's nearest entry, and the squared distance."""
    distances = (book * book).sum(axis=1) - 2 * products(rows, book)
    chosen = distances.argmin(axis=1)
    return chosen, distances[np.arange(len(rows)), chosen] + (rows * rows).sum(axis=1)


def _rows(df: DataFrame, key: str, vector: str) -> DataFrame:
    rows = df.select(F.col(f"`{key}`").alias("key"), F.col(f"`{vector}`").cast("array<double>").alias("vector"), F.struct("*").alias("row"))
    return rows.where("key is not null and size(vector) > 0")


def _whole(batches: Iterator[pa.RecordBatch], scale: int, width: int | None = None) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The rows that take part, in blocks, and their scaled components, one after another."""
    for batch in batches:
        for first in range(0, batch.num_rows, BLOCK_ROWS):
            block = batch.slice(first, BLOCK_ROWS)
            lengths = pc.list_value_length(block["vector"]).to_numpy(zero_copy_only=False)
            row = np.repeat(np.arange(len(lengths)), lengths)
            values = np.floor(block["vector"].flatten().to_numpy(zero_copy_only=False) * scale)
            usable = np.full(len(lengths), True) if width is None else lengths == width
            usable[row[~(np.abs(values) < np.sqrt(2.0**60 / lengths[row]))]] = False  # also where it is not a number
            yield block.filter(pa.array(usable)), values[usable[row]].astype(np.int64)


def train(
    df: DataFrame, key: str = "vec_id", vector: str = "embedding", scale: int = 1024, parts: int = 4, entries: int = 256, rounds: int = 4
) -> list[np.ndarray]:
    """A codebook for each part. They start as the parts of the vectors with the smallest
    keys; each round replaces every entry by the mean, rounded down, of the parts nearest to
    it. Entries that are nearest to none stay. An empty table gives no codebooks."""
    rows = _rows(df, key, vector).select("key", "vector")
    usable = rows.mapInArrow(lambda batches: (block for block, _ in _whole(batches, scale)), rows.schema)
    smallest = usable.orderBy("key", "vector")
    width = smallest.select(F.size("vector")).first()
    if not width:
        return []
    width = width[0]
    first = smallest.where(F.size("vector") == width).limit(entries).collect()
    books = np.array_split(np.floor(np.array([row.vector for row in first]) * scale).astype(np.int64), parts, axis=1)
    widest = books[0].shape[1]
    totals = [F.sum(F.get("total", F.lit(i))).alias(f"t{i}") for i in range(widest)]
    for _ in range(rounds):

        def sums(batches: Iterator[pa.RecordBatch], books: list[np.ndarray] = books) -> Iterator[pa.RecordBatch]:
            total = [np.zeros_like(book) for book in books]
            counts = np.zeros((len(books), len(books[0])), np.int64)
            for _, vectors in _whole(batches, scale, width):
                for part, (own, book) in enumerate(zip(np.array_split(vectors.reshape(-1, width), len(books), axis=1), books)):
                    chosen, _ = nearest(own, book)
                    np.add.at(total[part], chosen, own)
                    counts[part] += np.bincount(chosen, minlength=len(book))
            part, entry = np.nonzero(counts)
            lists = pa.array([total[p][e] for p, e in zip(part, entry)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(counts[part, entry]), lists], ["part", "entry", "n", "total"])

        # One row for each entry of each codebook comes back, however many vectors there are.
        found = rows.select("vector").mapInArrow(sums, "part long, entry long, n long, total array<long>").groupBy("part", "entry").agg(F.sum("n").alias("n"), *totals)
        books = [book.copy() for book in books]
        for part, entry, n, *total in found.collect():
            books[part][entry] = np.array(total[: books[part].shape[1]], np.int64) // n
    return books


def compress(df: DataFrame, books: list[np.ndarray], key: str = "vec_id", vector: str = "embedding", scale: int = 1024) -> DataFrame:
    """``row`` (the columns of ``df``), ``code`` (the index of the nearest entry for each
    part) and ``error`` (the squared distance from the vector that the code stands for)."""
    width = sum(book.shape[1] for book in books)
    rows = _rows(df, key, vector).where(F.lit(bool(books)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, vectors in _whole(batches, scale, width):
            found = [nearest(own, book) for own, book in zip(np.array_split(vectors.reshape(-1, width), len(books), axis=1), books)]
            codes = pa.array(list(np.stack([chosen for chosen, _ in found], axis=1)), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([block["row"], codes, pa.array(sum(error for _, error in found))], ["row", "code", "error"])

    kind = df.select(F.struct("*").alias("row")).schema.add("code", ArrayType(LongType())).add("error", LongType())
    return rows.select("row", "vector").mapInArrow(encode, kind)


def restore(codes: np.ndarray, books: list[np.ndarray]) -> np.ndarray:
    """The scaled vectors that codes (one row for each vector) stand for."""
    return np.concatenate([book[codes[:, part]] for part, book in enumerate(books)], axis=1)
