"""Exact top-k search by inner product with Fagin's threshold algorithm.

Vectors are dealt into slots of a few thousand. A task sorts its slot once along every
dimension. For each query it reads the lists from the end that scores highest, scores each
row it meets in full, and stops when even a vector made of the values last read could not
reach the k-th best score. The slots' winners are then ranked per query.

Queries are a stated set that meets all vectors, slot by slot; they stream past a slot in
batches, so memory depends on the slot's size alone.

Rows whose vector is null or holds null or non-finite values take no part, nor do rows
without a key. Only vectors of the same length are compared, and a query never finds rows
with its own key. Equal scores rank by the smaller key. Scores are 64-bit integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOT_ROWS = 8192


def whole_numbers(vector: str, scale: int) -> Column:
    """floor(scale * x) of every component; null for a vector that takes no part."""
    values = F.transform(F.col(f"`{vector}`"), lambda x: x.cast("double"))
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(values, lambda x: F.floor(x * scale)))


class SortedLists:
    """Vectors of one length, sorted along every dimension."""

    def __init__(self, keys: np.ndarray, vectors: np.ndarray):
        order = np.argsort(keys, kind="stable")  # so that of equal scores the smaller key comes first
        self.keys, self.vectors = keys[order], vectors[order]
        self.lists = np.argsort(self.vectors.T, axis=1, kind="stable")
        self.largest = int(np.abs(self.vectors).max(initial=0))
        self.floats = self.vectors.astype(np.float64)

    def best(self, key: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys and scores of the k best rows."""
        # Doubles hold every sum exactly below 2^53 and multiply much faster.
        exact = self.largest * int(np.abs(query).max(initial=0)) * max(len(query), 1) < 2**53
        vectors, query = (self.floats, query.astype(np.float64)) if exact else (self.vectors, query)
        up, down, depth = np.flatnonzero(query < 0), np.flatnonzero(query > 0), 2 * k
        while True:
            met = np.zeros(len(self.keys), bool)
            met[self.lists[up, :depth]] = met[self.lists[down, -depth:]] = True
            rows = np.flatnonzero(met)
            # Once an eighth has been met, scoring the rest too costs less than reading on.
            whole = 8 * len(rows) >= len(self.keys) or not len(rows)
            rows = np.flatnonzero(self.keys != key) if whole else rows[self.keys[rows] != key]
            scores = (vectors @ query)[rows] if whole else vectors[rows] @ query
            if len(rows) > k:
                close = np.flatnonzero(scores >= np.partition(scores, len(rows) - k)[len(rows) - k])
                rows, scores = rows[close], scores[close]
            top = np.argsort(-scores, kind="stable")[:k]
            if whole:
                break
            bound = vectors[self.lists[up, depth - 1], up] @ query[up] + vectors[self.lists[down, -depth], down] @ query[down]
            if len(top) == k and scores[top[-1]] > bound:
                break
            depth *= 4
        return self.keys[rows[top]], scores[top].astype(np.int64)


def top_k(df: DataFrame, queries: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """(query_id, rank from 1, key, score): for each row that ``queries`` selects, the k
    other rows with the highest inner product of vectors scaled to whole numbers."""
    rows = df.select(F.col(f"`{key}`").cast("long").alias("key"), whole_numbers(vector, scale).alias("vector"), queries.alias("asks"))
    rows = rows.where("key is not null and vector is not null")
    slots = max(1, -(-df.count() // SLOT_ROWS))
    stored = rows.select(F.pmod(F.xxhash64("key"), F.lit(slots)).alias("slot"), F.lit(False).alias("asks"), "key", "vector")
    asked = rows.where("asks").select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slots - 1).cast("long"))).alias("slot"), "asks", "key", "vector")
    # A slot's own rows come first, then the queries. Lengths are kept apart.
    dealt = stored.unionAll(asked).withColumn("length", F.size("vector"))
    dealt = dealt.repartition("slot", "length").sortWithinPartitions("slot", "length", "asks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, lists = None, [], None
        for batch in batches:
            slot, length, asks = (batch[name].to_numpy(zero_copy_only=False) for name in ("slot", "length", "asks"))
            edges = np.flatnonzero((np.diff(slot) != 0) | (np.diff(length) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
            for first, end in zip([0, *edges], [*edges, len(slot)]):
                part = batch.slice(first, end - first)
                keys = part["key"].to_numpy()
                vectors = part["vector"].flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(keys), length[first])
                if at != (slot[first], length[first]):
                    at, held, lists = (slot[first], length[first]), [], None
                if not asks[first]:
                    held.append((keys, vectors))
                    continue
                if lists is None and held:
                    lists = SortedLists(np.concatenate([x for x, _ in held]), np.concatenate([x for _, x in held]))
                if lists is None:
                    continue
                found = [lists.best(key, query, k) for key, query in zip(keys.tolist(), vectors)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(keys, [len(x) for x, _ in found])),
                        pa.array(np.concatenate([x for x, _ in found])),
                        pa.array(np.concatenate([x for _, x in found])),
                    ],
                    ["query_id", "key", "score"],
                )

    found = dealt.mapInArrow(run, "query_id long, key long, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "key")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", F.col("key").alias(key), "score")
