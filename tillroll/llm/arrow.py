"""Helpers for tasks that work on Arrow batches with numpy.

Texts travel as Arrow string columns; the helpers expose their UTF-8 bytes without a
copy and cut batches into chunks of bounded size, so a task's memory depends on the
chunk size and its longest single text, not on how many rows a batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

CHUNK_BYTES = 1 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def small_batches(spark: SparkSession, rows: int = 500) -> None:
    """Hand texts to Python in small batches. Spark's usual 10,000 rows are meant for
    numbers; as many texts would fill an executor's memory beside its heap. A session
    with a setting of its own keeps it."""
    if spark.conf.get(BATCH_SETTING) == "10000":
        spark.conf.set(BATCH_SETTING, str(rows))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, joined, and the offsets where each begins and ends
    (one more than there are texts). A null text has no bytes."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(batches: Iterator[pa.RecordBatch], column: str, most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of ``column``; a longer value
    gets a batch of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        first = size = 0
        for row, more in enumerate(sizes.tolist()):
            if size and size + more > most:
                yield batch.slice(first, row - first)
                first, size = row, 0
            size += more
        if first < batch.num_rows:
            yield batch.slice(first)


def gather(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """pool[start : start + length] for every pair, joined."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return pool[:0]
    return pool[np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1])]


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """values[offsets[i] : offsets[i + 1]] as one list per row."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
