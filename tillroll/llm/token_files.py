"""Token files: a corpus as token ids in key order, in few bytes, read back by table lookup.

Texts are encoded by a tokenizer of the ``tokenizers`` library and each document ends with
an end id. Ids are then numbered by how often they occur in the whole corpus, so the
frequent ones are small, and written with as many bytes as they need (one to four). The
lengths stand apart in control bytes, two bits for each id, so a reader looks up four
lengths at once in a table of 256 rows and never branches on the data.

Files are Parquet with one row for each document: ``shard`` (number of the file in key
order), ``key``, ``at`` (ids of the shard before this document), ``n_tokens``, ``control``
and ``data``; beside them lies the table of ids by rank. Only Spark writes and reads them,
so any store that Spark reaches will do, and a lost task is simply run again.

A null text is an empty one: its only id is the end id. Null keys come first; rows that
share a key are all kept, next to each other. An empty table gives files without rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, compress
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.arrow import CHUNK_BYTES, chunks, gather, small_batches, text_bytes

#: Lengths of the four ids that each control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


class WordIds(dict):
    """Word -> its number; ``ids`` holds the ids of all words, joined, and word ``i`` has those
    from ``edges[i]`` to ``edges[i + 1]``. Most words recur, and the tokenizer drops white space
    and joins nothing across it, so words can be encoded apart. A cache beyond ``most`` words
    is begun anew, which bounds memory and changes no result."""

    def __init__(self, path: str, most: int = 1_000_000):
        super().__init__()
        self.tokenizer, self.most = Tokenizer.from_file(path), most
        self.tokenizer.encode_special_tokens = True
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        normalise, split = self.tokenizer.normalizer.normalize_str, self.tokenizer.pre_tokenizer.pre_tokenize_str
        # Whether the tokenizer ignores case, and keeps letters together and apart from marks.
        self.folds = normalise("AZ") == "az"
        self.plain = self.folds and [piece for piece, _ in split(f"az{punctuation}")] == ["az", punctuation]
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[number for token, number in vocabulary.items() if token.endswith("</w>")]] = True
        self.clear()

    def clear(self) -> None:
        super().clear()
        self.ids, self.edges = np.zeros(0, self.kind), np.zeros(1, np.int64)

    def encoded(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(one.ids, self.kind) for one in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def add(self, words: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        self.update(zip(words, range(len(self), len(self) + len(words))))
        self.edges = np.concatenate([self.edges, self.edges[-1] + ends])
        self.ids = np.concatenate([self.ids, ids])

    def add_apart(self, words: list[str]) -> None:
        if words:
            each = self.encoded(words)
            self.add(words, np.concatenate(each), np.cumsum([len(own) for own in each]))

    def add_letters(self, words: list[str]) -> None:
        """Encode words of letters in one go: each ends with the only token that ends a word."""
        ids = self.encoded([" ".join(words)])[0]
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) == len(words):
            self.add(words, ids, ends)
        else:
            self.add_apart(words)

    def learn(self, words: list[str]) -> None:
        """Encode new words. Letters with marks behind them have the ids of the letters and
        those of the marks, so each is encoded once however they are combined."""
        stems = [word.rstrip(punctuation) for word in words]
        letters = [self.plain and stem.lower().isalpha() for stem in stems]
        self.add_letters([stem for stem in dict.fromkeys(compress(stems, letters)) if stem not in self])
        marked = [(word, stem, word[len(stem) :]) for word, stem, plain in zip(words, stems, letters) if plain and word != stem]
        others = chain((word for word, plain in zip(words, letters) if not plain), (marks for *_, marks in marked))
        self.add_apart([word for word in dict.fromkeys(others) if word not in self])
        if marked:
            parts = np.array([(self[stem], self[marks]) for _, stem, marks in marked]).ravel()
            starts, lengths = self.edges[parts], self.edges[parts + 1] - self.edges[parts]
            self.add([word for word, *_ in marked], gather(self.ids, starts, lengths), np.cumsum(lengths)[1::2])

    def encode(self, texts: list[bytes]) -> list[bytes]:
        if len(self) > self.most:
            self.clear()
        whole = pa.array(texts, pa.string())
        words = pc.ascii_split_whitespace(pc.ascii_lower(whole) if self.folds else whole)
        uses = words.flatten().dictionary_encode()
        distinct = uses.dictionary.to_numpy(zero_copy_only=False).tolist()
        numbers = np.array([self.get(word, -1) for word in distinct], np.int64)
        unknown = np.flatnonzero(numbers < 0).tolist()
        if unknown:
            new = [distinct[i] for i in unknown]
            self.learn(new)
            numbers[unknown] = [self[word] for word in new]
        used = numbers[uses.indices.to_numpy()]
        starts, lengths = self.edges[used], self.edges[used + 1] - self.edges[used]
        ids = gather(self.ids, starts, lengths)
        edges = np.append(0, np.cumsum(lengths))[words.offsets.to_numpy()].tolist()
        return [ids[first:end].tobytes() for first, end in zip(edges, edges[1:])]


@lru_cache(2)
def word_ids(path: str) -> WordIds:
    """One per process, so that its cache outlives a task."""
    return WordIds(path)


def tokenizer_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of whole numbers below 2^32."""
    more = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[: len(values)] = more
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    data = values.astype("<u4").view(np.uint8).reshape(-1, 4)
    return control.tobytes(), data[np.arange(4) <= more[:, None]].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    starts = np.cumsum(lengths) - lengths
    padded = np.frombuffer(data + bytes(3), np.uint8)
    values = padded[starts].astype(np.uint32)
    for i in range(1, int(lengths.max(initial=0))):
        values |= (padded[starts + i] * (lengths > i)).astype(np.uint32) << np.uint32(8 * i)
    return values


def write(df: DataFrame, folder: str, key: str = "doc_id", text: str = "text", path: str | None = None, end: int = 1) -> None:
    """Write the token files of ``df`` into ``folder``, which must not exist yet. ``path``
    names a tokenizer file that every executor can read."""
    spark, path = df.sparkSession, path or tokenizer_file()
    small_batches(df.sparkSession)
    docs = df.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    key_type = docs.schema["key"].dataType.simpleString()
    kind = word_ids(path).kind
    last = np.array([end], kind).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Tasks fill the cores already; threads of the tokenizer's own would only compete.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for batch in chunks(batches, "text", 4 * CHUNK_BYTES):
            data, ends = text_bytes(batch["text"])
            raw, ends = data.tobytes(), ends.tolist()
            ids = [own + last for own in word_ids(path).encode([raw[a:b] for a, b in zip(ends, ends[1:])])]
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(ids, pa.binary())], ["key", "ids"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch["ids"].to_pylist()), kind), minlength=len(total))
            found[: len(total)] += total
            total = found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "uses"])

    docs.mapInArrow(encode, f"key {key_type}, ids binary").write.option("compression", "zstd").parquet(f"{folder}/ids")
    ids = spark.read.parquet(f"{folder}/ids")
    uses = ids.select("ids").mapInArrow(count, "id long, uses long").groupBy("id").agg(F.sum("uses").alias("uses"))
    # At most one row for each id of the vocabulary.
    by_rank = [row.id for row in uses.orderBy(F.desc("uses"), "id").collect()]
    ranks = spark.createDataFrame([(rank, one) for rank, one in enumerate(by_rank)], "rank long, id long")
    ranks.coalesce(1).write.parquet(f"{folder}/ranks")
    rank_of = np.zeros(max(by_rank, default=0) + 1, np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank))
    shared = spark.sparkContext.broadcast(rank_of)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            values = [np.frombuffer(x.as_buffer(), kind) for x in batch["ids"]]
            packed = [pack(shared.value[x]) for x in values]
            sizes = np.array([len(x) for x in values], np.int64)
            ends = before + np.cumsum(sizes)
            before = int(ends[-1]) if len(ends) else before
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(ends), shard)),
                    pa.array(ends - sizes),
                    batch["key"],
                    pa.array(sizes),
                    pa.array([x for x, _ in packed], pa.binary()),
                    pa.array([x for _, x in packed], pa.binary()),
                ],
                ["shard", "at", "key", "n_tokens", "control", "data"],
            )

    # Ids are packed after the sort: finding the ranges reads the rows once more.
    ordered = ids.repartitionByRange("key").sortWithinPartitions("key")
    coded = ordered.mapInArrow(code, f"shard long, at long, key {key_type}, n_tokens long, control binary, data binary")
    coded.write.option("compression", "zstd").parquet(f"{folder}/tokens")


Batches = Iterator[pa.RecordBatch]


def read(spark: SparkSession, folder: str, then: tuple[Callable[[Batches], Batches], str] | None = None) -> DataFrame:
    """The documents of token files: ``key``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).

    ``then`` holds a function over batches of these columns and the schema of what it gives;
    it runs where the ids are decoded, so that they need not travel any further."""
    stored = spark.read.parquet(f"{folder}/tokens")
    by_rank = spark.read.parquet(f"{folder}/ranks").orderBy("rank").toPandas()["id"].to_numpy(np.uint32)
    shared = spark.sparkContext.broadcast(by_rank)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["control"].to_pylist(), batch["data"].to_pylist(), batch["n_tokens"].to_pylist())
            ids = [shared.value[unpack(*row)].astype("<u4").tobytes() for row in rows]
            yield pa.RecordBatch.from_arrays([batch["key"], batch["start"], batch["n_tokens"], pa.array(ids, pa.binary())], ["key", "start", "n_tokens", "ids"])

    # One row for each shard, however many documents they hold.
    sizes = stored.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    placed = stored.join(F.broadcast(sizes.select("shard", before.alias("before"))), "shard").withColumn("start", F.col("before") + F.col("at"))
    kind = stored.schema["key"].dataType.simpleString()
    each, schema = then or (iter, f"key {kind}, start long, n_tokens long, ids binary")
    return placed.select("key", "start", "n_tokens", "control", "data").mapInArrow(lambda batches: each(decode(batches)), schema)
