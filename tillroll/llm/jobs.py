"""The operators of this package applied to the tables of a data folder. Each function
takes (spark, data_dir) and returns one row for each document, query or conversation."""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import byte_bpe, chat, compression, exact_dedup, language_id, licenses, manifest, mixing, near_dedup
from tillroll.llm import token_counts, token_files, top_k, toxicity
from tillroll.llm.arrow import small_batches
from tillroll.session import shared_root


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def new_folder(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run's files, in the storage that executors share."""
    return f"{shared_root(spark)}/tillroll/{job}/{uuid.uuid4().hex}"


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and tokens of every document under a unigram model."""
    return token_counts.token_counts(_table(spark, data_dir, "documents"))


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of its exact copies."""
    return exact_dedup.duplicate_groups(_table(spark, data_dir, "documents"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document by byte-level BPE and decode it again, as digests."""
    path = byte_bpe.rank_file()
    small_batches(spark)

    # Both directions run in one Python task: two of them in a row within one Spark task can
    # wait for each other without end.
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_bpe.encode_batches(batches, path):
            told = [" ".join(map(str, ids)).encode() for ids in batch["ids"].to_pylist()]
            decoded = [text.as_buffer() for part in byte_bpe.decode_batches(iter([batch]), path) for text in part["decoded"]]
            sums = [pa.array([hashlib.sha256(value).hexdigest() for value in values]) for values in (told, decoded)]
            counts = pc.list_value_length(batch["ids"]).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch["row"], counts, *sums], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    docs = _table(spark, data_dir, "documents").select(F.col("doc_id").alias("row"), "text")
    return docs.mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expected severity of every document, learned from the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    return toxicity.severity(docs, toxicity.train(docs, _table(spark, data_dir, "labels")))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a mix of one and a half times the corpus takes every document."""
    return mixing.mixed_sizes(_table(spark, data_dir, "documents"), weights=(3, 1, 2), share=1.5, most=2.0)


def held_out(key: str = "doc_id") -> Column:
    """A third of the documents, by their key, that classifiers never learn from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those not held out."""
    docs = _table(spark, data_dir, "documents")
    found = language_id.identify(docs, language_id.train(docs.where(~held_out())))
    return found.select("row.doc_id", held_out("row.doc_id").alias("held_out"), "lang_pred", "score", "ambiguous")


def write_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and read every document's ids back from them."""
    folder = new_folder(spark, "token_files")
    token_files.write(_table(spark, data_dir, "documents"), folder)

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = pa.array([zlib.crc32(ids.as_buffer()) for ids in batch["ids"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["key"], batch["start"], batch["n_tokens"], sums], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return token_files.read(spark, folder, (checksums, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"))


def format_chats(conversations: DataFrame) -> DataFrame:
    """Write conversations as training text with a loss mask, and digests of what is read
    back: all turns, and the text under the mask."""
    spark = conversations.sparkSession
    folder = new_folder(spark, "chats")
    chat.format_conversations(conversations).write.parquet(folder)
    stored = spark.read.parquet(folder).select("conv_id", chat.formatted().alias("text"), chat.loss_text().alias("loss"))
    turns = stored.withColumn("turns", chat.read_turns(F.col("text")))
    told = F.array_join(F.transform("turns", lambda one: F.concat(one["role"], F.lit("\n"), one["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("text").cast("long").alias("formatted_chars"),
    )


def search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return top_k.top_k(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices in every document. Those that name a common license word for
    word are counted; notices with typing errors and other phrases add labels."""
    found = licenses.find_notices(_table(spark, data_dir, "documents").select("doc_id", "text"))
    exact = F.filter("notices", lambda one: (one["edits"] == 0) & one["notice"].isin(*licenses.NAMES))
    labels = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.col(notices)["label"])), ",")
    closeness = F.transform("notices", lambda one: 1 - one["edits"] / F.char_length(one["notice"]))
    return found.withColumn("exact", exact).select(
        "doc_id",
        "n_words",
        F.size("exact").cast("long").alias("n_base"),
        F.array_min(F.col("exact.first_word")).alias("first_word"),
        F.array_max(F.col("exact.first_word")).alias("last_word"),
        labels("exact").alias("base_labels"),
        labels("notices").alias("labels"),
        F.coalesce(F.array_max(closeness), F.lit(0.0)).alias("score"),
    )


def check_copy(documents: DataFrame, copy: DataFrame) -> DataFrame:
    """Write the documents' manifest and check every row of a copy against it."""
    folder = new_folder(documents.sparkSession, "manifest")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    manifest.build(documents, folder, columns, key="doc_id", group="source")
    return manifest.verify(copy, folder, columns, key="doc_id")


def compress_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector as four bytes, with its error and that of all vectors of its label."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    books = compression.train(vectors)
    told = ",".join(str(x) for book in books for x in book.ravel().tolist())
    code = F.array_join(F.transform("code", lambda i: F.lpad(F.lower(F.hex(i)), 2, "0")), "")
    coded = compression.compress(vectors, books).select("row.vec_id", "row.label", code.alias("code"), "error")
    folder = new_folder(spark, "codes")
    coded.write.parquet(folder)
    coded = spark.read.parquet(folder)
    errors = coded.groupBy(F.col("label").alias("name")).agg(F.sum("error").alias("label_error"))
    digest = F.lit(hashlib.sha256(told.encode()).hexdigest())
    return coded.join(errors, F.col("label").eqNullSafe(F.col("name"))).select("vec_id", "code", "error", "label_error", digest.alias("codebooks_sha256"))
