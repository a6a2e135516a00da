"""From raw documents to token ids, in five stages.

Each stage takes (spark, docs, data_dir) and works on all documents that the stage before
it kept. ``run`` writes every stage's result as Parquet and hands it on, so a later stage
never repeats an earlier one's work.

    python corpus_pipeline.py <data_dir> <out_dir>
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import byte_bpe, exact_dedup, language_id, mixing, near_dedup
from tillroll.llm.jobs import held_out, new_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without a letter and those between two languages. Where no document
    has a label to learn from, all with a letter stay."""
    model = language_id.train(docs.where(~held_out()))
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(docs, model)
    return found.where((F.col("lang_pred") != language_id.UNKNOWN) & ~F.col("ambiguous")).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats documents so that the sources reach their target weights."""
    return mixing.mix(docs, weights=(3, 1, 2), share=1.5, most=2.0)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids and their byte offsets in place of the text."""
    return byte_bpe.encode(docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), new_folder(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(session, sys.argv[1]).write.parquet(sys.argv[2])
