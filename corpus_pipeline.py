"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)``, with the documents that the stage before
kept and the folder of tables, and returns a DataFrame. All but the last return the
columns of ``documents``.

A NULL text counts as empty, and the quality rules drop it with all other very short ones.
Rows that repeat each other are copies, of which one stays. Without documents, or if no
document is good enough, the result is empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.llm import exact_dedup, packing, pii, quality, simhash
from lakeshelf.llm.queries import tokenizer_path
from lakeshelf.session import new_run_folder
from lakeshelf.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.drop_poor(docs, quality.train(docs, read_table(spark, folder, "labels")))


def keep_one_of_equals(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of exact copies."""
    return exact_dedup.drop_copies(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data masked and the length brought up to date."""
    return pii.mask_personal_data(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4096 tokens."""
    return packing.pack(packing.token_pieces(docs, tokenizer_path("word_bpe_49k.json")))


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", keep_one_of_equals),
    ("near dedup", keep_one_of_similar),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to ``documents``; each one's result is written as Parquet and read again."""
    docs, store = read_table(spark, folder, "documents"), new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{store}/{number}")
        docs = spark.read.parquet(f"{store}/{number}")
    return docs
