"""The operators over a folder of tables, each with digests in place of long columns."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.llm import (alignment, bpe, exact_dedup, html_text, packing, pii, quality, ranked_search, repeated_passages, sharding,
                           simhash, token_files, toxicity)
from lakeshelf.session import new_run_folder
from lakeshelf.sources.tables import read_table as table


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with a byte-level vocabulary and decode it again."""
    path = tokenizer_path("byte_bpe_50k.json")
    decoded = bpe.decode(bpe.encode(table(spark, folder, "documents"), path), path)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens."""
    return packing.pack(packing.token_pieces(table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json")))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Count and locate personal data in every document."""
    found = pii.personal_data(table(spark, folder, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*pii.BASE_KINDS))
    return found.select("doc_id", *map(count, pii.BASE_KINDS), F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents to 40 shards of nearly equal bytes."""
    return sharding.deal(table(spark, folder, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by counts and by a classifier trained on the labelled ones."""
    docs = table(spark, folder, "documents")
    return quality.quality_report(docs, quality.train(docs, table(spark, folder, "labels")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents to a token store and read them back."""
    store = new_run_folder(spark, "tokens") + "/store"
    token_files.write_tokens(table(spark, folder, "documents"), store, tokenizer_path("word_bpe_49k.json"))
    return token_files.read_tokens(spark, store).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Find documents that are equal but for white space."""
    return exact_dedup.mark_copies(table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 bytes or more that an earlier document has."""
    found = repeated_passages.remove_repeated_passages(table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked."""
    return simhash.near_copy_groups(table(spark, folder, "documents")).withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def toxic_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity, with a model that never saw the labels of a quarter of them."""
    docs = table(spark, folder, "documents")

    def held_out(column: str) -> Column:
        return F.crc32(F.col(column).cast("string").cast("binary")) % 4 == 2

    model = toxicity.train(docs, table(spark, folder, "labels").where(~held_out("doc_id")))
    return toxicity.score(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "score",
                                              (F.col("score") >= 0.3).cast("int").alias("predicted"))


def token_links(spark: SparkSession, folder: str) -> DataFrame:
    """Link the tokens of two vocabularies in every document."""
    aligned = alignment.align(table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"),
                              tokenizer_path("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignment.count_links(aligned.withColumn("groups_sha256", digest).drop("groups"))


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return ranked_search.best_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"), 10)
