"""Token ids on disk: short documents compressed one by one with a shared dictionary.

A token store is a folder with three Parquet tables, so it can lie wherever
Spark can write, and a task that is run again leaves no half-written file:

* ``dictionary``: the zstandard dictionary and its SHA-256, one row;
* ``documents``: sorted by document id, one row per document with its number
  of ids, the ids before it in its file, the dictionary's hash, and its ids as
  a zstandard frame. Small row groups and sorted ids let a reader fetch one
  document without reading its file whole;
* ``files``: the number of ids before each file.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from lakeshelf.llm.batches import small_batches, strings
from lakeshelf.llm.word_tokens import word_tokenizer

BATCH_BYTES = 2 << 20
LEVEL = 1
ROW_GROUP_BYTES = 4 << 20


def train_dictionary(docs: DataFrame, tokenizer_file: str, text_column: str = "text",
                     sample_rows: int = 1000, sample_chars: int = 20_000, size: int = 65_536) -> bytes:
    """A dictionary for serialized ids, trained on a random sample of at most ``sample_rows``
    whole texts. Texts of over ``sample_chars`` characters are not drawn: a dictionary only
    helps short ones. Too little text gives a dictionary of plain content, none an empty one."""
    rows = docs.count()
    if not rows:
        return b""
    sample = (docs.select(F.col(text_column).alias("text")).sample(min(1.0, 1.2 * sample_rows / rows), 1)
              .where(F.char_length("text") <= sample_chars).limit(sample_rows).collect())
    samples = [x for x in word_tokenizer(tokenizer_file).encode([r["text"] for r in sample]) if x]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[:size]


@lru_cache(maxsize=1)
def _codecs(dictionary: bytes) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    if shared:
        shared.precompute_compress(LEVEL)  # else every document would take it in anew
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=shared), zstandard.ZstdDecompressor(dict_data=shared)


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 1, id_column: str = "doc_id",
                 text_column: str = "text") -> None:
    """Write the ids of every whole text, each followed by ``end_id``, as a token
    store in the new folder ``folder``. NULL and empty texts hold the end id alone;
    repeated rows are stored each; other columns are not read."""
    spark = docs.sparkSession
    dictionary = train_dictionary(docs, tokenizer_file, text_column)
    digest, end = hashlib.sha256(dictionary).hexdigest(), end_id.to_bytes(4, "little")
    schema = StructType([docs.schema[id_column], StructField("n_tokens", LongType()), StructField("frame", BinaryType()),
                         StructField("before", LongType())])

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, (compressor, _), total = word_tokenizer(tokenizer_file), _codecs(dictionary), 0
        for batch in small_batches(batches, text_column, BATCH_BYTES):
            ids = [x + end for x in tokenizer.encode(strings(batch[text_column]))]
            counts = np.array([len(x) // 4 for x in ids])
            ends = total + np.cumsum(counts)
            yield pa.RecordBatch.from_arrays([batch[id_column], pa.array(counts), pa.array([compressor.compress(x) for x in ids], pa.binary()),
                                              pa.array(ends - counts)], schema.names)
            total = int(ends[-1])

    in_order = docs.select(id_column, text_column).repartitionByRange(id_column).sortWithinPartitions(id_column)
    (in_order.mapInArrow(compress, schema).withColumns({"file": F.spark_partition_id(), "dictionary_sha256": F.lit(digest)})
     .write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(f"{folder}/documents"))
    order = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    (spark.read.parquet(f"{folder}/documents").groupBy("file").agg(F.sum("n_tokens").alias("n"))
     .select("file", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("file_start"))
     .write.parquet(f"{folder}/files"))
    spark.createDataFrame([(digest, dictionary)], "sha256 string, dictionary binary").write.parquet(f"{folder}/dictionary")


def read_tokens(spark: SparkSession, folder: str, id_column: str = "doc_id") -> DataFrame:
    """``(id_column, start, n_tokens, ids)`` of a token store: ``start`` counts the ids of
    all documents before it, ``ids`` are little-endian unsigned 32-bit numbers. Filter on
    the id column to read single documents. Fails if the dictionary isn't the one the
    documents were written with."""
    kept = spark.read.parquet(f"{folder}/dictionary").first()
    digest, dictionary = kept["sha256"], bytes(kept["dictionary"])
    documents = spark.read.parquet(f"{folder}/documents").join(spark.read.parquet(f"{folder}/files"), "file")
    rows = documents.select(id_column, (F.col("file_start") + F.col("before")).alias("start"), "n_tokens", "frame",
                            "dictionary_sha256")
    schema = StructType([*rows.schema.fields[:3], StructField("ids", BinaryType())])

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, decompressor = _codecs(dictionary)
        for batch in batches:
            if set(batch["dictionary_sha256"].unique().to_pylist()) - {digest}:
                raise ValueError(f"{folder} holds documents written with another dictionary")
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                ids = pa.array([decompressor.decompress(x) for x in part["frame"].to_pylist()], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns[:3], ids], schema.names)

    return rows.mapInArrow(expand, schema)
