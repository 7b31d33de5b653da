"""Dealing documents to shards of nearly equal size.

Rows are put in one order by a hash of their text, so that equal texts lie side
by side, and the order is cut where the bytes run full. No task sorts more than a
small range of it: a sample in which large rows are likelier gives splitters,
ranges that got too many rows are divided again, each range is summed up on its
own, and the ranges' totals tell where each begins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from lakeshelf.session import checkpoint_root

ROW_OVERHEAD_BYTES = 16
ROWS_PER_RANGE = 250_000
RANGES_PER_SHARD = 4
SAMPLES_PER_RANGE = 25
# Low bits of the sort key come from the id: they spread the copies of one text.
COPY_BITS = 24
# Copies stay together if they fill no more than this share of a shard.
TOGETHER_SHARE = 0.02


def sort_key(text: Column, row_id: Column) -> Column:
    """A 64-bit key that orders rows by text hash, and copies of a text by id hash."""
    return F.shiftleft(F.shiftright(F.xxhash64(text), COPY_BITS), COPY_BITS).bitwiseOR(
        F.shiftrightunsigned(F.xxhash64(row_id), 64 - COPY_BITS))


def choose_splitters(rows: DataFrame, ranges: int) -> np.ndarray:
    """At most ``ranges - 1`` keys that cut the order into ranges of about equal bytes.

    Each row is drawn on its own, with a chance that follows its size, so no task compares
    it with others. A text whose copies hold several splitters is cut inside; any other
    splitter moves to the start of its text."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    drawn = rows.where(F.rand(7) * total < F.col("size") * (ranges * SAMPLES_PER_RANGE)).select("key").toPandas()["key"]
    keys = np.sort(drawn.to_numpy(np.int64))
    if not len(keys):
        return keys
    return place_splitters(keys[np.arange(1, ranges) * len(keys) // ranges])


def place_splitters(drawn: np.ndarray) -> np.ndarray:
    """Splitters in order. A text that holds several is cut inside and at both ends, so
    that its parts share no range with other texts; any other moves to the start of its text."""
    drawn = np.unique(drawn)
    texts, count = np.unique(drawn >> COPY_BITS, return_counts=True)
    cut = texts[count > 1]
    inside = np.isin(drawn >> COPY_BITS, cut)
    return np.unique(np.concatenate([drawn[inside], drawn[~inside] >> COPY_BITS << COPY_BITS, cut << COPY_BITS,
                                     (cut + 1) << COPY_BITS]))


def divide_ranges(ranged: DataFrame, splitters: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The splitters, and more of them inside ranges with over twice ``ROWS_PER_RANGE`` rows.

    Many short texts have few bytes and so draw few splitters. Here each row is as likely."""
    drawn = ranged.sample(min(1.0, SAMPLES_PER_RANGE / ROWS_PER_RANGE), 7).select("range", "key").toPandas()
    more = []
    for at, keys in drawn[counts[drawn["range"]] > 2 * ROWS_PER_RANGE].groupby("range")["key"]:
        pieces = -(-int(counts[at]) // ROWS_PER_RANGE)
        more.append(np.sort(keys.to_numpy(np.int64))[np.arange(1, pieces) * len(keys) // pieces])
    return np.union1d(splitters, place_splitters(np.concatenate(more))) if more else splitters


def text_extents(splitters: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each range that holds a part of a text, the bytes before the text and up to its
    end; -1 for other ranges. ``ends`` are the bytes before each range and in all."""
    begin, finish = np.full(len(splitters) + 1, -1), np.full(len(splitters) + 1, -1)
    low_bits = (1 << COPY_BITS) - 1
    for text in np.unique(splitters[splitters & low_bits != 0] >> COPY_BITS):
        first, last = np.searchsorted(splitters, [text << COPY_BITS, text << COPY_BITS | low_bits], "right")
        begin[first:last + 1], finish[first:last + 1] = ends[first], ends[last + 1]
    return begin, finish


def assign_ranges(rows: DataFrame, splitters: np.ndarray) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """The rows with the number of their ``range``, and each range's bytes and rows."""

    def find_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.searchsorted(splitters, batch["key"].to_numpy(), "right")
            yield batch.append_column("range", pa.array(found.astype(np.int32)))

    ranged = rows.mapInArrow(find_range, StructType([*rows.schema.fields, StructField("range", IntegerType())])).checkpoint()
    totals = ranged.groupBy("range").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).toPandas()
    sizes, counts = np.zeros(len(splitters) + 1, np.int64), np.zeros(len(splitters) + 1, np.int64)
    sizes[totals["range"]], counts[totals["range"]] = totals["size"], totals["rows"]
    return ranged, sizes, counts


def deal(docs: DataFrame, shards: int = 40, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id_column, size, text_crc32, shard, slot)``, one row per input row.

    ``size`` is the text's bytes in UTF-8 and 16 more; NULL has no bytes. Shards differ
    by little more than the largest row. ``slot`` numbers the rows of a shard from 0.
    Copies of a text share a shard unless they would fill a good part of it. Repeated
    rows get slots of their own; other columns are not read."""
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(id_column, (F.octet_length(text) + ROW_OVERHEAD_BYTES).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), sort_key(text, F.col(id_column)).alias("key")).checkpoint()
    ranges = max(shards * RANGES_PER_SHARD, rows.count() // ROWS_PER_RANGE)
    splitters = choose_splitters(rows, ranges)

    ranged, sizes, counts = assign_ranges(rows, splitters)
    if counts.max() > 2 * ROWS_PER_RANGE:
        splitters = divide_ranges(ranged, splitters, counts)
        ranged, sizes, counts = assign_ranges(rows, splitters)
    sizes, counts = np.cumsum([0, *sizes]), np.cumsum([0, *counts])
    text_begin, text_end = text_extents(splitters, sizes)
    target = max(1.0, sizes[-1] / shards)
    schema = StructType([*rows.schema.fields[:3], StructField("shard", IntegerType()), StructField("place", LongType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)) if (batches := [b for b in batches if b.num_rows]) else None
        if table is None:
            return
        size, text_of = table["size"].to_numpy(), table["key"].to_numpy() >> COPY_BITS
        at = table["range"][0].as_py()
        end = sizes[at] + np.cumsum(size)
        middle = end - size / 2
        first = np.flatnonzero(np.concatenate(([True], text_of[1:] != text_of[:-1])))
        group = np.repeat(np.arange(len(first)), np.diff([*first, len(size)]))
        begin, finish = (end - size)[first], np.append(end[first[1:] - 1], end[-1])
        if text_end[at] >= 0:
            begin, finish = text_begin[[at]], text_end[[at]]
        together = (finish - begin <= TOGETHER_SHARE * target)[group]
        middle = np.where(together, ((begin + finish) / 2)[group], middle)
        shard = np.minimum(middle / target, shards - 1).astype(np.int32)
        place = counts[at] + np.arange(len(size))
        yield from table.select(schema.names[:3]).append_column("shard", pa.array(shard)) \
            .append_column("place", pa.array(place)).to_batches()

    dealt = (ranged.repartitionById(len(splitters) + 1, "range").sortWithinPartitions("key", id_column)
             .mapInArrow(cut, schema).checkpoint())
    starts = dealt.groupBy("shard").agg(F.min("place").alias("shard_start"))
    return (dealt.join(F.broadcast(starts), "shard")  # a row per shard
            .select(id_column, "size", "text_crc32", "shard", (F.col("place") - F.col("shard_start")).alias("slot")))
