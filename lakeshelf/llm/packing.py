"""Packing tokenized documents into training sequences of a fixed length.

Documents longer than a sequence are cut; every other one stays whole. Groups
of pieces are packed by the sum-of-squares rule, longest piece first: a piece
goes where the squared counts of open sequences per remaining room become
smallest, which avoids piling up sequences with the same useless gap. The
sequences that stay underfull in each group are emptied and packed again
together, in fewer groups each time, until one group is left.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from lakeshelf.llm.batches import small_batches, strings
from lakeshelf.llm.word_tokens import word_tokenizer
from lakeshelf.session import checkpoint_root

BATCH_BYTES = 2 << 20
# A group holds about this many sequences: enough to leave hardly any gaps,
# few enough for one task.
GROUP_SEQUENCES = 256
# Sequences filled to this share are final; the others are packed again.
FULL_ENOUGH = 0.995


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id_column, piece, start, length, ids_crc32)``: each document's ids and its
    end id, cut every ``capacity`` ids. NULL and empty texts are one piece holding
    the end id. Repeated rows give repeated pieces; other columns are not read."""
    schema = StructType([docs.schema[id_column], StructField("piece", IntegerType()), StructField("start", LongType()),
                         StructField("length", LongType()), StructField("ids_crc32", LongType())])
    width, end = 4 * capacity, end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_file)
        for batch in small_batches(batches, text_column, BATCH_BYTES):
            row, piece, length, crc = [], [], [], []
            for i, ids in enumerate(tokenizer.encode(strings(batch[text_column]))):
                ids += end
                for k, at in enumerate(range(0, len(ids), width)):
                    part = ids[at:at + width]
                    row.append(i)
                    piece.append(k)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
            yield pa.RecordBatch.from_arrays(
                [batch[id_column].take(pa.array(row)), pa.array(piece, pa.int32()),
                 pa.array(np.multiply(piece, capacity), pa.int64()), pa.array(length, pa.int64()),
                 pa.array(crc, pa.int64())], schema.names)

    return docs.select(id_column, text_column).mapInArrow(run, schema)


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its offset there, by the sum-of-squares rule.

    Among the open sequences with room, the piece takes the kind of gap that
    lowers the sum of squared gap counts most, the smallest of equals; only if
    none has room does it open a new one."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    count = np.zeros(capacity + 1, np.int64)  # a full sequence, with gap 0, isn't counted
    opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        had = count[size:]
        change = np.where(had > 0, count[:capacity + 1 - size] - had, capacity * capacity)
        gap = size + int(change.argmin())
        if count[gap]:
            chosen = open_by_gap[gap].pop()
            count[gap] -= 1
        else:
            gap, chosen, opened = capacity, opened, opened + 1
        sequence[i], offset[i] = chosen, capacity - gap
        if gap > size:
            open_by_gap[gap - size].append(chosen)
            count[gap - size] += 1
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = 4096, length_column: str = "length") -> DataFrame:
    """All rows and columns of ``pieces`` with ``sequence_id`` and ``offset``, which
    replace columns of those names. Lengths must lie between 1 and ``capacity``;
    offsets have no gaps. An empty table gives an empty one."""
    checkpoint_root(pieces.sparkSession)
    rows = pieces.drop("sequence_id", "offset")
    kept = rows.columns
    left = rows.select(F.struct(*kept).alias("row"), F.col(length_column).cast("long").alias("size")).checkpoint()
    schema = StructType([*left.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType()),
                         StructField("filled", LongType())])
    final, turn, groups = None, 0, None
    while True:
        tokens = left.agg(F.sum("size")).first()[0] or 0
        wanted = max(1, -(-tokens // (capacity * GROUP_SEQUENCES)))
        last = wanted == 1 or groups is not None and wanted > 0.8 * groups
        groups = wanted
        packed = (left.withColumn("group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
                  .groupBy("group").applyInArrow(_group_packer(capacity, turn), schema))
        if not last:
            packed = packed.checkpoint()
        done = packed if last else packed.where(F.col("filled") >= FULL_ENOUGH * capacity)
        final = done if final is None else final.unionByName(done)
        if last:
            return final.select("row.*", "sequence_id", "offset")
        left = packed.where(F.col("filled") < FULL_ENOUGH * capacity).select("row", "size")
        turn += 1


def _group_packer(capacity: int, turn: int):
    """Packs one group; sequence ids differ between groups and turns."""

    def run(table: pa.Table) -> pa.Table:
        lengths = table["size"].to_numpy()
        sequence, offset = place(lengths, capacity)
        filled = np.bincount(sequence, lengths).astype(np.int64)[sequence]
        first = (turn << 58) + (table["group"][0].as_py() << 24)
        return table.select(["row", "size"]).append_column("sequence_id", pa.array(sequence + first)) \
            .append_column("offset", pa.array(offset)).append_column("filled", pa.array(filled))

    return run
