"""Which tokens of two vocabularies stand for the same characters.

Both tokenizers cut a text into tokens; a token of one is linked to each token of the
other with which it shares bytes. Where tokens of both end at the same byte, the text is
cut into groups, the smallest passages that both can write. All documents of a batch are
walked at once: arrays hold each one's place in both token lists, and every step emits one
link per document and moves on whichever token ends first.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from lakeshelf.llm.batches import small_batches, strings
from lakeshelf.llm.bpe import PIECES, ByteBpe
from lakeshelf.session import new_run_folder

BATCH_BYTES = 1 << 20
# A longer document is walked from several places at once, each this many tokens long.
LANE_TOKENS = 512
# Words kept with their ids by each Python worker, at most.
REMEMBERED_WORDS = 250_000
# Documents whose link counts are looked up together.
BLOCK_ROWS = 4096

# White space that a tokenizer may join to a space beside it.
UNEVEN = re.compile(r"\A\s| \s| \Z")


class TokenizerPair:
    """A byte-level vocabulary (A) whose ids follow the order of its merges, and a
    sentencepiece model (B)."""

    def __init__(self, a_file: str, b_file: str):
        a = ByteBpe(a_file)
        special = set(a.special.values())
        self.a = tiktoken.Encoding("a", pat_str=PIECES.pattern, special_tokens={},
                                   mergeable_ranks={t: i for i, t in enumerate(a.token_bytes) if i not in special})
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_file)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.a_lengths, self.b_lengths = (np.array([*map(len, tokens)]) for tokens in (a.token_bytes, self.b_bytes))
        # The decimal ids with what may follow each: , or | in A; , or ; or nothing in B.
        written = [f"{i}{end}" for i in range(len(a.token_bytes)) for end in ",|"]
        self.b_written = len(written)
        self.written = pa.array(written + [f"{i}{end}" for i in range(len(pieces)) for end in (",", ";", "")])
        self.known: dict[str, tuple[bytes, bytes]] = {}

    def encode(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        """Each text's ids in A and in B, as 32-bit numbers; A reads a space before the text,
        as B adds one. Empty texts, and those that B's tokens don't give back, have none.

        Both tokenizers treat words apart, so a word is encoded once. A text with white
        space beside a space is encoded whole."""
        words = [[text] if UNEVEN.search(text) else text.split(" ") for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = list(set().union(*words).difference(self.known))
        for word, b in zip(new, self.b.encode(new, num_threads=1)):
            same = b"".join([self.b_bytes[i] for i in b]) == b" " + word.encode()
            self.known[word] = (np.array(self.a.encode_ordinary(" " + word), np.int32).tobytes(),
                                np.array(b, np.int32).tobytes()) if same else (b"", b"")
        found = []
        for parts in words:
            pairs = [self.known[word] for word in parts]
            whole = all(b for _, b in pairs)
            found.append((b"".join([a for a, _ in pairs]), b"".join([b for _, b in pairs])) if whole else (b"", b""))
        for text, parts in zip(texts, words):
            if parts[0] is text and len(text) > 100:
                self.known.pop(text, None)
        return found


@lru_cache(maxsize=2)
def tokenizer_pair(a_file: str, b_file: str) -> TokenizerPair:
    """One pair per Python worker and files."""
    return TokenizerPair(a_file, b_file)


def walk(a_ends: np.ndarray, b_ends: np.ndarray, a_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(a, b, cut)`` of every link: the places of both tokens, and whether they end together.

    The ends count bytes through all documents of the batch; ``a_counts`` holds the number of
    A tokens of each document."""
    lanes = -(-a_counts // LANE_TOKENS)
    last = np.cumsum(a_counts)
    number = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    a = np.repeat(last - a_counts, lanes) + number * LANE_TOKENS
    stop = np.minimum(a + LANE_TOKENS, np.repeat(last, lanes))
    b = np.searchsorted(b_ends, np.concatenate(([0], a_ends))[a], "right")
    links = []
    while len(a):
        a_end, b_end = a_ends[a], b_ends[b]
        links.append((a, b, a_end == b_end))
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return tuple(map(np.concatenate, zip(*links))) if links else (a, b, a > 0)


def align(docs: DataFrame, a_file: str, b_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id_column, n_a, n_b, n_groups, groups, pairs, links)``, one row per input row.

    ``groups`` holds the ids of each group in order, as ``a1,a2|b1;a3|b2,b3``. ``pairs`` holds
    the distinct linked pairs of ids (B's times 2**32, plus A's), ``links`` how many links each
    has. NULL, empty texts and texts that B doesn't give back byte for byte have no tokens.
    Other columns are not read."""
    schema = StructType([docs.schema[id_column], *(StructField(c, LongType()) for c in ("n_a", "n_b", "n_groups")),
                         StructField("groups", StringType()), StructField("pairs", ArrayType(LongType())),
                         StructField("links", ArrayType(IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(a_file, b_file)
        for batch in small_batches(batches, text_column, BATCH_BYTES):
            columns = align_batch(pair, strings(batch[text_column]))
            yield pa.RecordBatch.from_arrays([batch[id_column], *columns], schema.names)

    return docs.select(id_column, text_column).mapInArrow(run, schema)


def align_batch(pair: TokenizerPair, texts: list[str]) -> list[pa.Array]:
    """The columns that ``align`` adds, for one batch."""
    encoded = pair.encode(texts)
    n_a, n_b = (np.array([len(x[side]) // 4 for x in encoded]) for side in (0, 1))
    a_ids, b_ids = (np.frombuffer(b"".join([x[side] for x in encoded]), np.int32).astype(np.int64) for side in (0, 1))
    a, b, cut = walk(np.cumsum(pair.a_lengths[a_ids]), np.cumsum(pair.b_lengths[b_ids]), n_a)
    row = np.repeat(np.arange(len(texts)), n_a)

    # Groups: the tokens of A, then those of B, group by group.
    a_last, b_last = np.sort(a[cut]) + 1, np.sort(b[cut]) + 1
    a_cut, b_cut = np.zeros(len(a_ids), bool), np.zeros(len(b_ids), np.int64)
    a_cut[a_last - 1], b_cut[b_last - 1] = True, 1
    b_cut[np.cumsum(n_b)[n_b > 0] - 1] = 2
    a_place = np.arange(len(a_ids)) + np.concatenate(([0], b_last))[np.cumsum(a_cut) - a_cut]
    b_place = np.arange(len(b_ids)) + a_last[np.cumsum(b_cut > 0) - (b_cut > 0)]
    order = np.empty(len(a_ids) + len(b_ids), np.int64)
    order[a_place], order[b_place] = 2 * a_ids + a_cut, pair.b_written + 3 * b_ids + b_cut
    written = pair.written.take(pa.array(order))
    ends = np.frombuffer(written.buffers()[1], np.int32, len(order) + 1) if len(order) else np.zeros(1, np.int32)
    ends = ends[np.concatenate(([0], np.cumsum(n_a + n_b)))]
    groups = pa.StringArray.from_buffers(len(texts), pa.py_buffer(ends.tobytes()), written.buffers()[2] or pa.py_buffer(b""))

    # Distinct pairs of each document, counted by the row and the number of the pair.
    coded = pa.array(b_ids[b] << 32 | a_ids[a]).dictionary_encode()
    distinct = coded.dictionary.to_numpy()
    counted = pa.array(row[a] * max(1, len(distinct)) + coded.indices.to_numpy()).value_counts()
    keys, counts = (counted.field(k).to_numpy() for k in (0, 1))
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    limits = pa.array(np.searchsorted(keys, np.arange(len(texts) + 1) * max(1, len(distinct))), pa.int32())
    return [pa.array(n_a), pa.array(n_b), pa.array(np.bincount(row[np.flatnonzero(a_cut)], minlength=len(texts))), groups,
            pa.ListArray.from_arrays(limits, pa.array(distinct[keys % max(1, len(distinct))], pa.int64())),
            pa.ListArray.from_arrays(limits, pa.array(counts, pa.int32()))]


def count_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_links, n_best, count_sum`` in place of ``pairs`` and ``links``.

    A pair's count is the number of its links in all rows. ``n_links`` counts the row's links,
    ``n_best`` those whose pair has the highest count of its B id, ties included, and
    ``count_sum`` adds up the counts of all of them.

    The rows are written to the shared folder once. Counts return to them by blocks of rows, so
    no task needs the counts of all pairs."""
    folder = new_run_folder(aligned.sparkSession, "links") + "/rows"
    block = F.monotonically_increasing_id() / BLOCK_ROWS
    aligned.withColumn("link_block", block.cast("long")).write.parquet(folder)
    rows = aligned.sparkSession.read.parquet(folder)
    found = (rows.select("link_block", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("links").alias("n"))))
             .groupBy("link_block", "pair").agg(F.sum("n").alias("n")))
    total = found.groupBy("pair").agg(F.sum("n").alias("total"))
    best = F.max("total").over(Window.partitionBy(F.shiftright("pair", 32)))
    counts = found.select(F.col("link_block").alias("count_block"), "pair").join(total.withColumn("best", F.col("total") == best), "pair")
    kept = [f for f in aligned.schema.fields if f.name not in ("pairs", "links")]
    schema = StructType([*kept, *(StructField(c, LongType()) for c in ("n_links", "n_best", "count_sum"))])

    def look_up(block_rows: pa.Table, block_counts: pa.Table) -> pa.Table:
        block_rows, block_counts = block_rows.combine_chunks(), block_counts.combine_chunks().sort_by("pair")
        pairs, links = (block_rows[c].combine_chunks() for c in ("pairs", "links"))
        ends = np.concatenate(([0], np.cumsum(pairs.value_lengths().to_numpy())))
        place = np.searchsorted(block_counts["pair"].to_numpy(), pairs.flatten().to_numpy())
        n = links.flatten().to_numpy().astype(np.int64)
        sums = [n, n * block_counts["best"].to_numpy()[place], n * block_counts["total"].to_numpy()[place]]
        added = [pa.array(np.diff(np.concatenate(([0], np.cumsum(x)))[ends])) for x in sums]
        return pa.table([*(block_rows[f.name] for f in kept), *added], schema.names)

    return rows.groupBy("link_block").cogroup(counts.groupBy("count_block")).applyInArrow(look_up, schema)
