"""The documents that match a text best, by weighted words, without scoring them all.

Each document is folded into a sketch: every word falls into a bucket by its hash, and a
bucket keeps the greatest impact of its words. What a query's words find in their buckets
is never less than what they score, so the sketches give upper bounds for all queries at
once. Documents are then scored exactly in the order of their bounds, until no bound
reaches the last of the best scores found.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from lakeshelf.llm.batches import small_batches, utf8_buffer
from lakeshelf.llm.quality import words_of

BATCH_BYTES = 2 << 20
BATCH_ROWS = 1000
BUCKETS = 1 << 16
# Queries answered in one pass over the documents.
QUERIES_AT_ONCE = 1000

# Bytes of words: letters, digits and all of non-ASCII characters. A-Z become a-z, others spaces.
LETTERS = np.array([b if b > 127 or chr(b).isalnum() else 32 for b in (bytes(range(256)).lower())], np.uint8)


class Terms(NamedTuple):
    """How often each distinct word occurs in each text of a batch."""

    distinct: pa.Array
    row: np.ndarray
    term: np.ndarray  # place in distinct; sorted within each row
    count: np.ndarray
    lengths: np.ndarray  # words of each text, repeats included


def terms_of(texts: pa.Array) -> Terms:
    data, offsets = utf8_buffer(texts)
    plain = pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int32).tobytes()),
                                        pa.py_buffer(LETTERS[data].tobytes()))
    words = words_of(plain)
    size = max(1, len(words.distinct))
    keys, counts = np.unique(words.row * size + words.index.astype(np.int64), return_counts=True)
    return Terms(words.distinct, keys // size, keys % size, counts, np.bincount(words.row, minlength=len(texts)))


def _text_batches(batches: Iterator[pa.RecordBatch], text_column: str) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, text_column, BATCH_BYTES):
        for start in range(0, batch.num_rows, BATCH_ROWS):
            yield batch.slice(start, BATCH_ROWS)


class Queries(NamedTuple):
    """A block of queries, with what the documents say about their words."""

    ids: pa.Array
    terms: list[np.ndarray]  # of each query, as places in vocabulary
    vocabulary: pa.Array
    weights: np.ndarray
    documents: int  # with at least one word
    words: int


def weigh(docs: DataFrame, queries: pa.Table, text_column: str) -> Queries:
    """Read the words of ``queries`` (an id and a text column) and count them in all documents."""
    found = terms_of(queries[1].combine_chunks())
    terms = np.split(found.term, np.searchsorted(found.row, np.arange(1, len(queries))))
    vocabulary, size = found.distinct, len(found.distinct)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, words = np.zeros(size, np.int64), 0, 0
        for batch in _text_batches(batches, text_column):
            part = terms_of(batch[text_column])
            place = pc.fill_null(pc.index_in(part.distinct, vocabulary), -1).to_numpy()[part.term]
            holding += np.bincount(place[place >= 0], minlength=size)
            documents += int(np.count_nonzero(part.lengths))
            words += int(part.lengths.sum())
        known = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *known], pa.int64()), pa.array([documents, words, *holding[known]], pa.int64())],
                                         ["place", "n"])

    totals = dict(docs.select(text_column).mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n")).collect())
    documents = totals.get(-2, 0)
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * totals.get(i, 0) + 1))) for i in range(size)]
    return Queries(queries[0].combine_chunks(), terms, vocabulary, np.array(weights, np.int64), documents, totals.get(-1, 0))


class Searcher:
    """Finds the best documents for a block of queries, batch by batch."""

    def __init__(self, queries: Queries, k: int):
        self.queries, self.k = queries, k
        self.best: list[list[tuple[int, object]]] = [[] for _ in queries.terms]  # (-score, id), best first
        self.least = np.zeros(len(queries.terms), np.int64)  # score that a document must reach
        buckets = self.buckets(queries.vocabulary)
        used, column = np.unique(buckets, return_inverse=True)
        self.column = np.full(BUCKETS, -1)
        self.column[used] = np.arange(len(used))
        self.lookup = np.zeros((len(used), len(queries.terms)), np.float32)
        for number, terms in enumerate(queries.terms):
            np.add.at(self.lookup, (column[terms], number), queries.weights[terms])

    @staticmethod
    def buckets(words: pa.Array) -> np.ndarray:
        return np.fromiter((zlib.crc32(w) for w in words.cast(pa.binary()).to_pylist()), np.int64, len(words)) % BUCKETS

    def add(self, ids: list, texts: pa.Array) -> None:
        found = terms_of(texts)
        if not len(found.row):
            return
        length = 10 + 90 * found.lengths * self.queries.documents // self.queries.words
        impact = 1_000_000_000 * found.count // (1000 * found.count + 8 * length[found.row])
        column = self.column[self.buckets(found.distinct)][found.term]
        seen = column >= 0
        sketch = np.zeros((len(ids), len(self.lookup)), np.float32)
        np.maximum.at(sketch, (found.row[seen], column[seen]), impact[seen].astype(np.float32))
        bounds = sketch @ self.lookup * np.float32(1.0001)  # above any rounding
        keys = found.row * len(found.distinct) + found.term
        place = pc.fill_null(pc.index_in(self.queries.vocabulary, found.distinct), -1).to_numpy()
        for number in np.flatnonzero(bounds.max(axis=0) >= np.maximum(1, self.least)):
            terms = self.queries.terms[number]
            terms = terms[place[terms] >= 0]
            bound = bounds[:, number]
            order = np.flatnonzero(bound >= max(1, self.least[number]))
            order = order[np.argsort(-bound[order])]
            for start in range(0, len(order), self.k):
                rows = order[start:start + self.k]
                if bound[rows[0]] < self.least[number]:
                    break
                wanted = rows[:, None] * len(found.distinct) + place[terms]
                at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                scores = np.where(keys[at] == wanted, impact[at] * self.queries.weights[terms], 0).sum(axis=1).tolist()
                self.keep(number, [(-score, ids[row]) for score, row in zip(scores, rows.tolist()) if score > 0])

    def keep(self, number: int, scored: list[tuple[int, object]]) -> None:
        self.best[number] = sorted(self.best[number] + scored)[:self.k]
        if len(self.best[number]) == self.k:
            self.least[number] = -self.best[number][-1][0]


def best_matches(docs: DataFrame, queries: DataFrame, k: int, id_column: str = "doc_id", text_column: str = "text",
                 query_id_column: str = "item_id", query_text_column: str = "text",
                 queries_at_once: int = QUERIES_AT_ONCE) -> DataFrame:
    """``(query_id_column, rank, id_column, score)``: for each query its ``k`` documents of the
    highest score above 0, equal scores by ascending id.

    A word's weight falls with the number of documents that hold it; a document scores more the
    oftener it has the query's words, and less the longer it is. NULL and empty texts match
    nothing; documents with a NULL id are left out of results but counted. Rows of ``queries``
    with one id and different texts are one query with the words of all; so a repeated row
    changes nothing. Other columns are not read. Queries are answered ``queries_at_once`` at a
    time, each block in two passes over the documents."""
    texts = (queries.groupBy(F.col(query_id_column)).agg(F.array_join(F.collect_set(query_text_column), " ").alias("query_text")))
    blocks = max(1, math.ceil(texts.count() / queries_at_once))
    schema = StructType([queries.schema[query_id_column], docs.schema[id_column], StructField("score", LongType())])

    def answers(block: int) -> DataFrame:
        chosen = texts.where(F.pmod(F.xxhash64(query_id_column), F.lit(blocks)) == block).toArrow()
        weighed = weigh(docs, chosen, text_column)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            searcher = Searcher(weighed, k)
            for batch in _text_batches(batches, text_column):
                searcher.add(batch[id_column].to_pylist(), batch[text_column])
            rows = [(number, id_, -score) for number, best in enumerate(searcher.best) for score, id_ in best]
            number, ids, scores = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_pydict({query_id_column: weighed.ids.take(pa.array(number, pa.int64())), id_column: ids, "score": scores},
                                             schema=arrow_schema)

        arrow_schema = pa.schema([(query_id_column, weighed.ids.type), (id_column, id_type), ("score", pa.int64())])
        return docs.where(F.col(id_column).isNotNull()).select(id_column, text_column).mapInArrow(search, schema)

    id_type = docs.select(id_column).limit(0).toArrow().schema.field(0).type
    order = Window.partitionBy(query_id_column).orderBy(F.desc("score"), id_column)
    return (reduce(DataFrame.unionAll, map(answers, range(blocks)))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(query_id_column, F.col("rank").cast(IntegerType()), id_column, "score"))
