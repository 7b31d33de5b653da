"""Quality rules for texts: counts with fixed limits, and a learned classifier.

The classifier is a logistic regression on hashed word and character n-grams. It
learns from rows labelled good (1) or bad (0), and a second fit on rows held back
turns its score into a probability.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from lakeshelf.llm.batches import small_batches, utf8_buffer

BATCH_BYTES = 2 << 20
FEWEST_WORDS = 50
LARGEST_REPEATED_PERCENT = 50
KEEP_PROBABILITY = 0.5
# Buckets for word n-grams and for character n-grams.
BUCKETS = 1 << 11
TRAINING_ROWS = 3000

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Words(NamedTuple):
    """The words of a batch of texts, split at ASCII white space."""

    distinct: pa.Array
    index: np.ndarray  # of each word in distinct
    row: np.ndarray  # text that the word is in


def words_of(texts: pa.Array) -> Words:
    lists = pc.ascii_split_whitespace(texts)
    row = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy())
    coded = lists.flatten().dictionary_encode()
    index = coded.indices.to_numpy()
    real = pc.greater(pc.binary_length(coded.dictionary), 0).to_numpy(zero_copy_only=False)[index] if len(index) else index > 0
    return Words(coded.dictionary, index[real].astype(np.uint64), row[real])


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One 64-bit hash of two numbers per row."""
    mixed = a * np.uint64(0x9E3779B97F4A7C15) + b
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ mixed >> np.uint64(29)


def _seen(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it occurs more than once, and whether it occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    repeated, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    repeated[order[1:]] = same
    repeated[order[:-1]] |= same
    return repeated, later


def text_counts(texts: pa.Array, words: Words, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The columns of ``COUNTS`` for each text."""
    n = len(texts)
    count = lambda row, weight=None: np.bincount(row, weight, minlength=n).astype(np.int64)
    chars = pc.utf8_length(words.distinct).to_numpy(zero_copy_only=False)
    symbols = np.concatenate(([0], np.cumsum(SYMBOLS[data])))
    lines = pc.split_pattern(texts, "\n")
    line_row = np.repeat(np.arange(n), pc.list_value_length(lines).to_numpy())
    coded = lines.flatten().dictionary_encode()
    line = coded.indices.to_numpy().astype(np.uint64)
    filled = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(coded.dictionary)), 0).to_numpy(zero_copy_only=False)
    _, later = _seen(_mix(line, line_row.astype(np.uint64)))
    repeated = np.zeros(len(words.row), bool)
    if len(words.row) > 2:
        start = np.flatnonzero(words.row[2:] == words.row[:-2])
        w = words.index
        window = _mix(_mix(_mix(w[start], w[start + 1]), w[start + 2]), words.row[start].astype(np.uint64))
        found = start[_seen(window)[0]]
        for k in range(3):
            repeated[found + k] = True
    return [count(words.row), count(words.row, chars[words.index.astype(np.int64)]),
            symbols[offsets[1:]] - symbols[offsets[:-1]], count(line_row[later & filled[line.astype(np.int64)]]),
            count(words.row[repeated])]


def hashed_ngrams(words: Words, data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """``(bucket, text)`` of every n-gram: words and pairs of words in the first half of
    the buckets; three and four bytes in the second."""
    code = np.fromiter((zlib.crc32(w) for w in words.distinct.cast(pa.binary()).to_pylist()), np.uint64, len(words.distinct))
    word = code[words.index.astype(np.int64)]
    pair = np.flatnonzero(words.row[1:] == words.row[:-1])
    half = np.uint64(BUCKETS - 1)
    grams = [((word & half).astype(np.int64), words.row),
             ((_mix(word[pair], word[pair + 1]) & half).astype(np.int64), words.row[pair])]
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    wide = data.astype(np.uint32)
    for n in (3, 4):
        if len(wide) < n:
            continue
        gram = sum(wide[k:len(wide) - n + 1 + k] << np.uint32(8 * k) for k in range(n))
        inside = row[n - 1:] == row[:len(row) - n + 1]
        bucket = (gram * np.uint32(2654435761) >> np.uint32(32 - BUCKETS.bit_length() + 1)).astype(np.int64) + BUCKETS
        grams.append((bucket[inside], row[:len(row) - n + 1][inside]))
    return grams


def ngram_shares(texts: pa.Array) -> np.ndarray:
    """For each text, the share of its n-grams in every bucket, kind by kind."""
    words, (data, offsets) = words_of(texts), utf8_buffer(texts)
    shares = np.zeros((len(texts), 2 * BUCKETS), np.float32)
    for bucket, row in hashed_ngrams(words, data, offsets):
        counts = np.bincount(row * 2 * BUCKETS + bucket, minlength=shares.size).reshape(shares.shape)
        shares += counts / np.maximum(1, counts.sum(axis=1, keepdims=True))
    return shares


class Model(NamedTuple):
    """Weights per bucket and a constant; the logistic function of their sum is the
    probability that a text is good."""

    weights: np.ndarray
    constant: float

    def probability(self, words: Words, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        score = np.full(len(offsets) - 1, self.constant)
        for bucket, row in hashed_ngrams(words, data, offsets):
            score += np.bincount(row, self.weights[bucket], len(score)) / np.maximum(1, np.bincount(row, minlength=len(score)))
        return 1 / (1 + np.exp(-np.clip(score, -50, 50)))


def fit_logistic(rows: np.ndarray, labels: np.ndarray, ridge: float, steps: int) -> tuple[np.ndarray, float]:
    """Weights and constant of a ridge logistic regression, by accelerated gradient steps."""
    weights, constant = np.zeros(rows.shape[1]), 0.0
    ahead, ahead_constant = weights, constant
    rate = 4 / (np.square(rows).sum(axis=1).mean() + 1 + 4 * ridge)
    for step in range(steps):
        error = 1 / (1 + np.exp(-(rows @ ahead + ahead_constant))) - labels
        new = ahead - rate * (rows.T @ error / len(rows) + ridge * ahead)
        new_constant = ahead_constant - rate * error.mean()
        pull = step / (step + 3)
        ahead, ahead_constant = new + pull * (new - weights), new_constant + pull * (new_constant - constant)
        weights, constant = new, new_constant
    return weights, constant


def fit(shares: np.ndarray, labels: np.ndarray) -> Model:
    """A calibrated model. Without rows of both labels, every text counts as good."""
    held = np.arange(len(labels)) % 4 == 3
    if len(set(labels[held])) < 2 or len(set(labels[~held])) < 2:
        return Model(np.zeros(2 * BUCKETS), 50.0)
    mean, spread = shares[~held].mean(axis=0), shares[~held].std(axis=0) + 1e-4
    scaled = ((shares - mean) / spread / np.sqrt(shares.shape[1])).astype(np.float32)
    weights, constant = fit_logistic(scaled[~held], labels[~held], 1e-3, 150)
    score = scaled[held] @ weights + constant
    slope, shift = fit_logistic(score[:, None], labels[held], 1e-3, 300)
    weights = slope[0] * weights / spread / np.sqrt(shares.shape[1])
    return Model(weights, float(slope[0] * constant + shift - mean @ weights))


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "quality", training_rows: int = TRAINING_ROWS) -> Model:
    """Learn from at most ``training_rows`` labelled rows, drawn by a hash of their id.
    Rows with a NULL label are left out."""
    drawn = (labels.where(F.col(label_column).isNotNull())
             .select(F.col(id_column).alias("labelled_id"), F.col(label_column).cast("double").alias("label"))
             .orderBy(F.xxhash64("labelled_id")).limit(training_rows))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows = texts.join(F.broadcast(drawn), texts["id"] == drawn["labelled_id"]).select("id", "label", "text")

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", BATCH_BYTES):
            found = ngram_shares(pc.fill_null(batch["text"], ""))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], pa.array([x.tobytes() for x in found], pa.binary())],
                                             ["id", "label", "shares"])

    schema = StructType([rows.schema["id"], StructField("label", DoubleType())]).add("shares", "binary")
    found = rows.mapInArrow(shares, schema).toArrow().sort_by("id")
    matrix = np.frombuffer(b"".join(found["shares"].to_pylist()), np.float32).reshape(-1, 2 * BUCKETS)
    return fit(matrix, found["label"].to_numpy())


def quality_report(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text",
                   keep_probability: float = KEEP_PROBABILITY) -> DataFrame:
    """``(id_column, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    probability, base_failed, kept)``, one row per input row.

    A text fails with fewer than 50 words, or if more than half its words lie in
    three-word windows that repeat. Of the others, those with at least
    ``keep_probability`` of being good are kept. NULL counts as an empty text.
    Other columns are not read."""
    schema = StructType([docs.schema[id_column], *(StructField(c, LongType()) for c in COUNTS),
                         StructField("probability", DoubleType()), StructField("base_failed", BooleanType()),
                         StructField("kept", BooleanType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_column, BATCH_BYTES):
            yield pa.RecordBatch.from_arrays([batch[id_column], *judge(batch[text_column], model, keep_probability)], schema.names)

    return docs.select(id_column, text_column).mapInArrow(run, schema)


def judge(texts: pa.Array, model: Model, keep_probability: float) -> list[pa.Array]:
    """The counts, probability, failure and verdict for each text."""
    texts = pc.fill_null(texts, "")
    words, (data, offsets) = words_of(texts), utf8_buffer(texts)
    counts = text_counts(texts, words, data, offsets)
    probability = model.probability(words, data, offsets)
    n_words, repeated = counts[0], counts[-1]
    failed = (n_words < FEWEST_WORDS) | (100 * repeated > LARGEST_REPEATED_PERCENT * n_words)
    return [pa.array(x) for x in (*counts, probability, failed, ~failed & (probability >= keep_probability))]


def drop_poor(docs: DataFrame, model: Model, text_column: str = "text", keep_probability: float = KEEP_PROBABILITY) -> DataFrame:
    """The rows of ``docs`` whose text passes the rules, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_column, BATCH_BYTES):
            yield batch.filter(judge(batch[text_column], model, keep_probability)[-1])

    return docs.mapInArrow(run, docs.schema)
