"""Toxicity of texts, learned from labels of whole documents.

A label says that a document offends, not where. So each sentence gets a chance of
its own, and a document is clean only if all its sentences are (noisy-or). Training
fits the document's chance to its label, which teaches the sentences; afterwards
they show where a text offends.

A sentence is judged by signs: its words and the beginnings of its words. Only
signs that stand out in toxic documents are used.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from lakeshelf.llm.batches import small_batches, strings
from lakeshelf.session import checkpoint_root

BATCH_BYTES = 2 << 20
TRAINING_ROWS = 20_000
# Signs kept, at most: the ones that stand out most.
SIGNS = 20_000
# Likelihood-ratio statistic from which on a sign stands out.
LEAST_EVIDENCE = 15.0
PREFIXES = (4, 5, 6)
# Words kept with their signs by each Python worker, at most.
REMEMBERED_WORDS = 300_000

SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")
WORD = re.compile(r"[^\W_]+")


def signs_of_word(word: str) -> list[str]:
    """The word itself, marked as whole, and its beginnings."""
    return [word + "$", *(word[:k] for k in PREFIXES if len(word) > k)]


class Model(NamedTuple):
    """Weight of each sign, a constant for every sentence with signs, and how often a
    document is toxic without any (as minus the logarithm of the contrary)."""

    weights: dict[str, float]
    constant: float
    leak: float


class _Signs(dict):
    """Numbers of the known signs in a word, found once per word."""

    def __init__(self, known: dict[str, int]):
        super().__init__()
        self.known = known

    def __missing__(self, word: str) -> list[int]:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        found = self[word] = [self.known[s] for s in signs_of_word(word) if s in self.known]
        return found

    def in_text(self, text: str) -> list[tuple[int, int, set[int]]]:
        """``(start, end, signs)`` of every sentence that has signs."""
        found = []
        for sentence in SENTENCE.finditer(text):
            signs = set().union(*map(self.__getitem__, WORD.findall(sentence[0].lower())))
            if signs:
                found.append((*sentence.span(), signs))
        return found


def _evidence(toxic: Column, clean: Column, all_toxic: int, all_clean: int) -> Column:
    """Likelihood-ratio statistic of a sign's counts; 0 if it isn't commoner in toxic documents."""
    rows = all_toxic + all_clean
    share = (toxic + clean) / rows

    def term(count: Column, expected: Column) -> Column:
        return F.when(count > 0, count * F.log(count / expected)).otherwise(0.0)

    statistic = 2 * (term(toxic, all_toxic * share) + term(clean, all_clean * share)
                     + term(all_toxic - toxic, all_toxic * (1 - share)) + term(all_clean - clean, all_clean * (1 - share)))
    return F.when(toxic * all_clean > 2 * clean * all_toxic, statistic).otherwise(0.0)


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "toxic", training_rows: int = TRAINING_ROWS) -> Model:
    """Learn from the labels 1 and 0 of at most ``training_rows`` documents, drawn by a hash
    of their id. Equal texts with equal labels count once; rows with a NULL label or text are
    left out. Without toxic documents every text scores 0."""
    checkpoint_root(docs.sparkSession)
    drawn = (labels.where(F.col(label_column).isin(0, 1))
             .select(F.col(id_column).alias("labelled_id"), F.col(label_column).cast("int").alias("label"))
             .orderBy(F.xxhash64("labelled_id")).limit(training_rows))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text is not null")
    rows = (texts.join(F.broadcast(drawn), texts["id"] == drawn["labelled_id"])
            .groupBy(F.sha2("text", 256).alias("digest"), "label").agg(F.first("text").alias("text")).checkpoint())
    size = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if not size.get(1):
        return Model({}, 0.0, 0.0)

    def count_signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter(), Counter()
        for batch in batches:
            for label, text in zip(batch["label"].to_pylist(), strings(batch["text"])):
                counts[label].update({s for w in set(WORD.findall(text.lower())) for s in signs_of_word(w)})
        signs = list(counts[1])
        clean = [s for s in counts[0] if s not in counts[1]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(signs + clean, pa.string()), pa.array([counts[1][s] for s in signs] + [0] * len(clean), pa.int64()),
             pa.array([counts[0][s] for s in signs + clean], pa.int64())], ["sign", "toxic", "clean"])

    counted = (rows.select("label", "text").mapInArrow(count_signs, "sign string, toxic long, clean long")
               .groupBy("sign").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where("toxic > 1"))
    evidence = _evidence(F.col("toxic"), F.col("clean"), size[1], size.get(0, 0))
    chosen = (counted.withColumn("evidence", evidence).where(F.col("evidence") >= LEAST_EVIDENCE)
              .orderBy(F.desc("evidence"), "sign").limit(SIGNS).select("sign").toPandas()["sign"].tolist())
    numbers = {sign: i for i, sign in enumerate(chosen)}

    def find_signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signs = _Signs(numbers)
        for batch in batches:
            found = [[sorted(s) for _, _, s in signs.in_text(text)] for text in strings(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["digest"], batch["label"], pa.array(found, pa.list_(pa.list_(pa.int32())))],
                                             ["digest", "label", "sentences"])

    bags = rows.mapInArrow(find_signs, "digest string, label int, sentences array<array<int>>").toArrow().sort_by("digest")
    return fit(bags["sentences"].to_pylist(), bags["label"].to_numpy(), chosen)


def fit(documents: list[list[list[int]]], labels: np.ndarray, signs: list[str], steps: int = 300) -> Model:
    """Fit sign weights to document labels. ``documents`` holds the sign numbers of each
    sentence of each document."""
    document = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
    sentences = [s for d in documents for s in d]
    sentence = np.repeat(np.arange(len(sentences)), [len(s) for s in sentences])
    sign = np.array([i for s in sentences for i in s], np.int64)
    # Weights, the sentences' constant, the logarithm of the leak; stepped by Adam.
    state = np.concatenate((np.ones(len(signs)), [-2.0, np.log(0.02)]))
    mean, square = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, steps + 1):
        score = np.bincount(sentence, state[sign], len(sentences)) + state[-2]
        leak = np.exp(state[-1])
        clean = leak + np.bincount(document, np.logaddexp(0, score), len(documents))  # -log of the chance of no offence
        pull = np.where(labels == 1, -1 / np.expm1(np.maximum(clean, 1e-9)), 1.0)
        push = pull[document] / (1 + np.exp(-score))
        slope = np.concatenate((np.bincount(sign, push[sentence], len(signs)), [push.sum(), leak * pull.sum()])) / len(labels)
        slope[:-2] += 2e-4 * state[:-2]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        state = state - 0.1 * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return Model(dict(zip(signs, state[:-2].tolist())), float(state[-2]), float(np.exp(state[-1])))


class _Judge:
    """A model ready to judge texts."""

    def __init__(self, model: Model):
        self.signs = _Signs({sign: i for i, sign in enumerate(model.weights)})
        self.weights, self.model = list(model.weights.values()), model

    def sentences(self, text: str) -> list[tuple[int, int, float]]:
        """``(start, end, -log of the chance of no offence)`` of every sentence with signs."""
        return [(start, end, float(np.logaddexp(0, self.model.constant + sum(self.weights[i] for i in signs))))
                for start, end, signs in self.signs.in_text(text)]


def score(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id_column, score)``: the chance that each text is toxic, one row per input row.
    NULL, empty texts and texts without signs get the same low score. Other columns are not read."""
    schema = StructType([docs.schema[id_column], StructField("score", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = _Judge(model)
        for batch in small_batches(batches, text_column, BATCH_BYTES):
            clean = [model.leak + sum(x for _, _, x in judge.sentences(text)) for text in strings(batch[text_column])]
            yield pa.RecordBatch.from_arrays([batch[id_column], pa.array(-np.expm1(-np.array(clean)))], schema.names)

    return docs.select(id_column, text_column).mapInArrow(run, schema)


def offending_sentences(docs: DataFrame, model: Model, least: float = 0.3, id_column: str = "doc_id",
                        text_column: str = "text") -> DataFrame:
    """``(id_column, start, end, sentence, score)`` of every sentence whose own chance to offend
    is at least ``least``; ``start`` and ``end`` count characters from 0, ``end`` exclusive.
    NULL and empty texts have none; repeated rows give their sentences each."""
    schema = StructType([docs.schema[id_column], StructField("start", LongType()), StructField("end", LongType()),
                         StructField("sentence", StringType()), StructField("score", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = _Judge(model)
        for batch in small_batches(batches, text_column, BATCH_BYTES):
            found = [(row, start, end, text[start:end], -float(np.expm1(-x)))
                     for row, text in enumerate(strings(batch[text_column])) for start, end, x in judge.sentences(text)
                     if -np.expm1(-x) >= least]
            row, *columns = zip(*found) if found else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch[id_column].take(pa.array(row, pa.int64())),
                 *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.float64())))], schema.names)

    return docs.select(id_column, text_column).mapInArrow(run, schema)
