import random
import re

import pytest
from pyspark.sql import functions as F

from lakeshelf.llm import toxicity

# The insults are words made up for this test.
INSULTS = ["blorpish", "blorpling", "zargface", "zargbrain", "snivelwug"]


@pytest.fixture(scope="module")
def judged():
    """Invented texts by id with their label and the sentence that offends."""
    draw = random.Random(3)
    words = ["shelf", "river", "olive", "stone", "lamp", "cloud", "north", "blossom", "zone", "snow", "quiet", "harbour"]
    made = {}
    for i in range(600):
        sentences = [" ".join(draw.choices(words, k=draw.randrange(3, 12))).capitalize() for _ in range(draw.randrange(1, 8))]
        guilty = draw.randrange(len(sentences)) if i % 5 == 0 else None
        if guilty is not None:
            sentences[guilty] += f" {draw.choice(INSULTS)}, you"
        made[i] = ". ".join(sentences) + ".", int(i % 5 == 0), guilty
    return made


@pytest.fixture(scope="module")
def model(spark, judged):
    texts = spark.createDataFrame([(i, text, "s") for i, (text, _, _) in judged.items()], "doc_id long, text string, label string")
    labels = spark.createDataFrame([(i, label) for i, (_, label, _) in judged.items() if i % 4] + [(7, None), (99_999, 1)],
                                   "doc_id long, toxic int")
    return toxicity.train(texts, labels)


def test_held_out_documents_are_told_apart(spark, judged, model):
    held = {i: row for i, row in judged.items() if i % 4 == 0}
    docs = spark.createDataFrame([(i, text) for i, (text, _, _) in held.items()], "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs, model).collect()}
    assert len(scores) == len(held)
    assert min(scores[i] for i, row in held.items() if row[1]) > 0.3 > max(scores[i] for i, row in held.items() if not row[1])


def test_the_offending_sentence_is_found(spark, judged, model):
    toxic = {i: row for i, row in judged.items() if row[1]}
    docs = spark.createDataFrame([(i, text) for i, (text, _, _) in toxic.items()], "doc_id long, text string")
    found = toxicity.offending_sentences(docs, model).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(toxic)
    for row in found:
        text, _, guilty = toxic[row["doc_id"]]
        assert text[row["start"]:row["end"]] == row["sentence"]
        assert row["sentence"].strip() == re.findall(r"[^.]+\.", text)[guilty].strip()


def test_odd_rows_and_empty_tables(docs, no_docs, texts, model):
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs, model).collect()}
    assert scores.keys() == texts.keys()
    assert scores[36] == scores[35] == scores[43] < 0.1
    assert toxicity.score(no_docs, model).count() == toxicity.offending_sentences(no_docs, model).count() == 0
    assert toxicity.offending_sentences(docs, model).count() == 0
    labels = docs.select("doc_id", F.lit(0).alias("toxic"))
    for harmless in (toxicity.train(docs, labels), toxicity.train(no_docs, labels), toxicity.train(docs, labels.limit(0))):
        assert {r["score"] for r in toxicity.score(docs, harmless).collect()} == {0.0}
