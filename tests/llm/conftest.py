import os
import random

import pytest

SCHEMA = "doc_id long, text string, size string, row string, digest string, part int"


@pytest.fixture(scope="session")
def texts():
    """Invented texts by id: copies, shared passages, repeated words, marks, empty and very long ones."""
    draw = random.Random(5)
    words = ["shelf", "river", "Olive", "été", "straße", "12", "stone,", "lamp.", "cloud", "it's", "go!!", "north"]
    passage = " ".join(draw.choices(words, k=40))
    made = {i: " ".join(draw.choices(words, k=draw.randrange(1, 200))) for i in range(1, 30)}
    made |= {30: passage, 31: f"before {passage} after", 32: f"{passage}\n{passage}", 33: made[3], 34: f" {made[3]}\n",
             35: "", 36: None, 37: " \t\n", 38: "na " * 300, 39: " ".join(draw.choices(words, k=6000)), 40: "a" * 5000,
             41: "tail <|endoftext|> mark", 42: "á   中文 \U0001f600  two  spaces ", 43: "=" * 120, 44: None}
    return made


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns whose names the operators use themselves."""
    rows = [(i, text, "s", "r", None, 1) for i, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizers_folder():
    return os.environ["TOKENIZER_DIR"]
