"""Small tables for the text operators, with the odd rows that each must bear."""

import random

import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, source string, id string, key string, size string"


@pytest.fixture(scope="session")
def prose():
    """A function that makes up a text of so many words."""
    dice = random.Random(5)
    words = ["".join(dice.choices("abcdefghijklm", k=dice.randint(2, 9))) for _ in range(3000)]
    return lambda n: " ".join(dice.choices(words, k=n))


@pytest.fixture(scope="session")
def texts(prose):
    """Texts by id: plain ones, exact and near copies, shared passages, and odd ones."""
    base, passage = prose(200), prose(60)
    found = {i: prose(40 + i) for i in range(30)}
    found |= {30: base, 31: base, 32: base + " " + prose(3), 33: base.upper()}
    found |= {40 + i: f"{prose(30)} {passage} {prose(30)}" for i in range(4)}
    found |= {50: None, 51: "", 52: " \n\t ", 53: "one", 54: "one", 55: "For " * 200, 56: "é日本" * 90, 57: prose(9000)}
    return found


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as a table whose further columns have names that operators use themselves."""
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "x", "y", "z") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where(F.lit(False))
