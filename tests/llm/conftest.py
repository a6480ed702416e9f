"""Small document tables with nulls, empty and repeated rows, and columns whose names clash with results."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, score string, chunk string, fingerprint string"


def made_up_text(seed: int, words: int) -> str:
    """Random words, made up for the tests."""
    random_words = random.Random(seed)
    return " ".join("".join(random_words.choice("abcdefgh") for _ in range(random_words.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list[tuple]:
    shared = made_up_text(99, 130)
    rows = [(i, made_up_text(i, 40 + i)) for i in range(20)]
    rows += [(100 + i, f"{made_up_text(200 + i, 10)} {shared} {made_up_text(300 + i, 10)}") for i in range(5)]
    rows += [(50, rows[3][1]), (51, rows[3][1]), (51, rows[3][1]), (None, rows[4][1]), (None, None)]
    rows += [(60, None), (61, ""), (62, " \n\t"), (63, "é " * 600), (64, "x" * 3000), (65, "one")]
    return rows


@pytest.fixture(scope="session")
def docs(spark, texts):
    return spark.createDataFrame([(*row, "a", "b", "c") for row in texts], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
