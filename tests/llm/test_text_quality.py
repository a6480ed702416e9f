"""Quality scores by compression dictionaries, on made-up texts of two kinds."""

from __future__ import annotations

import pytest

from scorestream.llm import text_quality
from tests.llm.conftest import made_up_text


def _text(seed: int, good: int) -> str:
    text = made_up_text(seed, 60 + seed % 40)
    return text if good else text.replace(" ", "&&& ")


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(i, _text(i, int(i % 4 > 0)), int(i % 4 > 0)) for i in range(400)]
    return spark.createDataFrame(rows, "doc_id long, text string, label int").cache()


def test_unseen_texts_are_told_apart(labelled):
    model = text_quality.fit_quality_model(labelled.drop("label"), labelled.select("doc_id", "label"))
    good = model.score([_text(1000 + i, 1) for i in range(50)])
    bad = model.score([_text(2000 + i, 0) for i in range(50)])
    assert (good >= 0.7).mean() >= 0.95 and (bad < 0.7).mean() >= 0.95


def test_every_row_gets_a_score(spark, labelled, docs, no_docs):
    model = text_quality.fit_quality_model(labelled.drop("label"), labelled.select("doc_id", "label"))
    scored = text_quality.score_quality(docs, model)
    assert scored.count() == docs.count() and set(scored.columns) == set(docs.columns)
    assert scored.where("score is null or score not between 0 and 1").count() == 0
    assert text_quality.score_quality(no_docs, model).count() == 0
    # Without evidence a text is judged like an average one, and most labelled texts are good.
    assert min(model.score([None, "", "a"])) >= 0.7


@pytest.mark.parametrize("kept, expected", [("label = 1", (0.9, 1)), ("label = 0", (0, 0.1)), ("label is null", (0.5, 0.5))])
def test_labels_of_one_kind_give_one_score(labelled, kept, expected):
    model = text_quality.fit_quality_model(labelled.drop("label"), labelled.where(kept).select("doc_id", "label"))
    scores = model.score([_text(1, 1), _text(2, 0), None])
    assert scores.min() == scores.max() and expected[0] <= scores[0] <= expected[1]
