"""Language identification on invented languages: accuracy on unseen texts, and scores against a plain sum."""

from __future__ import annotations

import random

import numpy as np
import pytest

from starloom.llm import language_id

SYLLABLES = {"aa": ["ka", "to", "mi"], "bb": ["stra", "ung", "ke"], "cc": ["éa", "ouç", "ke"]}


def made_text(lang: str, rng: random.Random) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)).title() for _ in range(rng.choice([2, 5, 40])))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    rows = [(i, made_text(lang, rng), lang, "clash") for i in range(400) for lang in [rng.choice(list(SYLLABLES))]]
    rows += [rows[0], (None, "Kato", "aa", ""), (900, None, "aa", ""), (901, "", "bb", ""), (902, "12 -- 3!", None, ""), (903, "ouçéa", None, "")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")


def test_unseen_texts_get_their_language(docs):
    model = language_id.train(docs.where("doc_id % 5 > 0 or doc_id is null"))
    rows = language_id.predict(docs, model, ["doc_id", "lang", "text"]).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert all(r.lang_pred == "und" and r.score == 0 for r in rows if not any(c.isalpha() for c in r.text or ""))
    known = [r for r in rows if r.doc_id is not None and r.doc_id < 900 and r.doc_id % 5 == 0]
    assert np.mean([r.lang == r.lang_pred for r in known]) > 0.97
    assert {r.doc_id: r.lang_pred for r in rows}[903] == "cc"


def test_scores_are_sums_over_the_whole_text(docs):
    model, rng = language_id.train(docs), random.Random(5)
    texts = [made_text(lang, rng) * n for lang in SYLLABLES for n in (1, 30)] + ["", "x"]
    together, letters = language_id.scores(texts, model)
    assert letters.tolist() == [True] * 6 + [False, True]
    for text, got in zip(texts, together):
        at, times = np.unique(language_id.features([text])[0], return_counts=True)
        places = (times * model.idf[at]).sum()
        want = (times[:, None] * model.weight[at]).sum(0) * language_id.TOTAL / places + model.constant
        assert np.allclose(got, want, atol=1e-3)


def test_document_frequencies_count_a_text_once(spark):
    docs = spark.createDataFrame([("aaaa a",), ("a",), (None,)], "text string")
    idf = language_id.inverse_frequencies(docs)
    found = language_id.features(["a"])[0]
    assert np.isclose(idf[found[0, 0]], 1 + np.log(4 / 3))


def test_nothing_to_learn_from(docs):
    for some in (docs.where("false"), docs.where("lang is null")):
        assert language_id.train(some) is None
    assert {(r.lang_pred, r.score) for r in language_id.predict(docs, None, ["doc_id"]).collect()} == {("und", 0.0)}
    assert language_id.predict(docs.where("false"), language_id.train(docs), ["doc_id"]).count() == 0


def test_temperature_widens_overconfident_scores():
    score, label = np.array([[9.0, 0.0]] * 10), np.array([0] * 7 + [1] * 3)
    t = language_id.fitted_temperature(score, label)
    assert 1 / (1 + np.exp(-9 / t)) == pytest.approx(8 / 12, abs=0.1)
    assert language_id.fitted_temperature(score[:0], label[:0]) == 1
