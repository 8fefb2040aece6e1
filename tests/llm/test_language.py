"""Language labels: exact inference, held-out accuracy and mixed texts. All texts are made up for the tests."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pytest

from aularisk.llm.jobs import document_languages
from aularisk.llm.language import forward_backward, label_languages, train_languages

WORDS = {
    "en": "the and with their through which would should between morning garden window yesterday thing walking",
    "es": "los las pero donde ciudad mañana ventana caminando también después jardín entonces cuando nuestro",
    "de": "der und nicht zwischen morgen garten fenster gestern gehen durch welche würde können straße",
}


def sentence(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang].split()) for _ in range(n))


def test_chances_equal_those_over_all_labellings():
    rng = np.random.default_rng(2)
    scores, start, move = rng.random((11, 3)) + 0.01, rng.random(3), rng.random((3, 3))
    begins = np.isin(np.arange(11), [0, 4, 5])
    expected = np.zeros((11, 3))
    for a, b in ((0, 4), (4, 5), (5, 11)):
        for labels in itertools.product(range(3), repeat=b - a):
            p = start[labels[0]] * np.prod([move[i, j] for i, j in zip(labels, labels[1:], strict=False)])
            p *= np.prod([scores[a + t, label] for t, label in enumerate(labels)])
            for t, label in enumerate(labels):
                expected[a + t, label] += p
    ahead, behind = forward_backward(scores, begins, start, move)
    both = ahead * behind
    assert np.allclose(both / both.sum(1, keepdims=True), expected / expected.sum(1, keepdims=True))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(4)
    rows = [(i, sentence(rng, lang, 30), lang, "z") for i in range(240) for lang in [rng.choice(list(WORDS))]]
    rows += [(None, "xx", "xx", "z"), (900, None, "de", "z"), (901, "", "de", "z"), (902, "hola", None, "z")]
    return train_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string, letters string"))


def test_switches_within_a_text(spark, model):
    rng = random.Random(8)
    rows, truth = [], {}
    for i in range(60):
        one, two = rng.sample(list(WORDS), 2)
        first = sentence(rng, one, 12)
        rows.append((i, f"\n{first}, 12 {sentence(rng, two, 8)}!"))
        truth[i] = (one, two, 1 + len(first))
    right = 0
    for r in label_languages(spark.createDataFrame(rows, "doc_id long, text string"), model).collect():
        one, two, end = truth[r.doc_id]
        assert r.language == one and 0.4 < r.score < 0.8
        right += [(s.language, s.start, s.end) for s in r.stretches] == [
            (one, 1, end), (two, end + 5, len(rows[r.doc_id][1]) - 1)]
    assert right >= 54


def test_odd_texts(spark, model):
    rows = [(1, None), (2, ""), (3, "12 34 !"), (None, "der garten und das fenster"), (5, "the garden " * 50_000),
            (6, "the"), (6, "the"), (7, " — 5")]
    got = {}
    for r in label_languages(spark.createDataFrame(rows, "doc_id long, text string"), model).collect():
        got.setdefault(r.doc_id, []).append((r.language, round(r.score, 2), len(r.stretches)))
    assert got[1] == got[2] == got[3] == got[7] == [("und", 0.0, 0)]
    assert got[None][0][0] == "de" and got[5][0][0] == "en" and len(got[6]) == 2


def test_without_training_texts(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert label_languages(none, train_languages(none)).count() == 0
    some = spark.createDataFrame([(1, "word", None)], none.schema)
    assert label_languages(some, train_languages(some)).first().language == "und"


def test_held_out_documents(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    found = document_languages(spark, folder).where("held_out").join(
        spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id").collect()
    right = np.mean([r.lang == r.lang_pred for r in found])
    assert right >= 0.95
