"""Text quality by held-out accuracy and on odd rows. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ledgerlens.llm import quality_classifier
from ledgerlens.llm.common import read_table


def test_most_held_out_labels_are_found(spark, sf001):
    labels = read_table(spark, sf001, "labels").where("quality IS NOT NULL")
    rows = quality_classifier.run_text_quality(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    bad = [r.predicted for r in rows if r.quality == 0]
    good = [r.predicted for r in rows if r.quality == 1]
    assert len(bad) > 5 and np.mean(bad) < 0.3 and np.mean(good) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


@pytest.fixture(scope="module")
def table(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 6)))
    texts = [" ".join(word() + "!!" * (k % 2) for _ in range(40)) for k in range(200)]
    rows = [(k, text, 0.5, "x", k) for k, text in enumerate([*texts, None, "", "\n\n", "z" * 3_000_000, texts[0]])]
    return spark.createDataFrame(rows, "doc_id long, text string, score double, id string, good int")


def test_odd_rows_have_scores(spark, table):
    labels = spark.createDataFrame([(k, 1 - k % 2, "y") for k in range(150)] + [(3, 1, "y"), (7, None, "y"), (None, 1, "y"), (900, 0, "y")],
                                   "doc_id long, quality int, text string")
    got = {r.doc_id: r.score for r in quality_classifier.score(table, quality_classifier.train(table, labels)).collect()}
    assert len(got) == 205 and all(0 <= score <= 1 for score in got.values())
    assert all((got[k] > 0.5) == (k % 2 == 0) for k in range(150, 200))
    assert got[200] == got[201] and got[204] == got[0]


def test_without_labels_every_text_is_as_likely_good_as_not(spark, table):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = quality_classifier.train(table, labels)
    assert {r.score for r in quality_classifier.score(table, model).collect()} == {0.5}
    assert quality_classifier.score(table.limit(0), model).count() == 0


def test_the_sample_is_bounded_and_the_share_is_not_its_own(spark):
    rows = spark.range(3000).selectExpr("id doc_id", "IF(id % 10 = 0, 'bad!!', 'good') text", "IF(id % 10 = 0, 0, 1) quality")
    model = quality_classifier.train(rows, rows.drop("text"), per_label=100)
    blank = quality_classifier.QualityModel(model.ratios, model.weights, model.bias, 0.0, model.shift)
    assert blank.chance(np.zeros(1))[0] > 0.5
    seen = {r.doc_id % 10: r.score for r in quality_classifier.score(rows, model).collect()}
    assert seen[0] < 0.3 < 0.9 < seen[1]


def test_hinge_loss_is_least():
    rng = np.random.default_rng(3)
    rows = [np.flatnonzero(rng.random(12) < 0.4) for _ in range(60)]
    good = np.array([3 in row or rng.random() < 0.2 for row in rows])
    values = [np.full(len(row), 0.5) for row in rows]
    weights, bias = quality_classifier.fit_hinge(rows, values, good, 12, passes=3000, close=1e-8)

    def loss(w, b):
        sides = np.where(good, 1, -1)
        return (w @ w + b * b) / 2 + sum(max(0, 1 - s * (w[r] @ v + b)) for s, r, v in zip(sides, rows, values))

    least = loss(weights, bias)
    assert all(loss(weights + 0.05 * rng.normal(size=12), bias + 0.05 * rng.normal()) > least for _ in range(200))
