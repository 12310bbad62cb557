"""Whitened vectors against an eigendecomposition, and toxicity against held-out texts."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from concord.llm.toxicity import ToxicityModel, ToxicityScorer, fitted_toxicity, text_places, toxicity_score
from concord.llm.whitening import whitened

VECTORS = "vec_id long, embedding array<double>, count string"


def test_whitened_values_equal_an_eigendecomposition(spark):
    pick = np.random.default_rng(2)
    spreads = np.array([4e6, 4e4, 300.0, 20.0, 2.0, 1.0])  # variances over thirteen orders of magnitude
    turned = np.linalg.qr(pick.normal(size=(6, 6)))[0]
    vectors = pick.normal(size=(900, 6)) * spreads @ turned + 5
    vectors[700:] = vectors[5]
    odd = [(2000, None, None), (2001, [1.0, None] * 3, None), (2002, [float("nan")] * 6, None), (2003, [], None),
           (2004, [float("-inf")] * 6, None), (2005, [1.0, 2.0], None), (2006, [1e300] * 6, None)]
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)] + odd, VECTORS).repartition(7)
    found = sorted(whitened(table, components=5).collect(), key=lambda r: r["vec_id"])
    assert [r["vec_id"] for r in found] == list(range(900))
    whole = [[int(x) + 1_000_000 for x in row] for row in np.floor(64 * vectors)]
    sums = [sum(column) for column in zip(*whole)]
    apart = [[900 * x - s for x, s in zip(row, sums)] for row in whole]
    assert [r["deviation"] for r in found] == [
        d if (d := sum(x * x for x in row)) < 2**63 else None for row in apart]
    _, s, v = np.linalg.svd(np.array(apart, float) / 900, full_matrices=False)
    values = np.array([r["values"] for r in found])
    wanted = np.array(apart, float) / 900 @ v[:5].T / (s[:5] / 30)
    assert np.allclose(values * np.sign((values * wanted).sum(0)), wanted, rtol=1e-5, atol=1e-5)
    assert np.allclose(found[0]["explained"], (s**2 / (s**2).sum())[:5], rtol=1e-6)
    assert np.allclose(np.cov(values.T, bias=True), np.eye(5), atol=1e-6) and found[0]["identity_error"] < 1e-6
    assert found[0]["count"] == 900


def test_whitening_without_spread(spark):
    rows = [(i, [float(i), 2.0 * i, 7.0], None) for i in range(40)]
    found = whitened(spark.createDataFrame(rows, VECTORS)).collect()
    assert [len(r["values"]) for r in found] == [1] * 40 and found[0]["explained"] == [1.0]
    alone = whitened(spark.createDataFrame(rows[:1], VECTORS)).collect()
    assert [(r["count"], r["deviation"], r["values"]) for r in alone] == [(1, 0, [])]
    assert whitened(spark.createDataFrame([], VECTORS)).count() == 0


def made_up_texts(count: int, seed: int) -> list[tuple[str, int]]:
    """Invented words; every fifth text holds an inflected form of an invented insult or an insulting pair."""
    pick, texts = random.Random(seed), []
    for i in range(count):
        words = ["".join(pick.choices("aeioubdklmnrst", k=7)) if pick.random() < 0.5 else pick.choice(
            ["the", "of", "you", "are", "not", "bad"]) for _ in range(pick.choice([8, 60, 900]))]
        if i % 5 == 0:
            insult = pick.choice([["Grobniku" + pick.choice("abcdef")], ["such", pick.choice("abc"), "pest!"]])
            at = pick.randrange(len(words))
            words[at:at] = insult
        texts.append((" ".join(words), int(i % 5 == 0)))
    return texts


def test_toxicity_of_texts_not_learned_from(spark):
    learned = made_up_texts(1500, 1)
    tested = made_up_texts(400, 2)
    docs = spark.createDataFrame(
        [(i, text, "en") for i, (text, _) in enumerate(learned + tested)] + [(5000, None, None), (5001, "", "x")],
        "doc_id long, text string, score string")
    labels = spark.createDataFrame(
        [(i, toxic) for i, (_, toxic) in enumerate(learned)] * 2 + [(None, 1), (3, None), (4, 7)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["s"] for r in docs.select("doc_id", toxicity_score(docs, labels).alias("s")).collect()}
    right = [(scores[1500 + i] >= 0.5) == toxic for i, (_, toxic) in enumerate(tested)]
    assert np.mean(right) > 0.97
    assert scores[5000] == scores[5001] < 0.5
    unlabelled = docs.select(toxicity_score(docs, labels.limit(0)).alias("s")).distinct().collect()
    assert [r["s"] for r in unlabelled] == [0.5]
    assert docs.limit(0).select(toxicity_score(docs.limit(0), labels)).count() == 0


def test_a_sample_keeps_the_shares_of_the_labels(spark):
    texts = made_up_texts(1500, 3)
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, toxic) for i, (_, toxic) in enumerate(texts)], "doc_id long, toxic int")
    scorer = ToxicityScorer(fitted_toxicity(docs, labels, 200))
    assert abs(np.mean([scorer.score(text) for text, _ in made_up_texts(400, 4)]) - 0.2) < 0.08


def test_weights_are_sparse_and_scores_add_them_once():
    texts = made_up_texts(600, 5)
    model = ToxicityModel([np.unique(text_places(t)) for t, _ in texts], [y for _, y in texts], [1.0] * len(texts))
    assert 0 < len(model.places) < 3000 and (np.diff(model.places) > 0).all() and model.weights.all()
    scorer, known = ToxicityScorer(model), dict(zip(model.places.tolist(), model.weights))
    for text, _ in texts[:100]:
        plain = model.chance(model.bias + sum(known.get(place, 0) for place in set(text_places(text).tolist())))
        assert abs(scorer.score(text) - plain) < 1e-12
