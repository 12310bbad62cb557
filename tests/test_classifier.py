"""The verdict classifier: who is predicted, what is learned from, and how well."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from concord import schemas
from concord.operators import classifier as M
from concord.operators.triage import runs_nested
from concord.plans import classifier as P
from concord.session import run_folder
from concord.sources.tables import read_table
from tests.conftest import data_root

SPLIT = dt.datetime(2026, 10, 15)
INPUTS = ("check_results", "change_requests", "impact_statements")


def copied(spark, folder, **changed):
    """A folder with the classifier's inputs, some of them changed."""
    copy = run_folder(spark, "inputs")
    for name in INPUTS:
        table = read_table(spark, folder, name)
        changed.get(name, lambda t: t)(table).write.parquet(f"{copy}/{name}.parquet")
    return copy


def rows(frame):
    return sorted((r["run_id"], r["held_out"], r["predicted_classification"], round(r["probability"] or 0, 9))
                  for r in frame.collect())


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_one_row_for_each_held_out_or_waiting_run(spark, request, which):
    folder = request.getfixturevalue(which)
    out = P.verdict_classifier(spark, folder)
    assert out.columns == ["run_id", "held_out", "predicted_classification", "probability"]
    results = read_table(spark, folder, "check_results")
    classes = {}  # a run's class is that of its most frequent fields
    for r in results.groupBy("run_id", "environment", "trigger_type", "run_timestamp", *schemas.VERDICT_FIELDS).count().collect():
        key = (r["count"], r["run_timestamp"])
        if r["run_id"] not in classes or key > classes[r["run_id"]][0]:
            classes[r["run_id"]] = (key, r["final_classification"])
    wanted = {}
    for r in runs_nested(results).where("needs_triage").collect():
        known = classes[r["run_id"]][1] is not None
        if not known or r["run_timestamp"] >= SPLIT:
            wanted[r["run_id"]] = known
    found = out.collect()
    assert {r["run_id"]: r["held_out"] for r in found} == wanted and len(found) == len(wanted)
    assert all(r["predicted_classification"] in schemas.CLASSIFICATIONS and 0 <= r["probability"] <= 1 for r in found)


def test_later_verdicts_change_nothing(spark, sf01):
    later = (F.col("run_timestamp") >= F.lit(SPLIT)) & F.col("final_classification").isNotNull()
    other = copied(spark, sf01, check_results=lambda t: t.withColumns({
        "final_classification": F.when(later, "anomaly").otherwise(F.col("final_classification")),
        "confidence": F.when(later, 0.1).otherwise(F.col("confidence"))}))
    assert rows(P.verdict_classifier(spark, sf01)) == rows(P.verdict_classifier(spark, other))


def test_runs_without_a_change_or_statement_are_predicted(spark, sf01):
    bare = copied(spark, sf01, change_requests=lambda t: t.limit(0), impact_statements=lambda t: t.limit(0))
    found = P.verdict_classifier(spark, bare)
    assert found.count() == P.verdict_classifier(spark, sf01).count()
    assert found.where("predicted_classification IS NULL").isEmpty()


def test_nothing_learned_predicts_nothing(spark, sf01):
    first = P.verdict_classifier(spark, sf01, split=dt.datetime(2020, 1, 1)).collect()
    assert first and {(r["predicted_classification"], r["probability"]) for r in first} == {(None, None)}
    assert P.verdict_classifier(spark, copied(spark, sf01, check_results=lambda t: t.limit(0))).count() == 0


def test_held_out_runs_are_predicted_better_than_by_the_most_frequent_class(spark):
    output = run_folder(spark, "classifier")
    P.verdict_classifier(spark, os.path.join(data_root(), "sf0.1"), output=output)
    report = spark.read.parquet(f"{output}/accuracy").first()
    assert report["runs"] >= 100
    assert report["accuracy"] >= report["most_frequent_share"] + 0.05


def test_predictions_equal_counts_by_hand(spark):
    triaged = [(["a: 1", "b: 1"], "x"), (["a: 1", "b: 2"], "x"), (["a: 2", "b: 1"], "y"), (["a: 1", "b: 1"], "y"), (["a: 2", "b: 2"], "y")]
    kind = "run_id string, traits array<string>, final_classification string"
    table = M.trait_table(spark.createDataFrame([(str(i), *r) for i, r in enumerate(triaged)], kind))
    asked = {"p": ["a: 1", "b: 1"], "q": ["a: 2", "b: 2"], "r": ["a: new", "b: 1"]}
    found = {r["run_id"]: r for r in M.predicted(spark.createDataFrame([(k, v, None) for k, v in asked.items()], kind), table).collect()}
    runs = Counter(c for _, c in triaged)
    known = {t for traits, _ in triaged for t in traits}
    for run, traits in asked.items():
        chance = {c: n * math.prod((sum(t in own for own, k in triaged if k == c) + 1) / (n + 2) for t in traits if t in known)
                  for c, n in runs.items()}
        best = max(chance, key=chance.get)
        assert found[run]["predicted_classification"] == best
        assert math.isclose(found[run]["probability"], chance[best] / sum(chance.values()))
