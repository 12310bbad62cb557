"""Triage rules, verdict validation and text cleaning on small made-up inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from concord import schemas
from concord.functions.text import pair_sides, sanitize
from concord.operators import triage as T
from concord.plans import triage as P

POLICY = [("dev", 5.0, 5.0, 10.0, 0.6, True, True, True, False),
          ("qa", 2.0, 2.0, 5.0, 0.75, True, True, False, True),
          ("prd", 0.5, 0.5, 1.0, 0.9, False, True, False, True)]

# (raw class, confidence, no-impact claim, touched, exceeded, final, downgraded)
DECISION_TABLE = [
    ("expected", 0.60, False, True, True, "expected", False),
    ("expected", 0.59, False, True, True, "needs_review", True),
    ("needs_review", 0.0, False, True, True, "needs_review", False),
    ("needs_review", 0.3, False, True, True, "needs_review", False),
    ("needs_review", 0.99, False, True, True, "needs_review", False),
    ("anomaly", 0.0, False, True, True, "anomaly", False),
    ("anomaly", 0.3, False, True, True, "anomaly", False),
    ("anomaly", 0.99, False, True, True, "anomaly", False),
    ("expected", 0.95, True, True, True, "needs_review", True),
    ("anomaly", 0.95, True, True, True, "needs_review", True),
    ("anomaly", 0.95, True, False, True, "anomaly", False),
    ("expected", 0.95, True, True, False, "expected", False),
    ("expected", 0.95, False, True, True, "expected", False),
]


def test_decision_table(spark):
    # Made-up verdicts, run facts and touched tables, one run per table row.
    policy = spark.createDataFrame(POLICY, schemas.ENV_POLICY)
    valid, facts, touched = [], [], []
    for i, (raw, conf, claim, is_touched, exceeded, _, _) in enumerate(DECISION_TABLE):
        run = f"run-{i:02d}"
        valid.append((run, True, raw, float(conf), "because", claim))
        facts.append((run, "dev", exceeded))
        touched.append((run, ["prep_sales_orders"] if is_touched else []))
    v = spark.createDataFrame(valid, "run_id string, valid boolean, classification string, confidence double, "
                                     "reasoning string, pr_claims_no_impact boolean")
    f = spark.createDataFrame(facts, "run_id string, environment string, exceeded boolean")
    t = spark.createDataFrame(touched, "run_id string, touched array<string>")
    got = {r.run_id: r for r in T.decide(v, f, policy, t).collect()}
    for i, (raw, _, claim, _, exceeded, final, downgraded) in enumerate(DECISION_TABLE):
        row = got[f"run-{i:02d}"]
        assert (row.final_classification, row.downgraded) == (final, downgraded), DECISION_TABLE[i]
        assert row.downgraded == (row.final_classification != raw)
        if row.rule_fired == "honesty_override":
            assert claim and exceeded and raw != "needs_review"


def test_rule_fired_names_the_rule(spark):
    # Made-up verdicts for two runs.
    policy = spark.createDataFrame(POLICY, schemas.ENV_POLICY)
    v = spark.createDataFrame([("a", True, "expected", 0.1, "r", False), ("b", True, "expected", 0.1, "r", True)],
                              "run_id string, valid boolean, classification string, confidence double, "
                              "reasoning string, pr_claims_no_impact boolean")
    f = spark.createDataFrame([("a", "dev", True), ("b", "dev", True)], "run_id string, environment string, exceeded boolean")
    t = spark.createDataFrame([("a", ["vbap"]), ("b", ["vbap"])], "run_id string, touched array<string>")
    got = {r.run_id: r.rule_fired for r in T.decide(v, f, policy, t).collect()}
    assert got == {"a": "confidence_gate", "b": "honesty_override"}


# Made-up classifier payloads covering valid and malformed shapes.
PAYLOADS = [
    ("ok", '{"classification": "expected", "confidence": 0.7, "reasoning": "fine", "pr_claims_no_impact": false}', True),
    ("pretty", '  {"classification": "anomaly",\n  "confidence": 1,\n  "reasoning": "a\\n\\nb",\n  "pr_claims_no_impact": true}\n', True),
    ("extra", '{"classification": "anomaly", "confidence": 0, "reasoning": "", "pr_claims_no_impact": true, "x": 1}', True),
    ("escape", '{"classification": "needs_review", "confidence": 0.5, "reasoning": "caf\\u00e9", "pr_claims_no_impact": false}', True),
    ("missing", '{"classification": "expected", "confidence": 0.7, "reasoning": "fine"}', False),
    ("null_conf", '{"classification": "expected", "confidence": null, "reasoning": "r", "pr_claims_no_impact": false}', False),
    ("high", '{"classification": "expected", "confidence": 1.2, "reasoning": "r", "pr_claims_no_impact": false}', False),
    ("negative", '{"classification": "expected", "confidence": -0.1, "reasoning": "r", "pr_claims_no_impact": false}', False),
    ("cased", '{"classification": "Expected", "confidence": 0.7, "reasoning": "r", "pr_claims_no_impact": false}', False),
    ("unknown", '{"classification": "fine", "confidence": 0.7, "reasoning": "r", "pr_claims_no_impact": false}', False),
    ("truncated", '{"classification": "expected", "confidence": 0.7, "reas', False),
    ("raw_newline", '{"classification": "expected", "confidence": 0.7, "reasoning": "a\nb", "pr_claims_no_impact": false}', False),
    ("string_conf", '{"classification": "expected", "confidence": "0.7", "reasoning": "r", "pr_claims_no_impact": false}', False),
    ("string_claim", '{"classification": "expected", "confidence": 0.7, "reasoning": "r", "pr_claims_no_impact": "false"}', False),
    ("null_claim", '{"classification": "expected", "confidence": 0.7, "reasoning": "r", "pr_claims_no_impact": null}', False),
    ("number_reason", '{"classification": "expected", "confidence": 0.7, "reasoning": 5, "pr_claims_no_impact": false}', False),
    ("array", '[1, 2]', False),
    ("trailing", '{"classification": "expected", "confidence": 0.7, "reasoning": "r", "pr_claims_no_impact": false} x', False),
]


def test_verdict_validation(spark):
    ts = dt.datetime(2026, 9, 1)
    df = spark.createDataFrame([(run, ts, p) for run, p, _ in PAYLOADS], schemas.VERDICT_PAYLOADS)
    got = {r.run_id: r for r in T.validate_verdicts(df).collect()}
    for run, _, ok in PAYLOADS:
        row = got[run]
        assert row.valid is ok, run
        if ok:
            assert row.reject_reason is None and row.classification in schemas.CLASSIFICATIONS
            assert 0.0 <= row.confidence <= 1.0
        else:
            assert row.reject_reason
            assert (row.classification, row.confidence, row.reasoning, row.pr_claims_no_impact) == (None,) * 4
    assert got["escape"].reasoning == "café"


@pytest.mark.parametrize("text,expected", [
    ("clean <x>value</x>", "clean value"),
    ("a</invoke>\n\n\n\nb", "a\n\nb"),
    ("<reasoning attr='1'>keep</reasoning>  ", "keep"),
    ("<äbc>unicode tag</äbc>", "unicode tag"),
    ("1 < 2 and 3 > 2", "1 < 2 and 3 > 2"),
    ("<self/> closed", "closed"),
    ("  padded \n", "padded"),
])
def test_sanitize(spark, text, expected):
    assert spark.range(1).select(sanitize(F.lit(text)).alias("c")).first().c == expected


def test_pair_sides(spark):
    row = spark.range(1).select(pair_sides(F.lit("vbap (excl. cancelled) -> prep_sales_orders")).alias("s")).first()
    assert row.s == ["vbap", "prep_sales_orders"]
    row = spark.range(1).select(pair_sides(F.lit("  (odd) -> landing_vbak")).alias("s")).first()
    assert row.s == ["landing_vbak"]


def _results(spark, rows):
    """Made-up history rows from (run, trigger, pair label, divergence)."""
    full = [(r[0], "dev", r[1], dt.datetime(2026, 9, 1), "aggregate", r[2], "row_count", 100.0, 90.0,
             r[3], 5.0, "flag" if r[3] > 5.0 else "pass", None, None, None, None) for r in rows]
    return spark.createDataFrame(full, schemas.RESULTS)


def test_touched_tables_substring_rule(spark):
    results = _results(spark, [
        ("r1", "code_change", "vbap (excl. cancelled) -> prep_sales_orders", 10.0),
        ("r1", "code_change", "vbak -> landing_vbak", 1.0),
        ("r2", "code_change", "vbak -> landing_vbak", 1.0),
    ])
    # Made-up code changes (one repeated) for the two runs.
    changes = spark.createDataFrame([
        ("r1", 1, dt.datetime(2026, 9, 1), "+++ b/dbt_project/models/landing/landing_vbap.sql", "x"),
        ("r1", 1, dt.datetime(2026, 9, 1), "+++ b/dbt_project/models/landing/landing_vbap.sql", "x"),
        ("r2", 1, dt.datetime(2026, 9, 1), "landing_vbak changed", None),
    ], schemas.CHANGE_REQUESTS)
    got = {r.run_id: r.touched for r in T.diff_touched_tables(changes, T.flagged_tables(results)).collect()}
    assert got == {"r1": ["vbap"], "r2": []}


def test_release_gate(spark):
    results = _results(spark, [
        ("quiet", "code_change", "vbak -> landing_vbak", 1.0),
        ("decided", "code_change", "vbak -> landing_vbak", 9.0),
        ("waiting", "code_change", "vbak -> landing_vbak", 9.0),
        ("load", "data_load", "vbak -> landing_vbak", 9.0),
    ])
    decisions = spark.createDataFrame([("decided", "expected")], "run_id string, final_classification string")
    got = {r.run_id: r for r in T.release_gate(T.run_facts(results), decisions).collect()}
    assert set(got) == {"quiet", "decided", "waiting"}
    assert (got["quiet"].decision, got["quiet"].blocking) == ("none", False)
    assert (got["decided"].decision, got["decided"].blocking) == ("expected", False)
    assert (got["waiting"].decision, got["waiting"].blocking) == (None, True)
    assert got["waiting"].fail_on_flag is True


def test_code_change_triage_merges_once(spark, sf01, tmp_path):
    out, hist = str(tmp_path / "out"), str(tmp_path / "history")
    first = P.code_change_triage(spark, sf01, output=out + "1", history=hist)
    decided = {r.run_id for r in first.where(F.col("final_classification").isNotNull()).collect()}
    assert decided
    from concord.operators import store
    merged = store.read_history(spark, hist)
    stamped = {r.run_id for r in merged.where(F.col("run_id").isin(list(decided))
                                              & F.col("final_classification").isNotNull()).select("run_id").distinct().collect()}
    assert stamped == decided
    before = sorted(map(tuple, merged.collect()), key=repr)
    second = P.code_change_triage(spark, sf01, output=out + "2", history=hist)
    assert not ({r.run_id for r in second.collect()} & decided)
    after = sorted(map(tuple, store.read_history(spark, hist).collect()), key=repr)
    assert before == after
    assert merged.count() == spark.read.parquet(f"{sf01}/check_results.parquet").count()


def _python_valid(payload: str) -> bool:
    import json
    import re
    try:
        # json.loads accepts NaN/Infinity literals, which are not JSON.
        obj = json.loads(payload, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return False
    if not isinstance(obj, dict) or not re.fullmatch(r"[ \t\n\r]*\{.*\}[ \t\n\r]*", payload, re.S):
        return False
    conf = obj.get("confidence")
    return (obj.get("classification") in schemas.CLASSIFICATIONS
            and isinstance(conf, (int, float)) and not isinstance(conf, bool) and 0 <= conf <= 1
            and isinstance(obj.get("reasoning"), str) and isinstance(obj.get("pr_claims_no_impact"), bool))


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_validation_matches_python_json(spark, request, which):
    import pyarrow.parquet as pq
    folder = request.getfixturevalue(which)
    rows = pq.read_table(f"{folder}/verdict_payloads.parquet").to_pylist()
    got = [r.valid for r in T.validate_verdicts(spark.createDataFrame(rows, schemas.VERDICT_PAYLOADS)).collect()]
    assert got == [_python_valid(r["payload"]) for r in rows]


def test_sanitize_list_drops_empty_items(spark):
    from concord.functions.text import sanitize_list
    arr = F.array(F.lit("<b>keep</b>"), F.lit("<br/>"), F.lit("  \n"), F.lit("two\n\n\n\nlines"))
    assert spark.range(1).select(sanitize_list(arr).alias("a")).first().a == ["keep", "two\n\nlines"]
