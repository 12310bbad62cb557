"""Triage decisions and release gates against a direct Python reading of the tables."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from concord.plans import triage as P

FIELDS = ["run_timestamp", "environment", "trigger_type", "final_classification", "confidence",
          "pr_claims_no_impact", "downgraded"]
CLASSES = ("expected", "needs_review", "anomaly")
# The tables named by each pair label of the history.
SIDES = {
    "vbak -> landing_vbak": {"vbak", "landing_vbak"},
    "vbap -> landing_vbap": {"vbap", "landing_vbap"},
    "vbap (excl. cancelled) -> prep_sales_orders": {"vbap", "prep_sales_orders"},
    "vbap (excl. cancelled) -> serve_sales_orders": {"vbap", "serve_sales_orders"},
}


def _key(v):
    return (0,) if v is None else (1, v)


def _runs(folder):
    rows = pq.read_table(f"{folder}/check_results.parquet").to_pylist()
    by_run = defaultdict(list)
    for r in rows:
        by_run[r["run_id"]].append(r)
    runs = {}
    for run_id, rs in by_run.items():
        combos = Counter(tuple(r[f] for f in FIELDS) for r in rs)
        best = max(combos.items(), key=lambda kv: (kv[1], *[_key(v) for v in kv[0]]))[0]
        labels = set()
        for r in rs:
            if r["diff_pct"] > r["threshold"]:
                labels |= SIDES[r["table"]]
        stored = [r["final_classification"] for r in rs if r["final_classification"] is not None]
        runs[run_id] = {
            "environment": best[1],
            "trigger_type": best[2],
            "code_change": any(r["trigger_type"] == "code_change" for r in rs),
            "exceeded": any(r["diff_pct"] > r["threshold"] for r in rs),
            "flag": any(r["status"] == "flag" for r in rs),
            "stored": max(stored, default=None),
            "flagged_tables": labels,
        }
    return runs


def _valid(payload):
    try:
        obj = json.loads(payload, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    if not isinstance(obj, dict) or not re.fullmatch(r"[ \t\n\r]*\{.*\}[ \t\n\r]*", payload, re.S):
        return None
    conf = obj.get("confidence")
    ok = (obj.get("classification") in CLASSES and isinstance(conf, (int, float)) and not isinstance(conf, bool)
          and 0 <= conf <= 1 and isinstance(obj.get("reasoning"), str)
          and isinstance(obj.get("pr_claims_no_impact"), bool))
    return obj if ok else None


def _expected(folder):
    runs = _runs(folder)
    policy = {p["environment"]: p for p in pq.read_table(f"{folder}/env_policy.parquet").to_pylist()}
    diffs = {}
    for c in pq.read_table(f"{folder}/change_requests.parquet").to_pylist():
        diffs.setdefault(c["run_id"], c["sql_diff"])
    decisions = {}
    for p in pq.read_table(f"{folder}/verdict_payloads.parquet").to_pylist():
        v = _valid(p["payload"])
        if v is None or p["run_id"] not in runs:
            continue
        run = runs[p["run_id"]]
        threshold = policy[run["environment"]]["confidence_threshold"]
        diff = diffs.get(p["run_id"])
        touched = sorted(t for t in run["flagged_tables"] if diff is not None and t in diff)
        raw = v["classification"]
        final = "needs_review" if raw == "expected" and v["confidence"] < threshold else raw
        if v["pr_claims_no_impact"] and touched and run["exceeded"]:
            final = "needs_review"
        decisions[p["run_id"]] = (raw, final, final != raw, touched)
    return runs, decisions


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_decisions_and_gate_match_python(spark, request, which):
    folder = request.getfixturevalue(which)
    runs, decisions = _expected(folder)
    got = {r.run_id: (r.raw_classification, r.final_classification, r.downgraded, r.touched)
           for r in P.triage_decision(spark, folder).collect()}
    assert got == decisions
    gate = {r.run_id: (r.decision, r.blocking, r.fail_on_flag) for r in P.release_gate(spark, folder).collect()}
    want = {}
    for run_id, run in runs.items():
        if not run["code_change"]:
            continue
        if not run["exceeded"]:
            decision = "none"
        else:
            decision = run["stored"] or (decisions[run_id][1] if run_id in decisions else None)
        blocking = run["exceeded"] and (decision is None or decision in ("needs_review", "anomaly"))
        want[run_id] = (decision, blocking, run["flag"])
    assert gate == want


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_nested_runs_match_python(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = pq.read_table(f"{folder}/check_results.parquet").to_pylist()
    fields = ["check_type", "table", "metric", "source_value", "target_value", "diff_pct", "threshold", "status"]
    want = defaultdict(list)
    for r in rows:
        want[r["run_id"]].append(tuple(r[f] for f in fields))
    runs = _runs(folder)
    got = {r.run_id: r for r in P.runs_nested(spark, folder).collect()}
    assert set(got) == set(want)
    for run_id, items in want.items():
        row = got[run_id]
        assert [tuple(x) for x in row.results] == sorted(items)
        assert row.has_flags == runs[run_id]["flag"]
        assert row.environment == runs[run_id]["environment"]
        assert row.trigger_type == runs[run_id]["trigger_type"]
        assert row.needs_triage == (runs[run_id]["flag"] and runs[run_id]["trigger_type"] == "code_change")


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_code_change_triage_matches_python(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    runs, decisions = _expected(folder)
    got = {r.run_id: (r.final_classification, r.downgraded, r.blocking)
           for r in P.code_change_triage(spark, folder, output=str(tmp_path / "triage")).collect()}
    want = {}
    for run_id, run in runs.items():
        if run["code_change"] and run["exceeded"] and run["stored"] is None:
            d = decisions.get(run_id)
            final = d[1] if d else None
            want[run_id] = (final, d[2] if d else None, final is None or final in ("needs_review", "anomaly"))
    assert got == want


def test_outbox_bodies(spark, sf01):
    from concord.functions.text import sanitize
    from pyspark.sql import functions as F
    _, decisions = _expected(sf01)
    out = {r.run_id: r for r in P.action_outbox(spark, sf01).collect()}
    assert set(out) == set(decisions)
    payloads = {p["run_id"]: _valid(p["payload"]) for p in pq.read_table(f"{sf01}/verdict_payloads.parquet").to_pylist()}
    for run_id, (raw, final, downgraded, _) in decisions.items():
        row = out[run_id]
        assert row.action == {"expected": "doc_update", "needs_review": "notification", "anomaly": "ticket"}[final]
        conf = f"{payloads[run_id]['confidence']:.2f}"
        cleaned = spark.range(1).select(sanitize(F.lit(payloads[run_id]["reasoning"])).alias("c")).first().c
        assert final in row.body and conf in row.body and cleaned in row.body
        if downgraded:
            assert raw in row.body


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_evidence_covers_waiting_runs(spark, request, which):
    folder = request.getfixturevalue(which)
    runs = _runs(folder)
    changes = {}
    for c in pq.read_table(f"{folder}/change_requests.parquet").to_pylist():
        changes.setdefault(c["run_id"], c)
    got = {r.run_id: r.evidence for r in P.evidence_bundle(spark, folder).collect()}
    want = {run_id for run_id, run in runs.items()
            if run["flag"] and run["trigger_type"] == "code_change" and run["stored"] is None}
    assert set(got) == want
    for run_id in want:
        text = got[run_id]
        assert runs[run_id]["environment"] in text
        change = changes.get(run_id)
        if change is not None:
            assert change["sql_diff"] in text
            if change["pr_description"]:
                assert change["pr_description"] in text
