"""Queries with a natural key return each key once, also on tables with repeated keys."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from concord import schemas
from concord.operators import history as H
from concord.operators import triage as T
from concord.plans import catalog, history, quality, reconciliation, sketches, triage

KEYED = [
    (history.run_summaries, ["run_id"]),
    (history.classification_history, ["run_id"]),
    (history.latest_per_trigger, ["trigger_type"]),
    (history.history_dashboard, ["run_id"]),
    (history.flag_rate, ["environment", "metric"]),
    (history.runs_by_environment, ["environment", "trigger_type"]),
    (history.classification_counts, ["environment"]),
    (history.average_confidence, ["environment"]),
    (history.override_fire_count, ["environment"]),
    (history.flag_trend, ["environment", "day"]),
    (history.status_by_environment, ["environment"]),
    (history.reconciliation_matrix, ["environment", "table"]),
    (triage.runs_nested, ["run_id"]),
    (triage.flagged_tables, ["run_id", "table_name"]),
    (triage.diff_touched_tables, ["run_id"]),
    (triage.evidence_bundle, ["run_id"]),
    (triage.triage_decision, ["run_id"]),
    (triage.action_outbox, ["run_id"]),
    (triage.release_gate, ["run_id"]),
    (triage.code_change_triage, ["run_id"]),
    (triage.verdict_latency, ["environment"]),
    (reconciliation.keyed_diff, ["order_id", "item_id"]),
    (reconciliation.column_mismatch_counts, ["column_name"]),
    (reconciliation.recon_by_month, ["month"]),
    (reconciliation.recon_by_material, ["material_id"]),
    (reconciliation.recon_monthly_revenue, ["customer_id", "revenue_month"]),
    (reconciliation.serve_monthly_revenue, ["customer_id", "revenue_month"]),
    (reconciliation.recon_aggregate_suite, ["table", "metric"]),
    (reconciliation.load_latency, ["order_month"]),
    (quality.dq_unique, ["order_id"]),
    (quality.dq_composite_unique, ["order_id", "item_id"]),
    (quality.dq_not_null, ["table_name", "column_name"]),
    (catalog.model_inventory, ["project_id", "node_id"]),
    (catalog.model_columns, ["project_id", "model", "column"]),
    (catalog.data_dictionary, ["project_id", "model", "field"]),
    (catalog.changed_models, ["run_id", "model"]),
    (catalog.docs_worklist, ["run_id", "model"]),
    (catalog.lineage_edges, ["project_id", "model", "parent", "kind"]),
    (catalog.lineage_closure, ["project_id", "model", "ancestor"]),
    (catalog.change_impact, ["run_id", "model"]),
    (sketches.approx_distinct_keys, ["side"]),
    (sketches.diff_pct_quantiles, ["environment", "metric"]),
]


@pytest.mark.parametrize("query,key", KEYED, ids=[q.__name__ for q, _ in KEYED])
def test_keys_are_unique_on_odd_rows(spark, odd, query, key):
    df = query(spark, odd)
    total = df.count()
    assert df.select(*key).distinct().count() == total
    null_safe = df.groupBy(*key).count().where(F.col("count") > 1)
    assert null_safe.count() == 0


def test_run_values_follow_the_majority(spark):
    # Made-up history: run r1 has ten dev code-change rows and one stray qa row.
    ts = dt.datetime(2026, 10, 1, 8)
    rows = [("r1", "dev", "code_change", ts, "aggregate", f"t{i}", "row_count", 100.0, 90.0, 10.0, 5.0,
             "flag", None, None, None, None) for i in range(10)]
    rows.append(("r1", "qa", "data_load", ts + dt.timedelta(hours=3), "aggregate", "x", "row_count",
                 100.0, 100.0, 0.0, 2.0, "pass", "expected", 0.9, False, False))
    df = spark.createDataFrame(rows, schemas.RESULTS)
    s = H.run_summaries(df).collect()
    assert len(s) == 1
    r = s[0]
    assert (r.environment, r.trigger_type, r.run_timestamp, r.final_classification) == ("dev", "code_change", ts, None)
    assert (r.total_checks, r.flagged_checks) == (11, 10)
    facts = T.run_facts(df).first()
    assert facts.has_code_change and facts.exceeded and facts.stored_classification == "expected"
    nested = T.runs_nested(df).first()
    assert len(nested.results) == 11 and nested.needs_triage
