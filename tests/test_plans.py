"""Plan shape: filters reach the scan, no Python runs per row, top-k stays partial."""

from __future__ import annotations

import pytest

from concord.operators.relational import match_rows
from concord.plans import catalog, history, quality, reconciliation, sketches, triage


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def full_scan_metadata(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize("query", [
    reconciliation.recon_aggregate_suite, reconciliation.recon_sample_suite, reconciliation.keyed_row_match,
    reconciliation.keyed_diff, reconciliation.recon_monthly_revenue, quality.dq_not_null,
    history.run_summaries, history.flag_trend, triage.triage_decision, triage.evidence_bundle,
    catalog.model_columns, catalog.changed_models, sketches.approx_distinct_keys,
])
def test_no_python_evaluation(spark, sf01, query):
    plan = _plan(query(spark, sf01))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_status_filter_is_pushed_to_the_scan(spark, sf01):
    plan = _plan(reconciliation.prep_sales_orders(spark, sf01))
    assert "PushedFilters: [IsNotNull(status), Not(In(status, [cancelled,in_process]))" in plan


def test_history_filter_is_pushed_and_pruned(spark, sf01):
    plan = _plan(history.flagged_results(spark, sf01))
    assert "EqualTo(environment,qa)" in plan and "EqualTo(status,flag)" in plan


def test_top_runs_limit_before_shuffle(spark, sf01):
    df = history.run_drilldown(spark, sf01)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_aggregate_suite_scans_each_table_once(spark, sf01):
    import re
    df = reconciliation.recon_aggregate_suite(spark, sf01)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    scanned = re.findall(r"FileScan parquet .*?/(\w+)\.parquet", plan)
    for table in ("erp_headers", "erp_items", "wh_headers", "wh_items"):
        assert scanned.count(table) == 1, scanned


def test_no_cross_or_nested_loop_joins(spark, sf01):
    for query in (reconciliation.recon_aggregate_suite, reconciliation.recon_sample_suite,
                  triage.triage_decision, history.status_by_environment, catalog.model_columns):
        df = query(spark, sf01)
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def _partitioned(line: str) -> bool:
    """Whether a Window node's spec starts with a partition expression.

    ``windowspecdefinition(partition..., order..., frame)``: without a
    partition spec the first argument is a sort order or the frame.
    """
    rest = line[line.index("windowspecdefinition(") + len("windowspecdefinition("):]
    depth, first = 0, ""
    for ch in rest:
        if ch == "," and depth == 0:
            break
        depth += ch == "("
        depth -= ch == ")"
        first += ch
    first = first.strip()
    return not (first.startswith("specifiedwindowframe") or " ASC NULLS" in first or " DESC NULLS" in first)


def test_window_check_detects_missing_partition(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    whole = spark.range(5).withColumn("r", F.row_number().over(Window.orderBy("id")))
    split = spark.range(5).withColumn("r", F.row_number().over(Window.partitionBy(F.col("id") % 2).orderBy("id")))
    assert [_partitioned(x) for x in _plan(whole).split("\n") if "Window [" in x] == [False]
    assert [_partitioned(x) for x in _plan(split).split("\n") if "Window [" in x] == [True]


@pytest.mark.parametrize("query", [
    history.history_dashboard, history.latest_per_trigger, history.flag_trend, history.run_drilldown,
    reconciliation.load_latency, reconciliation.keyed_row_match, triage.runs_nested, catalog.model_columns,
])
def test_no_unpartitioned_window(spark, sf01, query):
    for line in _plan(query(spark, sf01)).split("\n"):
        if "Window [" in line:
            assert _partitioned(line), line


@pytest.mark.parametrize("query", [triage.triage_decision, triage.action_outbox, triage.release_gate])
def test_history_is_aggregated_once(spark, sf01, monkeypatch, query):
    made, run_facts = [], triage.T.run_facts
    monkeypatch.setattr(triage.T, "run_facts", lambda results: made.append(1) or run_facts(results))
    plan = _plan(query(spark, sf01))
    assert len(made) == 1 and "run-facts-" in plan and "check_results" not in plan


def test_row_matching_removes_repeats_after_the_shuffle(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a")], "key long, value string")
    plan = _plan(match_rows(rows, rows, ["key"], ["value"]))
    # Removed before it, the distinct rows of a whole partition of the input would be held by one task.
    assert plan.rindex("Aggregate") < plan.rindex("Exchange")
