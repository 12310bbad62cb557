"""Every query with reference SQL returns the same rows as DuckDB does on that SQL."""

from __future__ import annotations

import pytest

from concord.plans import divergence, exchange, history, quality, reconciliation, triage
from tests.compare import duckdb_rows, normalize, spark_rows

CASES = [
    ("recon_population", reconciliation.recon_population, reconciliation.RECON_POPULATION_SQL, False),
    ("prep_sales_orders", reconciliation.prep_sales_orders, reconciliation.PREP_SALES_ORDERS_SQL, False),
    ("serve_monthly_revenue", reconciliation.serve_monthly_revenue, reconciliation.SERVE_MONTHLY_REVENUE_SQL, False),
    ("build_layers", reconciliation.build_layers, reconciliation.BUILD_LAYERS_SQL, False),
    ("sample_rows", reconciliation.sample_rows, reconciliation.SAMPLE_ROWS_SQL, True),
    ("keyed_row_match", reconciliation.keyed_row_match, reconciliation.KEYED_ROW_MATCH_SQL, False),
    ("recon_aggregate_suite", reconciliation.recon_aggregate_suite, reconciliation.RECON_AGGREGATE_SUITE_SQL, True),
    ("recon_sample_suite", reconciliation.recon_sample_suite, reconciliation.RECON_SAMPLE_SUITE_SQL, False),
    ("keyed_diff", reconciliation.keyed_diff, reconciliation.KEYED_DIFF_SQL, False),
    ("column_mismatch_counts", reconciliation.column_mismatch_counts, reconciliation.COLUMN_MISMATCH_COUNTS_SQL, False),
    ("recon_by_month", reconciliation.recon_by_month, reconciliation.RECON_BY_MONTH_SQL, False),
    ("recon_by_material", reconciliation.recon_by_material, reconciliation.RECON_BY_MATERIAL_SQL, False),
    ("recon_monthly_revenue", reconciliation.recon_monthly_revenue, reconciliation.RECON_MONTHLY_REVENUE_SQL, False),
    ("status_drift", reconciliation.status_drift, reconciliation.STATUS_DRIFT_SQL, False),
    ("column_aggregates", reconciliation.column_aggregates, reconciliation.COLUMN_AGGREGATES_SQL, False),
    ("filter_compare", reconciliation.filter_compare, reconciliation.FILTER_COMPARE_SQL, False),
    ("layer_parity", reconciliation.layer_parity, reconciliation.LAYER_PARITY_SQL, False),
    ("dq_not_null", quality.dq_not_null, quality.DQ_NOT_NULL_SQL, False),
    ("dq_unique", quality.dq_unique, quality.DQ_UNIQUE_SQL, False),
    ("dq_composite_unique", quality.dq_composite_unique, quality.DQ_COMPOSITE_UNIQUE_SQL, False),
    ("dq_relationships", quality.dq_relationships, quality.DQ_RELATIONSHIPS_SQL, False),
    ("dq_forbidden_rows", quality.dq_forbidden_rows, quality.DQ_FORBIDDEN_ROWS_SQL, False),
    ("dq_suite", quality.dq_suite, quality.DQ_SUITE_SQL, False),
    ("all_results", history.all_results, history.ALL_RESULTS_SQL, False),
    ("flagged_results", history.flagged_results, history.FLAGGED_RESULTS_SQL, False),
    ("recent_runs", history.recent_runs, history.RECENT_RUNS_SQL, True),
    ("run_by_id", history.run_by_id, history.RUN_BY_ID_SQL, False),
    ("run_summaries", history.run_summaries, history.RUN_SUMMARIES_SQL, False),
    ("status_by_environment", history.status_by_environment, history.STATUS_BY_ENVIRONMENT_SQL, False),
    ("latest_per_trigger", history.latest_per_trigger, history.LATEST_PER_TRIGGER_SQL, False),
    ("history_dashboard", history.history_dashboard, history.HISTORY_DASHBOARD_SQL, False),
    ("run_drilldown", history.run_drilldown, history.RUN_DRILLDOWN_SQL, False),
    ("classification_history", history.classification_history, history.CLASSIFICATION_HISTORY_SQL, False),
    ("flag_rate", history.flag_rate, history.FLAG_RATE_SQL, False),
    ("runs_by_environment", history.runs_by_environment, history.RUNS_BY_ENVIRONMENT_SQL, False),
    ("classification_counts", history.classification_counts, history.CLASSIFICATION_COUNTS_SQL, False),
    ("average_confidence", history.average_confidence, history.AVERAGE_CONFIDENCE_SQL, False),
    ("override_fire_count", history.override_fire_count, history.OVERRIDE_FIRE_COUNT_SQL, False),
    ("flag_trend", history.flag_trend, history.FLAG_TREND_SQL, False),
    ("results_evolve", history.results_evolve, history.RESULTS_EVOLVE_SQL, False),
    ("archive_verify", history.archive_verify, history.ARCHIVE_VERIFY_SQL, False),
    ("reconciliation_matrix", history.reconciliation_matrix, history.RECONCILIATION_MATRIX_SQL, False),
    ("flagged_tables", triage.flagged_tables, triage.FLAGGED_TABLES_SQL, False),
    ("diff_touched_tables", triage.diff_touched_tables, triage.DIFF_TOUCHED_TABLES_SQL, False),
    ("extract_load", exchange.extract_load, exchange.EXTRACT_LOAD_SQL, False),
    ("csv_typed_read", exchange.csv_typed_read, exchange.CSV_TYPED_READ_SQL, False),
    ("archive_rollover", exchange.archive_rollover, exchange.ARCHIVE_ROLLOVER_SQL, False),
    ("load_latency", reconciliation.load_latency, reconciliation.LOAD_LATENCY_SQL, False),
    ("recon_run", reconciliation.recon_run, reconciliation.RECON_RUN_SQL, True),
    ("landing_headers", reconciliation.landing_headers, reconciliation.LANDING_HEADERS_SQL, False),
    ("landing_items", reconciliation.landing_items, reconciliation.LANDING_ITEMS_SQL, False),
    ("serve_sales_orders", reconciliation.serve_sales_orders, reconciliation.SERVE_SALES_ORDERS_SQL, False),
    ("environment_thresholds", reconciliation.environment_thresholds,
     reconciliation.ENVIRONMENT_THRESHOLDS_SQL, False),
    ("lookup_semi_join", reconciliation.lookup_semi_join, reconciliation.LOOKUP_SEMI_JOIN_SQL, False),
    ("materialize_layers", reconciliation.materialize_layers, reconciliation.MATERIALIZE_LAYERS_SQL, False),
    ("verdict_latency", triage.verdict_latency, triage.VERDICT_LATENCY_SQL, False),
    ("filtered_aggregates", divergence.filtered_aggregates, divergence.FILTERED_AGGREGATES_SQL, False),
    ("stale_serve_check", divergence.stale_serve_check, divergence.STALE_SERVE_CHECK_SQL, False),
    ("rule_change_preview", divergence.rule_change_preview, divergence.RULE_CHANGE_PREVIEW_SQL, False),
    ("divergence_causes", divergence.divergence_causes, divergence.DIVERGENCE_CAUSES_SQL, False),
    ("report_measures", history.report_measures, history.REPORT_MEASURES_SQL, False),
    ("policy_backtest", history.policy_backtest, history.POLICY_BACKTEST_SQL, False),
]


@pytest.mark.parametrize("name,query,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, which, name, query, sql, ordered):
    folder = request.getfixturevalue(which)
    s_cols, s_rows = spark_rows(query(spark, folder))
    d_cols, d_rows = duckdb_rows(folder, sql)
    assert s_cols == d_cols
    assert len(s_rows) == len(d_rows)
    assert normalize(s_rows, ordered) == normalize(d_rows, ordered)
