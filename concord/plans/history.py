"""History report jobs over the stored results history (``check_results``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.operators import history as H
from concord.operators import store
from concord.session import run_folder
from concord.sources.tables import read_table

# The report examples look at the qa environment from November 2026 on.
REPORT_ENVIRONMENT = "qa"
REPORT_SINCE = dt.datetime(2026, 11, 1)
# Runs shown per trigger type on the dashboard.
DASHBOARD_RUNS = 20


def _results(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "check_results")


def all_results(spark: SparkSession, folder: str, environment: str | None = REPORT_ENVIRONMENT,
                since: dt.datetime | None = REPORT_SINCE) -> DataFrame:
    """History rows newest first for one environment from an inclusive start time."""
    return H.all_results(_results(spark, folder), environment, since)


def flagged_results(spark: SparkSession, folder: str, environment: str | None = REPORT_ENVIRONMENT,
                    since: dt.datetime | None = REPORT_SINCE) -> DataFrame:
    """Flagged history rows newest first for one environment from an inclusive start time."""
    return H.flagged_results(_results(spark, folder), environment, since)


def recent_runs(spark: SparkSession, folder: str, environment: str | None = None,
                limit: int = 10) -> DataFrame:
    """The newest runs with run and verdict fields."""
    return H.recent_runs(_results(spark, folder), environment, limit)


def run_by_id(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """One run's rows in check order (the smallest run id when none is given)."""
    return H.run_by_id(_results(spark, folder), run_id)


def run_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Every run with check counts, overall status, run and verdict fields."""
    return H.run_summaries(_results(spark, folder))


def status_by_environment(spark: SparkSession, folder: str) -> DataFrame:
    """Pass and flag counts per environment with shares, zero-filled from the policy."""
    return H.status_by_environment(_results(spark, folder), read_table(spark, folder, "env_policy"))


def latest_per_trigger(spark: SparkSession, folder: str) -> DataFrame:
    """The newest run summary per trigger type."""
    return H.latest_per_trigger(H.run_summaries(_results(spark, folder)))


def run_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the runs the dashboard shows, with their check counts."""
    results = _results(spark, folder)
    shown = H.newest_per_trigger(H.run_summaries(results), DASHBOARD_RUNS)
    return H.run_drilldown(results, shown)


def classification_history(spark: SparkSession, folder: str) -> DataFrame:
    """One row per code-change run with verdict fields and check counts."""
    return H.classification_history(_results(spark, folder))


def flag_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged share of result rows per environment and metric."""
    return H.flag_rate(_results(spark, folder))


def runs_by_environment(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct runs per environment and trigger type."""
    return H.runs_by_environment(_results(spark, folder))


def classification_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Code-change runs per final class and environment."""
    return H.classification_counts(H.classification_history(_results(spark, folder)))


def average_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Mean verdict confidence per environment, once per run."""
    return H.average_confidence(H.classification_history(_results(spark, folder)))


def override_fire_count(spark: SparkSession, folder: str) -> DataFrame:
    """Runs per environment where a no-impact claim met a downgrade."""
    return H.override_fire_count(H.classification_history(_results(spark, folder)))


def flag_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily flagged runs per environment with a trailing seven-day rate."""
    return H.flag_trend(H.run_summaries(_results(spark, folder)))


def reconciliation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Per environment and pair label, the share of runs whose checks of that pair all passed."""
    return H.reconciliation_matrix(_results(spark, folder))


def history_dashboard(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The dashboard's run list: the newest twenty runs per trigger type.

    Also stores the dashboard's other tables under ``output``: pass and flag
    counts per environment and the drill-down rows of every shown run.
    Returns the stored run list.
    """
    base = output or run_folder(spark, "dashboard")
    results = _results(spark, folder)
    shown = H.newest_per_trigger(H.run_summaries(results), DASHBOARD_RUNS)
    shown.write.mode("overwrite").parquet(f"{base}/runs")
    stored = spark.read.parquet(f"{base}/runs")
    H.status_by_environment(results, read_table(spark, folder, "env_policy")) \
        .write.mode("overwrite").parquet(f"{base}/status_by_environment")
    H.run_drilldown(results, stored).write.mode("overwrite").parquet(f"{base}/drilldown")
    return stored.select(*H.SUMMARY_COLUMNS, F.col("rank").cast("int"), "is_latest")


def results_evolve(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve-column legacy history and the current history as one table."""
    return store.evolve(read_table(spark, folder, "legacy_results"), _results(spark, folder))


def report_measures(spark: SparkSession, folder: str) -> DataFrame:
    """All measures of the BI report by environment and month, with subtotals and the grand total."""
    return H.report_measures(_results(spark, folder))


def policy_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """The whole history judged again under every environment's tolerances."""
    return H.policy_backtest(results_evolve(spark, folder), read_table(spark, folder, "env_policy"))


def archive_verify(spark: SparkSession, folder: str) -> DataFrame:
    """Multiset comparison of the live history's first twelve columns with a copy."""
    live = _results(spark, folder)
    copy = read_table(spark, folder, "legacy_results")
    cols = copy.columns
    diff = store.multiset_difference(live.select(*cols), copy.select(*cols))
    return diff.withColumn("ok", (F.col("missing") == 0) & (F.col("extra") == 0))


# Reference SQL (DuckDB) for the reports above, over the tables registered
# as views under their names.

_COLS16 = ("run_id, environment, trigger_type, run_timestamp, check_type, \"table\", metric, source_value, "
           "target_value, diff_pct, threshold, status, final_classification, confidence, "
           "pr_claims_no_impact, downgraded")

ALL_RESULTS_SQL = f"""
SELECT {_COLS16} FROM check_results
WHERE environment = 'qa' AND run_timestamp >= TIMESTAMP '2026-11-01 00:00:00'
ORDER BY run_timestamp DESC
"""

FLAGGED_RESULTS_SQL = f"""
SELECT {_COLS16} FROM check_results
WHERE environment = 'qa' AND run_timestamp >= TIMESTAMP '2026-11-01 00:00:00' AND status = 'flag'
ORDER BY run_timestamp DESC
"""

RECENT_RUNS_SQL = """
SELECT DISTINCT run_id, environment, trigger_type, run_timestamp, final_classification, confidence,
       pr_claims_no_impact, downgraded
FROM check_results ORDER BY run_timestamp DESC, run_id ASC LIMIT 10
"""

RUN_BY_ID_SQL = f"""
SELECT {_COLS16} FROM check_results WHERE run_id = (SELECT min(run_id) FROM check_results)
ORDER BY check_type, "table", metric
"""

# Per run: its most frequent combination of run and verdict fields (rn = 1),
# ties to the later timestamp then larger values; totals over all its rows.
RUN_PICK_SQL = """
  WITH c AS (SELECT run_id, run_timestamp, environment, trigger_type, final_classification, confidence,
                    pr_claims_no_impact, downgraded, count(*) AS n,
                    count(*) FILTER (WHERE status = 'flag') AS f
             FROM {source} GROUP BY ALL),
  r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY n DESC, run_timestamp DESC, environment DESC,
                   trigger_type DESC, final_classification DESC NULLS LAST, confidence DESC NULLS LAST,
                   pr_claims_no_impact DESC NULLS LAST, downgraded DESC NULLS LAST) AS rn,
                  sum(n) OVER (PARTITION BY run_id) AS total, sum(f) OVER (PARTITION BY run_id) AS flagged
        FROM c)
"""

RUN_SUMMARIES_SQL = RUN_PICK_SQL.format(source="check_results") + """
SELECT run_id, environment, trigger_type, run_timestamp, CAST(total AS BIGINT) AS total_checks,
       CAST(flagged AS BIGINT) AS flagged_checks,
       CASE WHEN flagged > 0 THEN 'flag' ELSE 'pass' END AS overall_status,
       final_classification, confidence, pr_claims_no_impact, downgraded
FROM r WHERE rn = 1
"""

STATUS_BY_ENVIRONMENT_SQL = """
WITH envs AS (SELECT environment FROM env_policy UNION SELECT environment FROM check_results),
c AS (SELECT e.environment,
             count(r.status) FILTER (WHERE r.status = 'pass') AS pass_count,
             count(r.status) FILTER (WHERE r.status = 'flag') AS flag_count
      FROM envs e LEFT JOIN check_results r ON r.environment = e.environment GROUP BY e.environment)
SELECT environment, pass_count, flag_count, pass_count + flag_count AS total,
       CASE WHEN pass_count + flag_count = 0 THEN NULL ELSE pass_count / (pass_count + flag_count) * 100.0 END AS pass_pct,
       CASE WHEN pass_count + flag_count = 0 THEN NULL ELSE flag_count / (pass_count + flag_count) * 100.0 END AS flag_pct
FROM c
"""

LATEST_PER_TRIGGER_SQL = f"""
WITH s AS ({RUN_SUMMARIES_SQL})
SELECT run_id, environment, trigger_type, run_timestamp, total_checks, flagged_checks, overall_status,
       final_classification, confidence, pr_claims_no_impact, downgraded
FROM (SELECT *, row_number() OVER (PARTITION BY trigger_type ORDER BY run_timestamp DESC, run_id ASC) AS rn FROM s)
WHERE rn = 1
"""

HISTORY_DASHBOARD_SQL = f"""
WITH s AS ({RUN_SUMMARIES_SQL})
SELECT run_id, environment, trigger_type, run_timestamp, total_checks, flagged_checks, overall_status,
       final_classification, confidence, pr_claims_no_impact, downgraded, CAST(rn AS INTEGER) AS rank,
       rn = 1 AS is_latest
FROM (SELECT *, row_number() OVER (PARTITION BY trigger_type ORDER BY run_timestamp DESC, run_id ASC) AS rn FROM s)
WHERE rn <= 20
"""

RUN_DRILLDOWN_SQL = f"""
WITH shown AS ({HISTORY_DASHBOARD_SQL})
SELECT r.run_id, r.environment, r.trigger_type, r.run_timestamp, r.check_type, r."table", r.metric,
       r.source_value, r.target_value, r.diff_pct, r.threshold, r.status, r.final_classification,
       r.confidence, r.pr_claims_no_impact, r.downgraded, s.total_checks, s.flagged_checks
FROM check_results r JOIN shown s ON r.run_id = s.run_id
"""

CLASSIFICATION_HISTORY_SQL = RUN_PICK_SQL.format(
    source="(SELECT * FROM check_results WHERE trigger_type = 'code_change') cc") + """
SELECT run_id, environment, run_timestamp, final_classification, confidence, pr_claims_no_impact, downgraded,
       CAST(total AS BIGINT) AS total_checks, CAST(flagged AS BIGINT) AS flagged_checks
FROM r WHERE rn = 1
"""

FLAG_RATE_SQL = """
SELECT environment, metric, count(*) AS rows, count(*) FILTER (WHERE status = 'flag') AS flagged_rows,
       count(*) FILTER (WHERE status = 'flag') / count(*) AS flag_rate
FROM check_results GROUP BY environment, metric
"""

RUNS_BY_ENVIRONMENT_SQL = """
SELECT environment, trigger_type, count(DISTINCT run_id) AS runs FROM check_results GROUP BY environment, trigger_type
"""

CLASSIFICATION_COUNTS_SQL = f"""
SELECT environment,
       count(*) FILTER (WHERE final_classification = 'expected') AS expected_count,
       count(*) FILTER (WHERE final_classification = 'needs_review') AS needs_review_count,
       count(*) FILTER (WHERE final_classification = 'anomaly') AS anomaly_count
FROM ({CLASSIFICATION_HISTORY_SQL}) h GROUP BY environment
"""

AVERAGE_CONFIDENCE_SQL = f"""
SELECT environment, count(confidence) AS classified_runs, avg(confidence) AS average_confidence
FROM ({CLASSIFICATION_HISTORY_SQL}) h GROUP BY environment
"""

OVERRIDE_FIRE_COUNT_SQL = f"""
SELECT environment, count(*) FILTER (WHERE pr_claims_no_impact AND downgraded) AS override_runs
FROM ({CLASSIFICATION_HISTORY_SQL}) h GROUP BY environment
"""

FLAG_TREND_SQL = f"""
WITH d AS (SELECT environment, CAST(run_timestamp AS DATE) AS day, count(*) AS runs,
                  count(*) FILTER (WHERE overall_status = 'flag') AS flagged_runs
           FROM ({RUN_SUMMARIES_SQL}) s GROUP BY 1, 2)
SELECT environment, day, runs, flagged_runs,
       sum(flagged_runs) OVER w / sum(runs) OVER w AS rate_7d
FROM d
WINDOW w AS (PARTITION BY environment ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

RESULTS_EVOLVE_SQL = f"""
SELECT {_COLS16} FROM check_results
UNION ALL
SELECT run_id, environment, trigger_type, run_timestamp, check_type, "table", metric, source_value,
       target_value, diff_pct, threshold, status, NULL, NULL, NULL, NULL FROM legacy_results
"""

ARCHIVE_VERIFY_SQL = """
WITH live AS (SELECT run_id, environment, trigger_type, run_timestamp, check_type, "table", metric,
                     source_value, target_value, diff_pct, threshold, status FROM check_results),
     m AS (SELECT count(*) AS n FROM (SELECT * FROM live EXCEPT ALL SELECT * FROM legacy_results)),
     e AS (SELECT count(*) AS n FROM (SELECT * FROM legacy_results EXCEPT ALL SELECT * FROM live))
SELECT m.n AS missing, e.n AS extra, m.n = 0 AND e.n = 0 AS ok FROM m, e
"""

RECONCILIATION_MATRIX_SQL = """
SELECT environment, "table", count(*) AS runs, count(*) FILTER (WHERE passed) AS passed_runs,
       count(*) FILTER (WHERE passed) / count(*) AS pass_share
FROM (SELECT environment, "table", run_id, bool_and(status = 'pass') AS passed
      FROM check_results GROUP BY environment, "table", run_id) r
GROUP BY environment, "table"
"""

REPORT_MEASURES_SQL = f"""
WITH verdicts AS ({CLASSIFICATION_HISTORY_SQL}),
a AS (SELECT environment, date_trunc('month', run_timestamp)::DATE AS month, count(*) AS rows,
             count(*) FILTER (WHERE status = 'flag') / count(*) AS flag_rate, count(DISTINCT run_id) AS runs
      FROM check_results GROUP BY CUBE (environment, date_trunc('month', run_timestamp)::DATE)),
b AS (SELECT environment, date_trunc('month', run_timestamp)::DATE AS month,
             count(*) FILTER (WHERE final_classification = 'expected') AS expected_count,
             count(*) FILTER (WHERE final_classification = 'needs_review') AS needs_review_count,
             count(*) FILTER (WHERE final_classification = 'anomaly') AS anomaly_count,
             avg(confidence) AS average_confidence,
             count(*) FILTER (WHERE pr_claims_no_impact AND downgraded) AS override_runs
      FROM verdicts GROUP BY CUBE (environment, date_trunc('month', run_timestamp)::DATE))
SELECT a.*, coalesce(expected_count, 0) AS expected_count, coalesce(needs_review_count, 0) AS needs_review_count,
       coalesce(anomaly_count, 0) AS anomaly_count, average_confidence, coalesce(override_runs, 0) AS override_runs
FROM a LEFT JOIN b ON a.environment IS NOT DISTINCT FROM b.environment AND a.month IS NOT DISTINCT FROM b.month
"""

POLICY_BACKTEST_SQL = f"""
WITH judged AS (
  SELECT r.environment, p.environment AS policy_environment, r.run_id, bool_or(r.status = 'flag') AS flagged,
         bool_or(r.diff_pct > CASE r.metric WHEN 'row_count' THEN p.row_count_diff_pct
                 WHEN 'sum_net_value' THEN p.sum_diff_pct WHEN 'sample_mismatch_pct' THEN p.sample_mismatch_pct
                 ELSE r.threshold END) AS failed
  FROM ({RESULTS_EVOLVE_SQL}) r CROSS JOIN env_policy p GROUP BY ALL)
SELECT environment, policy_environment, count(*) AS runs, count(*) FILTER (WHERE failed) AS failed_runs,
       count(*) FILTER (WHERE failed AND NOT flagged) AS newly_failed_runs,
       count(*) FILTER (WHERE flagged AND NOT failed) AS newly_passed_runs
FROM judged GROUP BY environment, policy_environment
"""
