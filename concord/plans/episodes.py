"""Jobs that follow checks and divergence over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.operators import episodes as E
from concord.operators import triage as T
from concord.operators.relational import match_rows
from concord.plans.history import RESULTS_EVOLVE_SQL, results_evolve
from concord.plans.reconciliation import ITEM_KEYS, ITEM_VALUES
from concord.plans.triage import DIFF_TOUCHED_TABLES_SQL
from concord.sources.tables import read_table


def flag_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Successive failures of each data-load check as incidents, with start, end and severity."""
    return E.flag_incidents(results_evolve(spark, folder).where(F.col("trigger_type") == "data_load"))


def check_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Which warehouse loads no run has checked yet, how long the others waited, and how many failed."""
    results = results_evolve(spark, folder)
    environments = [r[0] for r in results.select("environment").distinct().orderBy("environment").collect()]
    loads = [read_table(spark, folder, name).select(F.lit(name).alias("table_name"), "loaded_at")
             for name in ("wh_headers", "wh_items")]
    return E.check_coverage(loads[0].unionAll(loads[1]), results, environments)


def divergence_onset(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of order days in which a steady share of the extract's lines differs from the warehouse's."""
    headers = read_table(spark, folder, "erp_headers").select("order_id", F.col("order_date").alias("day"))
    lines = match_rows(read_table(spark, folder, "erp_items"), read_table(spark, folder, "wh_items"), ITEM_KEYS, ITEM_VALUES)
    return E.divergence_periods(lines.join(headers, "order_id").select("day", (~F.col("matched")).alias("differs")))


def impact_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Per project, how often authors' statements about a change's impact were wrong.

    A no-impact claim is contradicted if a check went over its tolerance and the change
    touches a table of such a check. A foreseen divergence is exceeded by any greater one.
    """
    results, changes, stated = (
        read_table(spark, folder, name) for name in ("check_results", "change_requests", "impact_statements"))
    facts = T.run_facts(results).select("run_id", "exceeded", "flagged_tables")
    judged = T.touched_tables(changes, facts).join(facts, "run_id") \
        .join(results.groupBy("run_id").agg(F.max("diff_pct").alias("worst")), "run_id") \
        .join(changes.groupBy("run_id").agg(F.max("project_id").alias("project_id")), "run_id") \
        .join(stated.dropDuplicates(["run_id"]), "run_id")
    claim, figure = F.col("states_no_impact"), F.col("expected_diff_pct")
    return judged.groupBy("project_id").agg(
        F.count("*").alias("changes"), F.count_if(claim).alias("no_impact_claims"),
        F.count_if(claim & (F.size("touched") > 0) & F.col("exceeded")).alias("contradicted_claims"),
        F.count(figure).alias("figures_given"), F.count_if(F.col("worst") > figure).alias("figures_exceeded"))


FLAG_INCIDENTS_SQL = f"""
WITH checks AS (
  SELECT environment, "table", metric, run_timestamp AS checked_at, bool_or(status = 'flag') AS fails,
         max(diff_pct) FILTER (WHERE status = 'flag') AS worst
  FROM ({RESULTS_EVOLVE_SQL}) WHERE trigger_type = 'data_load' GROUP BY ALL),
numbered AS (
  SELECT *, coalesce(sum((NOT fails)::INT) OVER (PARTITION BY environment, "table", metric ORDER BY checked_at
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS passed,
         lead(checked_at) OVER (PARTITION BY environment, "table", metric ORDER BY checked_at) AS next
  FROM checks)
SELECT environment, "table", metric, min(checked_at) AS started_at, max(checked_at) AS last_failed_at, arg_max_null(next, checked_at) AS resolved_at,
       count(*) AS failed_checks, max(worst) AS worst_diff_pct
FROM numbered WHERE fails GROUP BY environment, "table", metric, passed
"""

CHECK_COVERAGE_SQL = f"""
WITH checks AS (
  SELECT environment, run_timestamp AS at, bool_or(status = 'flag') AS flagged FROM ({RESULTS_EVOLVE_SQL}) GROUP BY ALL),
loads AS (
  SELECT e.environment, l.* FROM (SELECT DISTINCT environment FROM checks) e,
    (SELECT 'wh_headers' AS table_name, loaded_at FROM wh_headers
     UNION ALL SELECT 'wh_items', loaded_at FROM wh_items) l)
SELECT l.environment, l.table_name, l.loaded_at::DATE AS load_day, count(*) AS rows,
       count(*) - count(c.at) AS unchecked_rows, count(*) FILTER (WHERE c.flagged) AS flagged_rows,
       max(epoch_us(c.at) - epoch_us(l.loaded_at)) / 3600000000.0 AS longest_wait_hours
FROM loads l ASOF LEFT JOIN checks c ON l.environment = c.environment AND l.loaded_at <= c.at
GROUP BY ALL
"""

IMPACT_CLAIMS_SQL = f"""
WITH changes AS (SELECT run_id, any_value(project_id) AS project_id FROM change_requests GROUP BY run_id),
runs AS (SELECT run_id, bool_or(diff_pct > threshold) AS exceeded, max(diff_pct) AS worst FROM check_results GROUP BY run_id),
touched AS ({DIFF_TOUCHED_TABLES_SQL})
SELECT c.project_id, count(*) AS changes, count(*) FILTER (WHERE s.states_no_impact) AS no_impact_claims,
       count(*) FILTER (WHERE s.states_no_impact AND r.exceeded AND len(t.touched) > 0) AS contradicted_claims,
       count(s.expected_diff_pct) AS figures_given, count(*) FILTER (WHERE r.worst > s.expected_diff_pct) AS figures_exceeded
FROM changes c JOIN runs r ON c.run_id = r.run_id JOIN impact_statements s ON c.run_id = s.run_id
JOIN touched t ON c.run_id = t.run_id GROUP BY c.project_id
"""
