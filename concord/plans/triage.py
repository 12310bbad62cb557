"""Triage jobs: validate raw verdicts, decide, route and gate code-change runs.

Inputs are the results history (``check_results``), one change row per
code-change run (``change_requests``), raw classifier output
(``verdict_payloads``) and the environment policy (``env_policy``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.operators import monitoring, store
from concord.plans.history import RUN_PICK_SQL
from concord.operators import triage as T
from concord.session import run_folder
from concord.sources.tables import read_table

DECISION_COLUMNS = ["run_id", "raw_classification", "confidence", "confidence_threshold",
                    "pr_claims_no_impact", "touched", "exceeded", "final_classification",
                    "downgraded", "rule_fired"]


def _inputs(spark: SparkSession, folder: str):
    return (read_table(spark, folder, "check_results"), read_table(spark, folder, "change_requests"),
            read_table(spark, folder, "verdict_payloads"), read_table(spark, folder, "env_policy"))


def runs_nested(spark: SparkSession, folder: str) -> DataFrame:
    """Flat history rows regrouped into one row per run with its sorted result list."""
    return T.runs_nested(read_table(spark, folder, "check_results"))


def flagged_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Tables on either side of every check that exceeded its threshold, per run."""
    return T.flagged_tables(read_table(spark, folder, "check_results"))


def diff_touched_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Per code change, the run's flagged tables its diff text mentions."""
    results, changes, _, _ = _inputs(spark, folder)
    return T.touched_tables(changes, T.run_facts(results))


def _stored_facts(results: DataFrame) -> DataFrame:
    """The facts of all runs, aggregated once and stored for every later step."""
    path = run_folder(results.sparkSession, "run-facts")
    T.run_facts(results).write.parquet(path)
    return results.sparkSession.read.parquet(path)


def verdict_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw verdict, valid with its four values or rejected with a reason."""
    return T.validate_verdicts(read_table(spark, folder, "verdict_payloads"))


def sanitize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Classifier reasoning with tag-like tokens and excess blank lines removed."""
    return T.sanitized_reasoning(read_table(spark, folder, "verdict_payloads"))


def _decisions(facts: DataFrame, changes: DataFrame, payloads: DataFrame, policy: DataFrame) -> DataFrame:
    return T.decide(T.validate_verdicts(payloads), facts, policy, T.touched_tables(changes, facts))


def triage_decision(spark: SparkSession, folder: str) -> DataFrame:
    """Final class of every valid raw verdict after the gate and the override."""
    results, *others = _inputs(spark, folder)
    return _decisions(_stored_facts(results), *others).select(*DECISION_COLUMNS)


def action_outbox(spark: SparkSession, folder: str) -> DataFrame:
    """Documentation update, notification or ticket for every decided run."""
    results, changes, payloads, policy = _inputs(spark, folder)
    return T.action_outbox(_decisions(_stored_facts(results), changes, payloads, policy), policy)


def release_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each code-change run's release is blocked, and whether any check flagged."""
    results, changes, payloads, policy = _inputs(spark, folder)
    facts = _stored_facts(results)
    return T.release_gate(facts, _decisions(facts, changes, payloads, policy))


def _awaiting(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("has_code_change") & F.col("exceeded") & F.col("stored_classification").isNull())


def evidence_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """One evidence text per flagged code-change run still awaiting a verdict."""
    results, changes, _, _ = _inputs(spark, folder)
    facts = _stored_facts(results)
    waiting_ids = facts.where((F.col("trigger_type") == "code_change") & F.col("any_flag")
                              & F.col("stored_classification").isNull()).select("run_id")
    waiting = T.runs_nested(results.join(waiting_ids, "run_id", "left_semi"))
    return T.evidence_bundle(waiting.where(F.col("needs_triage")), T.touched_tables(changes, facts), changes)


def code_change_triage(spark: SparkSession, folder: str, output: str | None = None,
                       history: str | None = None) -> DataFrame:
    """Triage every flagged code-change run that still lacks a verdict.

    Steps, each written under ``output``: the evidence text per triaged run,
    rejected verdicts with their reasons, the decisions, the action outbox
    and the release gate; then the verdict fields are merged into the run's
    history rows at ``history``. When ``history`` holds nothing yet it is
    first filled from the folder's ``check_results``. Runs that already carry
    a verdict are never triaged again, so a rerun changes nothing merged.
    Returns one row per triaged run with its decision and blocking flag.
    """
    base = output or run_folder(spark, "triage")
    history = history or f"{base}/results_history"
    _, changes, payloads, policy = _inputs(spark, folder)
    if store.read_history(spark, history) is None:
        store.write_history(read_table(spark, folder, "check_results"), history)
    live = store.read_history(spark, history)

    facts = _stored_facts(live)
    awaiting = _awaiting(facts)
    # Only the rows of runs awaiting triage feed the per-run steps below.
    pending = live.join(awaiting.select("run_id"), "run_id", "left_semi")
    validated = T.validate_verdicts(payloads)
    validated.where(~F.col("valid")).write.mode("overwrite").parquet(f"{base}/rejected_verdicts")

    touched = T.touched_tables(changes.join(awaiting.select("run_id"), "run_id", "left_semi"), facts)
    T.evidence_bundle(T.runs_nested(pending), touched, changes).write.mode("overwrite").parquet(f"{base}/evidence")

    decided = (T.decide(validated, facts, policy, touched)
               .join(awaiting.select("run_id"), "run_id", "left_semi"))
    decided.write.mode("overwrite").parquet(f"{base}/decisions")
    decisions = spark.read.parquet(f"{base}/decisions")
    T.action_outbox(decisions, policy).write.mode("overwrite").parquet(f"{base}/outbox")

    triaged = (awaiting.select("run_id", "environment")
               .join(decisions.select("run_id", "raw_classification", "final_classification", "confidence",
                                      "pr_claims_no_impact", "downgraded"), "run_id", "left"))
    blocking = F.coalesce(F.col("final_classification").isin("needs_review", "anomaly"), F.lit(True))
    triaged.withColumn("blocking", blocking).write.mode("overwrite").parquet(f"{base}/release_gate")

    _merge_into_history(spark, history, decisions, f"{base}/merge_staging")
    return spark.read.parquet(f"{base}/release_gate").select(
        "run_id", "environment", "raw_classification", "final_classification", "confidence",
        "pr_claims_no_impact", "downgraded", "blocking")


def _merge_into_history(spark: SparkSession, history: str, decisions: DataFrame, staging: str) -> None:
    """Rewrite only the history partitions that hold decided runs.

    The merged rows of those partitions are staged first (the history cannot
    be read and overwritten by one job), then swapped in with dynamic
    partition overwrite, which leaves every other partition untouched.
    """
    stored = store.read_stored(spark, history)
    touched_parts = (stored.join(decisions.select("run_id"), "run_id", "left_semi")
                     .select(*store.PARTITION_COLUMNS).distinct())
    rows = stored.join(touched_parts, store.PARTITION_COLUMNS, "left_semi")
    merged = T.merge_verdicts(rows, decisions).withColumn("run_month", store.run_month())
    merged.write.mode("overwrite").partitionBy(*store.PARTITION_COLUMNS).parquet(staging)
    (store.read_stored(spark, staging).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*store.PARTITION_COLUMNS).parquet(history))


# Reference SQL (DuckDB) for the table-side triage steps, over the tables
# registered as views under their names.

FLAGGED_TABLES_SQL = """
SELECT DISTINCT run_id, name AS table_name FROM (
  SELECT run_id, regexp_extract(part, '^\\s*([A-Za-z0-9_]+)', 1) AS name
  FROM (SELECT run_id, unnest(string_split("table", ' -> ')) AS part FROM check_results
        WHERE diff_pct > threshold) p) n
WHERE name <> ''
"""

DIFF_TOUCHED_TABLES_SQL = f"""
WITH c AS (SELECT run_id, any_value(sql_diff) AS sql_diff FROM change_requests GROUP BY run_id),
f AS ({FLAGGED_TABLES_SQL})
SELECT c.run_id,
       coalesce(list_sort(list(DISTINCT f.table_name) FILTER (WHERE f.table_name IS NOT NULL)), []) AS touched
FROM c LEFT JOIN f ON c.run_id = f.run_id AND contains(c.sql_diff, f.table_name)
GROUP BY c.run_id
"""


def verdict_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per environment, how many flagged code-change runs got a verdict and how fast."""
    return monitoring.verdict_latency(read_table(spark, folder, "check_results"), read_table(spark, folder, "verdict_payloads"))


VERDICT_LATENCY_SQL = RUN_PICK_SQL.format(source="check_results") + """,
agg AS (SELECT run_id, bool_or(trigger_type = 'code_change') AS cc, bool_or(diff_pct > threshold) AS x,
               count(final_classification) AS stored
        FROM check_results GROUP BY run_id),
runs AS (SELECT r.run_id, r.environment, r.run_timestamp, a.stored
         FROM r JOIN agg a USING (run_id) WHERE r.rn = 1 AND a.cc AND a.x),
first AS (SELECT run_id, min(received_at) AS received_at FROM verdict_payloads GROUP BY run_id),
j AS (SELECT runs.*, f.received_at,
             (epoch_us(f.received_at) - epoch_us(runs.run_timestamp)) / 3600000000.0 AS hours
      FROM runs LEFT JOIN first f USING (run_id))
SELECT environment, count(*) AS flagged_runs, count(received_at) AS runs_with_payload,
       count(*) FILTER (WHERE received_at IS NULL AND stored = 0) AS runs_waiting,
       avg(hours) AS avg_hours, min(hours) AS min_hours, max(hours) AS max_hours
FROM j GROUP BY environment
"""
