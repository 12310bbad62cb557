"""Reports over the results history: run lists, summaries, rates and trends.

A run is all history rows sharing ``run_id``; repeated rows count each time.
Run fields repeat on every row of a run, so summaries group by ``run_id``
alone and read the fields with an aggregate, never with an arbitrary first
row. Orderings always carry a tie-breaker so results are reproducible.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from concord import schemas

SUMMARY_COLUMNS = ["run_id", "environment", "trigger_type", "run_timestamp", "total_checks",
                   "flagged_checks", "overall_status", "final_classification", "confidence",
                   "pr_claims_no_impact", "downgraded"]

CLASSIFICATION_HISTORY_COLUMNS = ["run_id", "environment", "run_timestamp", "final_classification",
                                  "confidence", "pr_claims_no_impact", "downgraded",
                                  "total_checks", "flagged_checks"]


def _since_filter(df: DataFrame, since: dt.datetime | str | None) -> DataFrame:
    if since is None:
        return df
    text = since.isoformat(sep=" ") if isinstance(since, dt.datetime) else str(since)
    # Through text, so the cutoff never passes a session time zone.
    cutoff = F.lit(text).cast("timestamp_ntz")
    out = df.where(F.col("run_timestamp") >= cutoff)
    if "run_month" in df.columns:
        # Stored history is partitioned by run month: prune whole folders too.
        out = out.where(F.col("run_month") >= F.trunc(F.to_date(cutoff), "month"))
    return out


def _env_filter(df: DataFrame, environment: str | None) -> DataFrame:
    return df if environment is None else df.where(F.col("environment") == F.lit(environment))


def all_results(results: DataFrame, environment: str | None = None,
                since: dt.datetime | str | None = None) -> DataFrame:
    """History rows newest first, optionally one environment and from ``since`` on."""
    rows = _since_filter(_env_filter(results, environment), since)
    return rows.select(*schemas.RESULT_COLUMNS).orderBy(F.col("run_timestamp").desc())


def flagged_results(results: DataFrame, environment: str | None = None,
                    since: dt.datetime | str | None = None) -> DataFrame:
    """``all_results`` restricted to flagged rows."""
    return all_results(results.where(F.col("status") == "flag"), environment, since)


def recent_runs(results: DataFrame, environment: str | None = None, limit: int = 10) -> DataFrame:
    """The newest ``limit`` distinct runs with run and verdict fields."""
    cols = schemas.RUN_FIELDS + schemas.VERDICT_FIELDS
    return (_env_filter(results, environment).select(*cols).distinct()
            .orderBy(F.col("run_timestamp").desc(), F.col("run_id").asc()).limit(limit))


def run_by_id(results: DataFrame, run_id: str | None = None) -> DataFrame:
    """One run's rows in check order; with no ``run_id``, the smallest stored one."""
    if run_id is not None:
        rows = results.where(F.col("run_id") == F.lit(run_id))
    else:
        first = results.agg(F.min("run_id").alias("__first"))
        rows = results.join(first, F.col("run_id") == F.col("__first"), "left_semi")
    return rows.select(*schemas.RESULT_COLUMNS).orderBy("check_type", "table", "metric")


# Run and verdict fields in the order that breaks ties between disagreeing
# rows of one run: the later timestamp first, then the larger values.
RUN_VALUE_ORDER = ["run_timestamp", "environment", "trigger_type", "final_classification", "confidence",
                   "pr_claims_no_impact", "downgraded"]


def run_value_combos(results: DataFrame, **extra) -> DataFrame:
    """Rows per (run_id, run and verdict fields) with ``__n`` rows and ``extra`` aggregates.

    The first step of every per-run summary; it aggregates map-side, so a run
    id holding a large share of the rows still ships one row per combination
    from each task.
    """
    return results.groupBy("run_id", *RUN_VALUE_ORDER).agg(
        F.count(F.lit(1)).alias("__n"), *[c.alias(name) for name, c in extra.items()])


def run_value_pick() -> Column:
    """The run's values: the combination held by the most rows, ties broken by ``RUN_VALUE_ORDER``."""
    return F.max(F.struct(F.col("__n"), *[F.col(c) for c in RUN_VALUE_ORDER]))


def run_summaries(results: DataFrame) -> DataFrame:
    """One row per run: check counts, overall status, run and verdict fields.

    A run is every row sharing its ``run_id``; counts cover all of them. When
    rows of one run disagree on run or verdict fields, the run's values are
    those of its most frequent combination (ties: later timestamp, then larger
    values), so each run yields exactly one row.
    """
    combos = run_value_combos(results, __f=F.count_if(F.col("status") == "flag"))
    runs = combos.groupBy("run_id").agg(
        F.sum("__n").cast("long").alias("total_checks"),
        F.sum("__f").cast("long").alias("flagged_checks"),
        run_value_pick().alias("__v"))
    return runs.select(
        "run_id", *[F.col(f"__v.{c}").alias(c) for c in ("environment", "trigger_type", "run_timestamp")],
        "total_checks", "flagged_checks",
        F.when(F.col("flagged_checks") > 0, "flag").otherwise("pass").alias("overall_status"),
        *[F.col(f"__v.{c}").alias(c) for c in schemas.VERDICT_FIELDS])


def newest_per_trigger(summaries: DataFrame, k: int) -> DataFrame:
    """The ``k`` newest runs of each trigger type, with ``rank`` and ``is_latest``.

    Ties on the timestamp go to the smaller ``run_id``. Spark plans the rank
    filter as a per-task group limit before the shuffle, so no more than
    ``k`` rows per trigger type leave each task.
    """
    w = Window.partitionBy("trigger_type").orderBy(F.col("run_timestamp").desc(), F.col("run_id").asc())
    ranked = summaries.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.withColumn("is_latest", F.col("rank") == 1)


def latest_per_trigger(summaries: DataFrame) -> DataFrame:
    """The newest run summary of each trigger type."""
    return newest_per_trigger(summaries, 1).select(*SUMMARY_COLUMNS)


def run_drilldown(results: DataFrame, shown: DataFrame) -> DataFrame:
    """Every history row of the ``shown`` runs, with the run's check counts."""
    counts = shown.select("run_id", "total_checks", "flagged_checks")
    return results.select(*schemas.RESULT_COLUMNS).join(counts, "run_id", "inner").select(
        *schemas.RESULT_COLUMNS, "total_checks", "flagged_checks")


def status_by_environment(results: DataFrame, environments: DataFrame) -> DataFrame:
    """Pass and flag counts and shares per environment, zero-filled.

    Every environment of ``environments`` appears, plus any other found in
    the history.
    """
    counts = results.groupBy("environment").agg(
        F.count_if(F.col("status") == "pass").alias("pass_count"),
        F.count_if(F.col("status") == "flag").alias("flag_count"))
    envs = environments.select("environment").distinct()
    j = envs.join(counts, "environment", "full")
    pass_count = F.coalesce(F.col("pass_count"), F.lit(0)).cast("long")
    flag_count = F.coalesce(F.col("flag_count"), F.lit(0)).cast("long")
    total = pass_count + flag_count
    share = lambda c: F.when(total == 0, F.lit(None).cast("double")).otherwise(c / total * F.lit(100.0))
    return j.select("environment", pass_count.alias("pass_count"), flag_count.alias("flag_count"),
                    total.alias("total"), share(pass_count).alias("pass_pct"),
                    share(flag_count).alias("flag_pct"))


def classification_history(results: DataFrame) -> DataFrame:
    """One row per code-change run with verdict fields and check counts."""
    code = results.where(F.col("trigger_type") == "code_change")
    return run_summaries(code).select(*CLASSIFICATION_HISTORY_COLUMNS)


def flag_rate(results: DataFrame, by: Sequence[str] = ("environment", "metric")) -> DataFrame:
    """Flagged rows over all rows, as a fraction, per slice."""
    return results.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("status") == "flag").alias("flagged_rows"),
    ).withColumn("flag_rate", F.try_divide(F.col("flagged_rows").cast("double"), F.col("rows")))


def runs_by_environment(results: DataFrame, by: Sequence[str] = ("environment", "trigger_type")) -> DataFrame:
    """Distinct runs per slice."""
    return results.groupBy(*by).agg(F.count_distinct("run_id").alias("runs"))


def classification_counts(history: DataFrame, by: Sequence[str] = ("environment",)) -> DataFrame:
    """Runs in each final class per slice; counts are 0, never NULL."""
    c = F.col("final_classification")
    return history.groupBy(*by).agg(
        F.count_if(c == "expected").alias("expected_count"),
        F.count_if(c == "needs_review").alias("needs_review_count"),
        F.count_if(c == "anomaly").alias("anomaly_count"))


def average_confidence(history: DataFrame, by: Sequence[str] = ("environment",)) -> DataFrame:
    """Mean verdict confidence per slice, once per run; NULL when no run has one."""
    return history.groupBy(*by).agg(
        F.count("confidence").alias("classified_runs"),
        F.avg("confidence").alias("average_confidence"))


def override_fire_count(history: DataFrame, by: Sequence[str] = ("environment",)) -> DataFrame:
    """Runs where a no-impact claim coincided with a downgrade, per slice.

    History does not record which rule fired, so confidence downgrades that
    carried a claim count too.
    """
    fired = F.coalesce(F.col("pr_claims_no_impact") & F.col("downgraded"), F.lit(False))
    return history.groupBy(*by).agg(F.count_if(fired).alias("override_runs"))


def flag_trend(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Daily runs and flagged runs per environment with a trailing flag rate.

    ``rate_7d`` is flagged runs over runs across the environment's days from
    ``day - (days - 1)`` to ``day``; days without runs contribute nothing. The
    window runs over per-day rows, which are bounded by the calendar.
    """
    daily = (summaries.withColumn("day", F.to_date("run_timestamp"))
             .groupBy("environment", "day")
             .agg(F.count(F.lit(1)).alias("runs"),
                  F.count_if(F.col("overall_status") == "flag").alias("flagged_runs")))
    w = (Window.partitionBy("environment").orderBy(F.unix_date("day"))
         .rangeBetween(-(days - 1), 0))
    return daily.withColumn(
        "rate_7d", F.sum("flagged_runs").over(w).cast("double") / F.sum("runs").over(w))


def reconciliation_matrix(results: DataFrame) -> DataFrame:
    """Per environment and pair label: runs, runs whose checks of that pair all passed, and the share.

    Rows are first reduced to one per (run, pair) with partial aggregation,
    then counted per environment and pair; repeated rows never add runs.
    """
    per_run = results.groupBy("environment", "table", "run_id").agg(
        F.bool_and(F.col("status") == "pass").alias("__passed"))
    return per_run.groupBy("environment", "table").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("__passed")).alias("passed_runs"),
    ).withColumn("pass_share", F.col("passed_runs") / F.col("runs"))


def report_measures(results: DataFrame) -> DataFrame:
    """All report measures by environment and month, with subtotals (NULL) and the grand total.

    Result rows are reduced to one per run first. Runs with their verdicts
    follow as rows of their own, so that one cube yields every measure.
    """
    month = F.trunc("run_timestamp", "month").alias("month")
    per_run = results.groupBy("environment", month, "run_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("status") == "flag").alias("flagged"))
    verdicts = classification_history(results).select(
        "environment", month, "final_classification", "confidence",
        F.coalesce(F.col("pr_claims_no_impact") & F.col("downgraded"), F.lit(False)).alias("overridden"))
    c = F.col("final_classification")
    return per_run.unionByName(verdicts, allowMissingColumns=True).cube("environment", "month").agg(
        F.sum("rows").alias("rows"),
        (F.sum("flagged") / F.sum("rows")).alias("flag_rate"),
        F.count_distinct("run_id").alias("runs"),
        F.count_if(c == "expected").alias("expected_count"),
        F.count_if(c == "needs_review").alias("needs_review_count"),
        F.count_if(c == "anomaly").alias("anomaly_count"),
        F.avg("confidence").alias("average_confidence"),
        F.count_if("overridden").alias("override_runs"))


def policy_backtest(results: DataFrame, policy: DataFrame) -> DataFrame:
    """Runs that would fail or pass under each environment's tolerances, against how they were stored.

    A run fails a tolerance if its largest divergence of that metric does, so
    the history is reduced to one row per run before any policy is applied. The
    policy table has one row per environment and is read as constants.
    """
    tolerances = {"row_count": "row_count_diff_pct", "sum_net_value": "sum_diff_pct",
                  "sample_mismatch_pct": "sample_mismatch_pct"}
    metric, diff = F.col("metric"), F.col("diff_pct")
    runs = results.groupBy("environment", "run_id").agg(
        F.bool_or(F.col("status") == "flag").alias("flagged"),
        F.bool_or(~metric.isin(list(tolerances)) & (diff > F.col("threshold"))).alias("other"),
        *[F.max(F.when(metric == name, diff)).alias(f"most_{name}") for name in tolerances])
    policies = F.array(*[
        F.struct(F.lit(row["environment"]).alias("policy_environment"),
                 *[F.lit(row[column]).cast("double").alias(name) for name, column in tolerances.items()])
        for row in policy.select("environment", *tolerances.values()).collect()])
    failed = F.coalesce("other", F.lit(False))
    for name in tolerances:
        failed = failed | F.coalesce(F.col(f"most_{name}") > F.col(f"policy.{name}"), F.lit(False))
    judged = runs.withColumn("policy", F.explode(policies)).select(
        "environment", "policy.policy_environment", failed.alias("failed"), "flagged")
    return judged.groupBy("environment", "policy_environment").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if("failed").alias("failed_runs"),
        F.count_if(F.col("failed") & ~F.col("flagged")).alias("newly_failed_runs"),
        F.count_if(~F.col("failed") & F.col("flagged")).alias("newly_passed_runs"))
