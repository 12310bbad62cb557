"""Runs of successive events over time: failing checks, waits for a first check, and periods of steady divergence.

A series can hold a large share of the history, so none is ordered in one piece. Rows
are ordered within a month or day; what came before or comes after is worked out over
one row for each of these.
"""

from __future__ import annotations

from typing import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SERIES = ["environment", "table", "metric"]


def flag_incidents(results: DataFrame) -> DataFrame:
    """Failing checks of a series that follow one another, as one incident each.

    Rows of a series with one time are one check, which fails if any is flagged.
    Failing checks with equally many passing ones before them belong together, and
    the passing check after them resolves them.
    """
    failing = F.col("status") == "flag"
    month = F.trunc("run_timestamp", "month").alias("month")
    checks = results.groupBy(*SERIES, month, "run_timestamp").agg(
        F.bool_or(failing).alias("fails"), F.max(F.when(failing, F.col("diff_pct"))).alias("worst"))
    passes = F.sum(F.when(F.col("fails"), 0).otherwise(1))
    earlier = Window.partitionBy(*SERIES).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = checks.groupBy(*SERIES, "month").agg(passes.alias("passes")) \
        .select(*SERIES, "month", F.coalesce(F.sum("passes").over(earlier), F.lit(0)).alias("earlier"))
    within = Window.partitionBy(*SERIES, "month").orderBy("run_timestamp").rowsBetween(Window.unboundedPreceding, -1)
    at, fails = F.col("run_timestamp"), F.col("fails")
    return checks.withColumn("within", F.coalesce(passes.over(within), F.lit(0))).join(months, [*SERIES, "month"]) \
        .groupBy(*SERIES, (F.col("earlier") + F.col("within")).alias("passed")).agg(
            F.min(F.when(fails, at)).alias("started_at"), F.max(F.when(fails, at)).alias("last_failed_at"),
            F.max(F.when(~fails, at)).alias("resolved_at"), F.count_if(fails).alias("failed_checks"),
            F.max("worst").alias("worst_diff_pct")).where("failed_checks > 0").drop("passed")


def first_checks(loads: DataFrame, results: DataFrame, environments: Sequence[str]) -> DataFrame:
    """Every load with the first check at or after it in each environment.

    ``loads`` has loaded_at and any other columns; added are environment, checked_at
    (NULL if there is none yet) and flagged. Loads and checks are put in one order,
    day by day; a load without a later check on its day takes the next day's first.
    """
    check = F.struct(F.col("run_timestamp").alias("at"), F.col("flagged"))
    checks = results.groupBy("environment", "run_timestamp").agg(F.bool_or(F.col("status") == "flag").alias("flagged")) \
        .select("environment", F.col("run_timestamp").alias("at"), F.lit(None).alias("load"), check.alias("check"))
    each = F.explode(F.array(*map(F.lit, environments)).cast("array<string>")).alias("environment")
    both = loads.select(each, F.col("loaded_at").alias("at"), F.struct("*").alias("load"), F.lit(None).alias("check")) \
        .unionByName(checks).withColumn("day", F.to_date("at"))
    # Latest first: a frame that grows from its start is added to row by row, one that shrinks is worked out anew for each.
    later = Window.partitionBy("environment").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = both.groupBy("environment", "day").agg(F.min("check").alias("first")) \
        .select("environment", "day", F.min("first").over(later).alias("next"))
    # A range takes in checks at the very time of the load.
    rest = Window.partitionBy("environment", "day").orderBy(F.desc("at")) \
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("same_day", F.min("check").over(rest)).where("load IS NOT NULL").join(days, ["environment", "day"])
    found = found.withColumn("found", F.coalesce("same_day", "next"))
    return found.select("environment", "load.*", F.col("found.at").alias("checked_at"), F.col("found.flagged").alias("flagged"))


def hours_between(start: str, end: str) -> Column:
    """Hours with fractions between two times, whatever the session's time zone."""
    microseconds = F.expr(f"CAST(CAST({end} - {start} AS INTERVAL SECOND) AS DECIMAL(18, 6)) * 1000000").cast("double")
    return microseconds / 3_600_000_000


def check_coverage(loads: DataFrame, results: DataFrame, environments: Sequence[str]) -> DataFrame:
    """Per environment, table and load day: rows loaded, unchecked, failed at their first check, and the longest wait.

    ``loads`` has table_name and loaded_at.
    """
    counted = loads.groupBy("table_name", "loaded_at").agg(F.count("*").alias("rows"))
    rows = lambda condition: F.sum(F.when(condition, F.col("rows")).otherwise(0))
    return first_checks(counted, results, environments) \
        .groupBy("environment", "table_name", F.to_date("loaded_at").alias("load_day")).agg(
            F.sum("rows").alias("rows"), rows(F.col("checked_at").isNull()).alias("unchecked_rows"),
            rows(F.col("flagged")).alias("flagged_rows"),
            F.max(hours_between("loaded_at", "checked_at")).alias("longest_wait_hours"))


def steady_periods(shares: Sequence[float], penalty: float) -> list[int]:
    """Where to cut a series so that squared deviations from the periods' means plus a penalty for each cut are least.

    Returns the first place of every period. Of equally good cuts the fewest are
    taken, then the earliest. Prefix sums give any period's deviation at once.
    """
    values = np.asarray(shares, float)
    values = values - (values.mean() if len(values) else 0)
    n, sums, squares = len(values), np.r_[0, values.cumsum()], np.r_[0, (values**2).cumsum()]
    best, cuts, after = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    best[n], cuts[n] = -penalty, -1
    slack = 1e-9 * (1 + squares[-1])
    for i in range(n - 1, -1, -1):
        ends = np.arange(i + 1, n + 1)
        deviation = squares[ends] - squares[i] - (sums[ends] - sums[i])**2 / (ends - i)
        cost = np.maximum(deviation, 0) + penalty + best[ends]
        good = ends[cost <= cost.min() + slack]
        good = good[cuts[good] == cuts[good].min()]
        after[i], best[i], cuts[i] = good[0], cost[good[0] - i - 1], cuts[good[0]] + 1
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = after[at]
    return starts


def divergence_periods(lines: DataFrame, day: str = "day", differs: str = "differs") -> DataFrame:
    """Periods in which the share of differing lines is steady, from one row for each line.

    Lines are counted by day; only these counts, one row for each day of the calendar,
    are looked at as a whole.
    """
    spark = lines.sparkSession
    days = lines.groupBy(day).agg(F.count("*").alias("lines"), F.count_if(F.col(differs)).alias("differing")) \
        .orderBy(day).collect()
    shares = [100 * r["differing"] / r["lines"] for r in days]
    spread = float(np.mean(np.diff(shares)**2)) / 2 if len(days) > 1 else 0.0
    starts = steady_periods(shares, 3 * spread * np.log(max(len(days), 1)) + 0.001)
    rows = [(days[a][day], days[b - 1][day], sum(r["lines"] for r in days[a:b]), sum(r["differing"] for r in days[a:b]),
             float(np.mean(shares[a:b]))) for a, b in zip(starts, [*starts[1:], len(days)])]
    return spark.createDataFrame(
        rows, "first_day date, last_day date, lines long, differing_lines long, mean_share double")
