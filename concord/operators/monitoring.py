"""Timeliness of warehouse loads and of triage verdicts.

Both reports reduce rows to small per-group distributions before any
window runs: load delays are whole days, so a month's delay distribution has
at most a few dozen rows, and exact nearest-rank percentiles come from a
cumulative sum over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from concord.operators.triage import run_facts


def load_latency(items: DataFrame, headers: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Per order month: lines loaded, lines loaded late, and load delay percentiles in days.

    A line's delay is the days from its order's date (the earliest date among
    the order's warehouse headers) to the date it was loaded; lines of orders
    without a warehouse header are left out. Lines are first counted per
    (order, load day), so the join to the headers moves one row per order and
    day, and percentiles are exact (nearest rank) over the per-month delay
    distribution.
    """
    per_day = items.groupBy("order_id", F.to_date("loaded_at").alias("load_day")).agg(
        F.count(F.lit(1)).alias("lines"))
    dates = headers.groupBy("order_id").agg(F.min("order_date").alias("order_date"))
    dated = per_day.join(dates, "order_id", "inner").select(
        F.trunc("order_date", "month").alias("order_month"),
        F.datediff("load_day", "order_date").alias("delay_days"), "lines")
    dist = dated.groupBy("order_month", "delay_days").agg(F.sum("lines").alias("lines"))
    # Cumulative lines by delay within each month: the month's distribution
    # has one row per distinct delay, so these windows stay small.
    upto = Window.partitionBy("order_month").orderBy("delay_days").rowsBetween(Window.unboundedPreceding, 0)
    month = Window.partitionBy("order_month")
    ranked = (dist.withColumn("cum", F.sum("lines").over(upto))
              .withColumn("total", F.sum("lines").over(month)))

    def nearest_rank(q: float):
        return F.min(F.when(F.col("cum") >= F.ceil(F.col("total") * F.lit(q)), F.col("delay_days")))

    out = ranked.groupBy("order_month").agg(
        F.max("total").cast("long").alias("rows"),
        F.sum(F.when(F.col("delay_days") > late_after_days, F.col("lines")).otherwise(0)).cast("long")
        .alias("late_rows"),
        nearest_rank(0.5).cast("int").alias("p50_delay_days"),
        nearest_rank(0.95).cast("int").alias("p95_delay_days"),
        F.max("delay_days").cast("int").alias("max_delay_days"))
    return out.select("order_month", "rows", "late_rows",
                      (F.col("late_rows") / F.col("rows") * F.lit(100.0)).alias("late_pct"),
                      "p50_delay_days", "p95_delay_days", "max_delay_days")


def verdict_latency(results: DataFrame, payloads: DataFrame) -> DataFrame:
    """Per environment: flagged code-change runs, how many got a verdict, and how fast.

    Runs are those with a code-change row and an exceeded check; a run's
    environment and timestamp are its values (its most frequent combination
    of run fields). A run's verdict time is its earliest received payload
    (copies share the run id); latency is in hours from the run's timestamp.
    Runs that already carry a stored final class count as decided even
    without a payload.
    """
    runs = run_facts(results).where(F.col("has_code_change") & F.col("exceeded"))
    first = payloads.groupBy("run_id").agg(F.min("received_at").alias("received_at"))
    j = runs.join(first, "run_id", "left")
    # Zone-free difference of two local timestamps.
    hours = F.expr("timestampdiff(MICROSECOND, run_timestamp, received_at)") / F.lit(3_600_000_000.0)
    return j.groupBy("environment").agg(
        F.count(F.lit(1)).alias("flagged_runs"),
        F.count("received_at").alias("runs_with_payload"),
        F.count_if(F.col("received_at").isNull() & F.col("stored_classification").isNull()).alias("runs_waiting"),
        F.avg(hours).alias("avg_hours"),
        F.min(hours).alias("min_hours"),
        F.max(hours).alias("max_hours"))
