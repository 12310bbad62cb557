"""Learn the final class of flagged code changes from triaged ones, and predict it for others.

A run is described by a few traits: how its largest divergence compares with what
the change's author foresaw, whether the author stated that there is no impact, which
check diverged most, the environment, and the model layers that the change touches.
Checks and environments are taken from the history as they are.

The model counts how often each trait occurs with each class (naive Bayes). Its table
has a row for each trait and class, however long the history is. The chance of a class
is its share of the runs times that of each trait among its runs; unseen traits say
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.operators.history import run_summaries

LAYERS = ("landing", "prep", "serve")
BANDS = 8  # widest distance, in quarters of a power of e, that is told apart
SMOOTHING = 1.0  # runs that each trait is assumed to have been seen in besides, for each class


def run_traits(results: DataFrame, changes: DataFrame, statements: DataFrame) -> DataFrame:
    """Flagged code-change runs with their traits, time and stored final class.

    ``changes`` and ``statements`` may lack a run; that is a trait as well.
    """
    runs = run_summaries(results).where((F.col("trigger_type") == "code_change") & (F.col("flagged_checks") > 0)) \
        .select("run_id", "environment", "run_timestamp", "final_classification")
    worst = results.groupBy("run_id").agg(F.max(F.struct("diff_pct", "table", "metric")).alias("worst"))
    touched = changes.groupBy("run_id").agg(F.max("sql_diff").alias("sql_diff"))
    stated = statements.groupBy("run_id").agg(
        F.max(F.struct("expected_diff_pct", "states_no_impact")).alias("stated"))
    ratio = 4 * F.ln((F.col("stated.expected_diff_pct") + 0.01) / (F.col("worst.diff_pct") + 0.01))
    band = F.floor(F.greatest(F.least(ratio, F.lit(float(BANDS))), F.lit(float(-BANDS))))
    layers = F.concat_ws(",", *[F.when(F.contains("sql_diff", F.lit(f"/{layer}/")), layer) for layer in LAYERS])
    traits = {"foreseen": F.when(ratio.isNotNull(), band), "no impact": F.col("stated.states_no_impact"),
              "check": F.concat_ws("|", "worst.table", "worst.metric"), "environment": F.col("environment"),
              "layers": F.when(F.col("sql_diff").isNotNull(), layers)}
    texts = [F.concat(F.lit(f"{name}: "), F.coalesce(value.cast("string"), F.lit("unknown"))) for name, value in traits.items()]
    return runs.join(worst, "run_id").join(touched, "run_id", "left").join(stated, "run_id", "left") \
        .select("run_id", "run_timestamp", "final_classification", F.array(*texts).alias("traits"))


def trait_table(triaged: DataFrame) -> DataFrame:
    """The model: one row for each trait, with every class's log chance of it in a map.

    An extra row without a trait has the logarithm of each class's number of runs.
    """
    runs = triaged.groupBy("final_classification").count().collect()  # a row for each class
    classes = F.create_map(*[F.lit(x) for r in runs for x in (r["final_classification"], float(r["count"]))]) \
        if runs else F.create_map().cast("map<string,double>")
    seen = triaged.select("final_classification", F.explode("traits").alias("trait")) \
        .groupBy("trait", "final_classification").count() \
        .groupBy("trait").agg(F.map_from_entries(F.collect_list(F.struct("final_classification", "count"))).alias("seen"))
    weights = F.transform_values(classes, lambda name, n: F.ln(
        (F.coalesce(F.try_element_at("seen", name), F.lit(0)) + SMOOTHING) / (n + 2 * SMOOTHING)))
    shares = triaged.sparkSession.range(min(len(runs), 1)).select(
        F.lit("").alias("trait"), F.transform_values(classes, lambda name, n: F.ln(n)).alias("weights"))
    return seen.select("trait", weights.alias("weights")).unionAll(shares)


def predicted(runs: DataFrame, table: DataFrame) -> DataFrame:
    """The likeliest class of each run and its chance; ties go to the class that comes first.

    Both are NULL if the model has seen no run.
    """
    traits = runs.select("run_id", F.explode(F.concat("traits", F.array(F.lit("")))).alias("trait"))
    costs = traits.join(table, "trait").select("run_id", F.explode("weights").alias("class", "weight")) \
        .groupBy("run_id", "class").agg((-F.sum("weight")).alias("cost"))
    ranked = costs.groupBy("run_id").agg(F.array_sort(F.collect_list(F.struct("cost", "class"))).alias("ranked"))
    best = F.col("ranked")[0]
    total = F.aggregate("ranked", F.lit(0.0), lambda total, other: total + F.exp(best["cost"] - other["cost"]))
    return runs.join(ranked, "run_id", "left").select(
        *runs.columns, best["class"].alias("predicted_classification"), (1 / total).alias("probability"))


def accuracy(predictions: DataFrame) -> DataFrame:
    """Runs whose class is known, the share predicted correctly, and the share of their most frequent class."""
    known = predictions.where(F.col("final_classification").isNotNull())
    right = F.count_if(F.col("final_classification") == F.col("predicted_classification"))
    return known.groupBy("final_classification").agg(F.count("*").alias("n"), right.alias("right")).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("runs"), F.try_divide(F.sum("right"), F.sum("n")).alias("accuracy"),
        F.try_divide(F.max("n"), F.sum("n")).alias("most_frequent_share"))
