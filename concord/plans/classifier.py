"""Predict the triage class of flagged code-change runs still awaiting a verdict."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.operators import classifier as M
from concord.session import run_folder
from concord.sources.tables import read_table

SPLIT = dt.datetime(2026, 10, 15)


def verdict_classifier(spark: SparkSession, folder: str, split: dt.datetime = SPLIT, output: str | None = None) -> DataFrame:
    """Learn from runs triaged before ``split``; predict for later ones and for runs without a verdict.

    Runs that were triaged since ``split`` are held out: their own verdicts don't count
    and show how good the model is. ``output``, a new folder, holds the predictions and,
    under ``accuracy``, the share that is right beside the share of the most frequent class.
    """
    output = output or run_folder(spark, "classifier")
    M.run_traits(*(read_table(spark, folder, name) for name in ("check_results", "change_requests", "impact_statements"))) \
        .write.parquet(f"{output}/runs")
    runs = spark.read.parquet(f"{output}/runs")
    later = F.col("run_timestamp") >= F.lit(split.isoformat(sep=" ")).cast("timestamp_ntz")
    triaged = F.col("final_classification").isNotNull()
    M.trait_table(runs.where(triaged & ~later)).write.parquet(f"{output}/model")
    M.predicted(runs.where(~triaged | later), spark.read.parquet(f"{output}/model")).write.parquet(f"{output}/predictions")
    predictions = spark.read.parquet(f"{output}/predictions")
    M.accuracy(predictions).write.parquet(f"{output}/accuracy")
    return predictions.select("run_id", triaged.alias("held_out"), "predicted_classification", "probability")
