"""Streaming jobs run to completion over the files present in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from concord.session import run_folder
from concord.streaming import ingest, load_monitor


def results_stream_ingest(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Ingest the check-result files of ``folder`` into a history, exactly once.

    Runs the stream until every present file is processed and returns the
    ingested history. Starting again with the same ``output`` resumes from
    the checkpoint and adds nothing already ingested.
    """
    base = output or run_folder(spark, "ingest")
    query = ingest.start_ingest(spark, f"{folder}/check_results*.parquet", f"{base}/history", f"{base}/checkpoint")
    query.awaitTermination()
    return ingest.read_ingested(spark, f"{base}/history")


def load_monitor_stream(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Per load day lines, orders and net value of the warehouse item files in ``folder``."""
    base = output or run_folder(spark, "load_monitor")
    query = load_monitor.start_monitor(spark, f"{folder}/wh_items*.parquet", f"{base}/out", f"{base}/checkpoint")
    query.awaitTermination()
    return load_monitor.daily_totals(spark, f"{base}/out")
