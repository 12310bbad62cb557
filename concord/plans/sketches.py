"""Cheap approximate profiles of the item tables and of the results history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.operators import sketches as S
from concord.sources.tables import read_table


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct orders and order lines of the ERP (source) and warehouse (target) items."""
    src = S.approx_distinct_keys(read_table(spark, folder, "erp_items")).withColumn("side", F.lit("source"))
    tgt = S.approx_distinct_keys(read_table(spark, folder, "wh_items")).withColumn("side", F.lit("target"))
    return src.unionByName(tgt).select("side", "distinct_orders", "distinct_lines")


def diff_pct_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th-percentile divergence per environment and metric."""
    return S.approx_quantiles(read_table(spark, folder, "check_results"), "diff_pct",
                              ["environment", "metric"])
