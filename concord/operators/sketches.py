"""Approximate distinct counts and quantiles from mergeable sketches.

Both run as ordinary aggregations: every task builds a small sketch of its
rows (HyperLogLog++ registers, a quantile summary) and only the sketches are
shuffled and merged, so the cost is one scan whatever the key skew.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch; 1.5% keeps the
# estimate well inside a 5% error bound.
DISTINCT_RSD = 0.015
# Accuracy of the quantile summary: the rank error is at most rows / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_keys(df: DataFrame, order: str = "order_id",
                         line: Sequence[str] = ("order_id", "item_id")) -> DataFrame:
    """Estimated distinct orders and distinct order lines (no NULL part) of ``df``."""
    complete = F.lit(True)
    for c in line:
        complete = complete & F.col(c).isNotNull()
    line_key = F.when(complete, F.struct(*[F.col(c) for c in line]))
    return df.agg(
        F.approx_count_distinct(order, DISTINCT_RSD).alias("distinct_orders"),
        F.approx_count_distinct(line_key, DISTINCT_RSD).alias("distinct_lines"))


def approx_quantiles(df: DataFrame, value: str, by: Sequence[str],
                     quantiles: Sequence[float] = (0.5, 0.95),
                     names: Sequence[str] = ("p50", "p95")) -> DataFrame:
    """Exact row counts and approximate quantiles of ``value`` per group.

    Each returned quantile is a value of the group whose rank is within
    ``rows / QUANTILE_ACCURACY`` of the exact one.
    """
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(value, list(quantiles), QUANTILE_ACCURACY).alias("__q"))
    return agg.select(*by, "rows", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])
