"""Divergence arithmetic and null-safe comparisons as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct_diff(source: Column, target: Column) -> Column:
    """Percent divergence of ``target`` from ``source``, as a double.

    ``abs(t - s) / abs(s) * 100`` evaluated in that order (divide, then
    multiply), without rounding. A zero source gives 0 when the target is
    also zero, else 100. The result may exceed 100.
    """
    s = source.cast("double")
    t = target.cast("double")
    return (
        F.when(s == 0, F.when(t == 0, F.lit(0.0)).otherwise(F.lit(100.0)))
        .otherwise(F.abs(t - s) / F.abs(s) * F.lit(100.0))
    )


def threshold_status(diff: Column, threshold: Column) -> Column:
    """'flag' when the divergence exceeds the threshold; equality passes.

    Spark orders NaN above every number, so a NaN divergence flags.
    """
    return F.when(diff > threshold, F.lit("flag")).otherwise(F.lit("pass"))
