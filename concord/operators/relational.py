"""Counts, scalar aggregates, deterministic samples and keyed row matching."""

from __future__ import annotations

import datetime as dt
from typing import Any, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concord.functions.filters import apply_filters

# Aggregate functions a check may ask for.
AGGREGATE_FUNCTIONS = ("sum", "avg", "count", "min", "max")
# Column-profile functions: the aggregates plus a plain row count.
PROFILE_FUNCTIONS = ("row_count", "count", "sum", "avg", "min", "max")


def row_count(df: DataFrame, filters: Mapping[str, Any] | None = None) -> DataFrame:
    """One row: ``row_count`` of the filtered rows."""
    return apply_filters(df, filters).agg(F.count(F.lit(1)).alias("row_count"))


def _aggregate_expr(function: str, column: str) -> Column:
    c = F.col(column)
    if function == "row_count":
        return F.count(F.lit(1))
    if function == "count":
        return F.count(c)
    if function == "sum":
        return F.sum(c)
    if function == "avg":
        # The exact (decimal) sum, turned into a double once, divided by the
        # count; Spark's avg and decimal division both round to six places.
        return F.try_divide(F.sum(c).cast("double"), F.count(c))
    if function == "min":
        return F.min(c)
    if function == "max":
        return F.max(c)
    raise ValueError(f"unsupported aggregate {function!r}; use one of {PROFILE_FUNCTIONS}")


def as_metric(value: Column) -> Column:
    """A metric as a double, with NULL (no input) reported as 0.0."""
    return F.coalesce(value.cast("double"), F.lit(0.0))


def at_time(time: dt.datetime) -> Column:
    """A time as a literal that no session time zone changes."""
    return F.lit(time.isoformat(sep=" ", timespec="microseconds")).cast("timestamp_ntz")


def scalar_aggregate(df: DataFrame, column: str, function: str,
                     filters: Mapping[str, Any] | None = None) -> DataFrame:
    """One row ``value``: ``function`` of ``column`` over the filtered rows, as a double."""
    if function not in AGGREGATE_FUNCTIONS:
        raise ValueError(f"unsupported aggregate {function!r}; use one of {AGGREGATE_FUNCTIONS}")
    return apply_filters(df, filters).agg(as_metric(_aggregate_expr(function, column)).alias("value"))


def column_profile(df: DataFrame, column: str,
                   functions: Sequence[str] = PROFILE_FUNCTIONS) -> DataFrame:
    """Rows ``(function, value)`` for each requested function, from one scan."""
    for name in functions:
        if name not in PROFILE_FUNCTIONS:
            raise ValueError(f"unsupported aggregate {name!r}; use one of {PROFILE_FUNCTIONS}")
    wide = df.agg(*[as_metric(_aggregate_expr(f, column)).alias(f) for f in functions])
    return wide.unpivot([], list(functions), "function", "value")


def sample_order(keys: Sequence[str], seed: str, ties: Sequence[str]) -> list[Column]:
    """Sort order of a deterministic sample.

    Rows order by the lower-case hex MD5 of ``seed`` and the keys as text,
    joined by '|', then by ``ties`` ascending with NULLs first. The order does
    not depend on partitioning, and Spark and DuckDB compute the same hash.
    """
    digest = F.md5(F.concat_ws("|", F.lit(str(seed)), *[F.col(k).cast("string") for k in keys]))
    return [digest.asc()] + [F.col(c).asc_nulls_first() for c in ties]


def sample_rows(df: DataFrame, keys: Sequence[str], n: int | None, seed: str = "42",
                ties: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows of ``df`` in hashed key order (all rows if ``n`` is None).

    Spark plans this as a per-partition top-n followed by one merge, so only
    ``n`` rows per partition ever move.
    """
    ordered = df.orderBy(*sample_order(keys, seed, ties if ties is not None else df.columns))
    return ordered if n is None else ordered.limit(n)


def _target_view(target: DataFrame, columns: Sequence[str],
                 mapping: Mapping[str, str] | None, prefix: str) -> DataFrame:
    mapping = mapping or {}
    return target.select(*[F.col(mapping.get(c, c)).alias(prefix + c) for c in columns])


def _match_condition(keys: Sequence[str], compare: Sequence[str], left, prefix: str) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & (left[k] == F.col(prefix + k))
    for c in compare:
        cond = cond & left[c].eqNullSafe(F.col(prefix + c))
    return cond


def match_rows(source: DataFrame, target: DataFrame, keys: Sequence[str],
               compare: Sequence[str], mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Source rows plus ``matched``: a target row has equal keys and agrees on ``compare``.

    Keys match with ``=``, so a NULL key never matches; compared values match
    null-safely, as one struct (struct equality treats NULL fields as equal).
    Target rows are reduced to their distinct (keys, values) tuples first, so
    repeated target keys never multiply source rows. They are dealt out by the
    join's keys before that, so the target is shuffled once, and no task has to
    hold the distinct rows of a whole file split.
    """
    prefix = "__t_"
    keys_present = F.lit(True)
    for k in keys:
        keys_present = keys_present & F.col(prefix + k).isNotNull()
    tuples = (_target_view(target, list(keys) + list(compare), mapping, prefix)
              .where(keys_present)
              .select(*[F.col(prefix + k) for k in keys],
                      F.struct(*[F.col(prefix + c).alias(c) for c in compare]).alias("__t_values"))
              .repartition("__t_values", *[prefix + k for k in keys])
              .distinct()
              .withColumn("__hit", F.lit(True)))
    src = source.withColumn("__s_values", F.struct(*[F.col(c) for c in compare]))
    cond = F.col("__s_values") == F.col("__t_values")
    for k in keys:
        cond = cond & (src[k] == F.col(prefix + k))
    joined = src.join(tuples, cond, "left")
    return joined.select(*[src[c] for c in source.columns],
                         F.coalesce(F.col("__hit"), F.lit(False)).alias("matched"))


def keyed_rows(target: DataFrame, wanted: DataFrame, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Target rows whose keys are in ``wanted`` (distinct keys under the source's names)."""
    names = {k: (mapping or {}).get(k, k) for k in wanted.columns}
    return target.join(wanted.select(*[F.col(k).alias(v) for k, v in names.items()]), list(names.values()), "left_semi")


def sample_match_counts(sample: DataFrame, target: DataFrame, keys: Sequence[str],
                        compare: Sequence[str], mapping: Mapping[str, str] | None = None) -> DataFrame:
    """One row ``(sampled, matched)`` for a sample looked up in ``target``.

    Every sampled row counts once, also when identical rows were sampled.
    """
    return match_rows(sample, target, keys, compare, mapping).agg(
        F.count(F.lit(1)).alias("sampled"), F.count_if(F.col("matched")).alias("matched"))
