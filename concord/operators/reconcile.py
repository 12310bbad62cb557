"""Reconciliation: compare a source with its warehouse targets.

A check compares one metric of a source table with the same metric of a
target table and flags it when the percent divergence exceeds the
environment's tolerance. Aggregate checks compare row counts and sums;
sample checks look up a deterministic sample of source rows in the target by
key. All metrics of one DataFrame are computed in a single aggregation, and
every DataFrame used by several pairs is aggregated once.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from typing import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.functions.compare import pct_diff, threshold_status
from concord.operators.relational import (as_metric, at_time, match_rows, keyed_rows, sample_match_counts,
                                         sample_rows)
from concord.session import shared_dir

# Label of the reconciliation source population in check results.
POPULATION_LABEL = "vbap (excl. cancelled)"

# Which policy column holds the tolerance of each metric kind.
THRESHOLD_COLUMNS = {
    "row_count": "row_count_diff_pct",
    "sum": "sum_diff_pct",
    "sample_mismatch_pct": "sample_mismatch_pct",
}

CHECK_COLUMNS = ["check_type", "table", "metric", "source_value", "target_value",
                 "diff_pct", "threshold", "status", "environment"]


@dataclass(frozen=True, eq=False)
class PairSpec:
    """A source table, the target built from it, and how to compare them."""

    label: str
    source: DataFrame
    target: DataFrame
    sum_column: str | None = None
    keys: Sequence[str] = ()
    compare: Sequence[str] = ()
    mapping: Mapping[str, str] = field(default_factory=dict)
    # Builds the target's rows for some keys only, where the whole target would need a join.
    lookup: Callable[[DataFrame], DataFrame] | None = None


def recon_population(items: DataFrame, headers: DataFrame, excluded_status: str = "cancelled") -> DataFrame:
    """Source items whose order has at least one header with another status.

    A left semi join: a kept item appears exactly as often as in ``items``.
    The comparison is exact and a NULL status never qualifies; orphans and
    NULL order ids drop out.
    """
    kept = headers.where(F.col("status") != F.lit(excluded_status)).select("order_id")
    return items.join(kept, "order_id", "left_semi")


def environment_policy(policy: DataFrame, environment: str) -> DataFrame:
    """The one policy row of ``environment``; the policy is a small dimension."""
    return policy.where(F.col("environment") == F.lit(environment))


def policy_totals(policy: DataFrame, environment: str) -> DataFrame:
    """One row with the environment's tolerances and how many policy rows it has."""
    pol = environment_policy(policy, environment)
    return pol.agg(F.count(F.lit(1)).alias("__known"),
                   *[F.max(c).alias(f"__p_{c}") for c in THRESHOLD_COLUMNS.values()])


def _checks_from_wide(wide: DataFrame, checks: Sequence[tuple[str, str, str, str, str, str]],
                      environment: str, by: Sequence[str] = ()) -> DataFrame:
    """Check rows (with ``ordinal``) from each wide row holding metrics and tolerances; they keep the columns ``by``.

    ``checks`` lists ``(check type, table label, metric, kind, source column,
    target column)``; ``kind`` picks the tolerance. An environment missing
    from the policy fails the query when the rows are evaluated.
    """
    rows = F.array(*[
        F.struct(F.lit(i).alias("ordinal"), F.lit(check_type).alias("check_type"),
                 F.lit(label).alias("table"), F.lit(metric).alias("metric"), F.lit(kind).alias("__kind"),
                 F.col(s).cast("double").alias("source_value"), F.col(t).cast("double").alias("target_value"),
                 *[F.col(f"__p_{c}").alias(f"__p_{c}") for c in THRESHOLD_COLUMNS.values()],
                 F.col("__known").alias("__known"))
        for i, (check_type, label, metric, kind, s, t) in enumerate(checks)])
    long = wide.select(*by, F.explode(rows).alias("c")).select(*by, "c.*")
    chosen = F.lit(None).cast("double")
    for kind, column in THRESHOLD_COLUMNS.items():
        chosen = F.when(F.col("__kind") == kind, F.col(f"__p_{column}")).otherwise(chosen)
    threshold = F.when(F.coalesce(F.col("__known"), F.lit(0)) == 0,
                       F.raise_error(F.lit(f"unknown environment: {environment}"))).otherwise(chosen)
    diff = pct_diff(F.col("source_value"), F.col("target_value"))
    return (long.withColumn("threshold", threshold.cast("double"))
            .withColumn("diff_pct", diff)
            .withColumn("status", threshold_status(F.col("diff_pct"), F.col("threshold")))
            .withColumn("environment", F.lit(environment))
            .select(*by, "ordinal", *CHECK_COLUMNS))


def one_row(parts: Sequence[DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Combine one-row aggregates with distinct column names into one row (for each value of ``by``).

    Each part is unpivoted to (name, value) rows; one global aggregation
    pivots them back, so the parts are combined without any join.
    """
    names: list[str] = []
    long = None
    for part in parts:
        values = [c for c in part.columns if c not in by]
        names += values
        rows = part.unpivot([*by], values, "__name", "__value")
        long = rows if long is None else long.unionByName(rows)
    return long.groupBy(*by).pivot("__name", names).agg(F.max("__value"))


def checks_from_totals(parts: Sequence[DataFrame], checks: Sequence[tuple[str, str, str, str, str]],
                       policy: DataFrame, environment: str, check_type: str = "aggregate",
                       times: Sequence[dt.datetime] = ()) -> DataFrame:
    """Check rows from one-row totals and the environment's tolerances.

    ``parts`` are one-row aggregates with distinct column names; ``checks``
    lists ``(table label, metric, kind, source column, target column)`` with
    ``kind`` 'row_count', 'sum' or 'sample_mismatch_pct'. The totals and the
    tolerances become one row (no join), from which the check rows are
    generated in the order of ``checks``. With ``times``, the parts have a row for
    each ``checked_at`` (none: all totals are 0), and so have the checks.
    """
    tolerances, by = policy_totals(policy, environment), []
    if times:
        by = ["checked_at"]
        tolerances = tolerances.withColumn("checked_at", F.explode(F.array(*map(at_time, times))))
    wide = one_row([*parts, tolerances], by)
    if times:
        wide = wide.fillna(0.0, [c for part in parts for c in part.columns if c not in by])
    return _checks_from_wide(wide, [(check_type, *c) for c in checks], environment, by)


def aggregate_checks(spark: SparkSession, pairs: Sequence[PairSpec], policy: DataFrame,
                     environment: str) -> DataFrame:
    """Row-count and sum checks for every pair, in pair order.

    Each distinct DataFrame is aggregated once, count and every needed sum in
    one pass with partial aggregation before a single-row shuffle. The
    one-row results are combined into one wide row (``one_row``), from which
    the check rows are generated, so no side is computed twice.
    """
    sides: list[DataFrame] = []
    sums: list[list[str]] = []

    def side_of(df: DataFrame) -> int:
        for i, s in enumerate(sides):
            if s is df:
                return i
        sides.append(df)
        sums.append([])
        return len(sides) - 1

    checks = []
    for pair in pairs:
        src, tgt = side_of(pair.source), side_of(pair.target)
        checks.append((pair.label, "row_count", "row_count", f"s{src}_rows", f"s{tgt}_rows"))
        if pair.sum_column:
            for idx in (src, tgt):
                if pair.sum_column not in sums[idx]:
                    sums[idx].append(pair.sum_column)
            checks.append((pair.label, f"sum_{pair.sum_column}", "sum",
                           f"s{src}_sum_{pair.sum_column}", f"s{tgt}_sum_{pair.sum_column}"))

    parts = []
    for idx, df in enumerate(sides):
        exprs = [as_metric(F.count(F.lit(1))).alias(f"s{idx}_rows")]
        exprs += [as_metric(F.sum(c)).alias(f"s{idx}_sum_{c}") for c in sums[idx]]
        parts.append(df.agg(*exprs))
    return checks_from_totals(parts, checks, policy, environment)


def header_item_totals(headers: DataFrame, items: DataFrame, keep: Column, multiply: bool,
                       prefix: str, value: str = "net_value", key: str = "order_id") -> DataFrame:
    """One row of totals of a header table, its item table and their join.

    Columns: ``{prefix}header_rows``, ``{prefix}item_rows``,
    ``{prefix}item_value`` and, for the lines joined to headers satisfying
    ``keep``, ``{prefix}joined_rows`` and ``{prefix}joined_value``. With
    ``multiply`` a line counts once per kept header (an inner join: a header
    present twice doubles its lines); otherwise once if any kept header exists
    (a semi join). Each table is scanned once and reduced map-side to one row
    per order; a full outer join of the per-order rows (which infers no
    filters, so nothing is read twice) feeds one global aggregation.
    """
    lines = items.groupBy(key).agg(F.count(F.lit(1)).alias("__lines"), F.sum(value).alias("__value"))
    heads = headers.groupBy(key).agg(F.count(F.lit(1)).alias("__headers"),
                                     F.count_if(keep).alias("__kept"))
    j = lines.join(heads, key, "full")
    kept = F.coalesce(F.col("__kept"), F.lit(0))
    factor = kept if multiply else F.when(kept > 0, F.lit(1)).otherwise(F.lit(0))
    return j.agg(
        as_metric(F.sum("__headers")).alias(f"{prefix}header_rows"),
        as_metric(F.sum("__lines")).alias(f"{prefix}item_rows"),
        as_metric(F.sum("__value")).alias(f"{prefix}item_value"),
        as_metric(F.sum(F.col("__lines") * factor)).alias(f"{prefix}joined_rows"),
        as_metric(F.sum(F.col("__value") * factor)).alias(f"{prefix}joined_value"))


def sample_checks(spark: SparkSession, pairs: Sequence[PairSpec], policy: DataFrame, environment: str,
                  n: int | None = 50, seed: str = "42") -> DataFrame:
    """Sample mismatch checks: sampled source rows looked up in each target.

    ``source_value`` is the number of sampled rows and ``target_value`` the
    number found in the target with equal values; the divergence of the two
    is the mismatch share. Target-only rows are not seen. Pairs sharing a
    source share one sample, and identical lookups (same sample, target,
    keys, values and names) run once.
    """
    samples: list[tuple[DataFrame, DataFrame]] = []
    lookups: list[tuple[tuple, DataFrame]] = []
    parts, checks = [], []
    for ordinal, pair in enumerate(pairs):
        cached = next((smp for src, smp in samples if src is pair.source), None)
        if cached is None:
            ties = list(pair.keys) + [c for c in pair.source.columns if c not in pair.keys]
            cached = sample_rows(pair.source.select(*ties), pair.keys, n, seed, ties)
            # Used by every lookup: stored once in the shared checkpoint folder.
            shared_dir(spark)
            cached = cached.checkpoint()
            samples.append((pair.source, cached))
        lookup = (id(cached), id(pair.target), tuple(pair.keys), tuple(pair.compare),
                  tuple(sorted(pair.mapping.items())))
        counts = next((c for key, c in lookups if key == lookup), None)
        if counts is None:
            wanted = cached.select(*pair.keys).distinct()
            target = pair.lookup(wanted) if pair.lookup else keyed_rows(pair.target, wanted, pair.mapping)
            counts = sample_match_counts(cached, target, pair.keys, pair.compare, pair.mapping)
            lookups.append((lookup, counts))
        parts.append(counts.select(F.col("sampled").alias(f"sampled_{ordinal}"),
                                   F.col("matched").alias(f"matched_{ordinal}")))
        checks.append((pair.label, "sample_mismatch_pct", "sample_mismatch_pct",
                       f"sampled_{ordinal}", f"matched_{ordinal}"))
    return checks_from_totals(parts, checks, policy, environment, check_type="sample")


def keyed_row_match(source: DataFrame, target: DataFrame, keys: Sequence[str],
                    compare: Sequence[str], mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Every source row with ``matched`` against the target (see ``match_rows``)."""
    return match_rows(source, target, keys, compare, mapping)


def keyed_diff(source: DataFrame, target: DataFrame, keys: Sequence[str],
               values: Sequence[str]) -> DataFrame:
    """Classify every key as missing, extra, changed or equal.

    Both sides are unioned and counted per (key, values) tuple, then per key;
    two aggregations with map-side combining and no join. A key is 'equal'
    only when the multisets of value tuples agree, so repeats count.
    """
    cols = list(keys) + list(values)
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    tagged = (source.select(*cols).where(present).withColumn("__s", F.lit(1)).withColumn("__t", F.lit(0))
              .unionByName(target.select(*cols).where(present)
                           .withColumn("__s", F.lit(0)).withColumn("__t", F.lit(1))))
    per_tuple = tagged.groupBy(*cols).agg(F.sum("__s").alias("s"), F.sum("__t").alias("t"))
    per_key = per_tuple.groupBy(*keys).agg(
        F.sum("s").cast("long").alias("source_rows"),
        F.sum("t").cast("long").alias("target_rows"),
        F.bool_or(F.col("s") != F.col("t")).alias("__differs"))
    state = (F.when(F.col("target_rows") == 0, "missing")
             .when(F.col("source_rows") == 0, "extra")
             .when(~F.col("__differs"), "equal")
             .otherwise("changed"))
    return per_key.select(*keys, "source_rows", "target_rows", state.alias("state"))


def column_mismatch_counts(source: DataFrame, target: DataFrame, keys: Sequence[str],
                           columns: Sequence[str]) -> DataFrame:
    """Per compared column, keys held once on each side whose values differ.

    Keys with a NULL part or held more than once on either side are left
    out, since their rows cannot be paired unambiguously.
    """
    def singles(df: DataFrame, prefix: str) -> DataFrame:
        present = F.lit(True)
        for k in keys:
            present = present & F.col(k).isNotNull()
        return (df.where(present).groupBy(*keys)
                .agg(F.count(F.lit(1)).alias("__n"), *[F.max(c).alias(prefix + c) for c in columns])
                .where(F.col("__n") == 1).drop("__n"))

    paired = singles(source, "s_").join(singles(target, "t_"), list(keys), "inner")
    wide = paired.agg(
        F.count(F.lit(1)).alias("compared_keys"),
        *[F.count_if(~F.col("s_" + c).eqNullSafe(F.col("t_" + c))).alias("m_" + c) for c in columns])
    stacked = wide.unpivot(["compared_keys"], ["m_" + c for c in columns], "column_name", "mismatched_keys")
    return stacked.select(
        F.regexp_replace("column_name", "^m_", "").alias("column_name"),
        F.col("compared_keys").cast("long"),
        F.col("mismatched_keys").cast("long"),
        F.when(F.col("compared_keys") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("mismatched_keys") / F.col("compared_keys") * F.lit(100.0)).alias("mismatch_pct"))


def side_by_side(source: DataFrame, target: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Rows and exact value sums per group on both sides, from one union.

    Sums are exact decimals (0 when a side has no value); the aggregation is
    partial before the shuffle, so a hot group costs no more than a cold one.
    """
    tagged = (source.select(*group, value).withColumn("__side", F.lit(0))
              .unionByName(target.select(*group, value).withColumn("__side", F.lit(1))))
    is_s = F.col("__side") == 0
    is_t = F.col("__side") == 1
    agg = tagged.groupBy(*group).agg(
        F.count_if(is_s).alias("source_rows"),
        F.count_if(is_t).alias("target_rows"),
        F.sum(F.when(is_s, F.col(value))).alias("__sv"),
        F.sum(F.when(is_t, F.col(value))).alias("__tv"))
    zero = F.lit(0).cast("decimal(25,2)")
    return (agg.withColumn(f"source_{value}", F.coalesce(F.col("__sv").cast("decimal(25,2)"), zero))
            .withColumn(f"target_{value}", F.coalesce(F.col("__tv").cast("decimal(25,2)"), zero))
            .drop("__sv", "__tv"))


def recon_by_month(source_items: DataFrame, target_items: DataFrame, headers: DataFrame) -> DataFrame:
    """Line counts and value sums per order month on both sides.

    Each line takes the month of its order's source header (NULL without
    one). Lines of both sides are first reduced to one row per order (counts
    and exact sums, combined map-side), so the join to the headers moves one
    row per order instead of every line, and a hot order cannot skew it.
    """
    months = headers.select("order_id", F.trunc("order_date", "month").alias("month"))
    tagged = (source_items.select("order_id", "net_value").withColumn("__side", F.lit(0))
              .unionByName(target_items.select("order_id", "net_value").withColumn("__side", F.lit(1))))
    is_s = F.col("__side") == 0
    is_t = F.col("__side") == 1
    per_order = tagged.groupBy("order_id").agg(
        F.count_if(is_s).alias("s_rows"), F.count_if(is_t).alias("t_rows"),
        F.sum(F.when(is_s, F.col("net_value"))).alias("s_value"),
        F.sum(F.when(is_t, F.col("net_value"))).alias("t_value"))
    dated = per_order.join(months, "order_id", "left")
    zero = F.lit(0).cast("decimal(25,2)")
    agg = dated.groupBy("month").agg(
        F.sum("s_rows").cast("long").alias("source_rows"),
        F.sum("t_rows").cast("long").alias("target_rows"),
        F.coalesce(F.sum("s_value").cast("decimal(25,2)"), zero).alias("source_net_value"),
        F.coalesce(F.sum("t_value").cast("decimal(25,2)"), zero).alias("target_net_value"))
    return agg.select(
        "month", "source_rows", "target_rows", "source_net_value", "target_net_value",
        pct_diff(F.col("source_rows"), F.col("target_rows")).alias("rows_diff_pct"),
        pct_diff(F.col("source_net_value"), F.col("target_net_value")).alias("value_diff_pct"))


def recon_by_material(source_items: DataFrame, target_items: DataFrame) -> DataFrame:
    """Line counts and value sums per material code on both sides."""
    agg = side_by_side(source_items, target_items, ["material_id"], "net_value")
    return agg.select(
        "material_id", "source_rows", "target_rows", "source_net_value", "target_net_value",
        pct_diff(F.col("source_net_value"), F.col("target_net_value")).alias("value_diff_pct"))


def compare_monthly_revenue(source: DataFrame, target: DataFrame) -> DataFrame:
    """Full outer comparison of two monthly revenue roll-ups.

    Rows match on (customer_id, revenue_month) with NULL customers equal;
    ``same`` needs both sides present and all three measures equal.
    """
    s = source.select(F.col("customer_id").alias("s_customer"), F.col("revenue_month").alias("s_month"),
                      F.col("total_net_value").alias("source_total"),
                      F.col("order_count").alias("source_orders"), F.col("item_count").alias("source_items"),
                      F.lit(True).alias("__s"))
    t = target.select(F.col("customer_id").alias("t_customer"), F.col("revenue_month").alias("t_month"),
                      F.col("total_net_value").alias("target_total"),
                      F.col("order_count").alias("target_orders"), F.col("item_count").alias("target_items"),
                      F.lit(True).alias("__t"))
    cond = F.col("s_customer").eqNullSafe(F.col("t_customer")) & (F.col("s_month") == F.col("t_month"))
    j = s.join(t, cond, "full")
    both = F.col("__s").isNotNull() & F.col("__t").isNotNull()
    same = (both & F.col("source_total").eqNullSafe(F.col("target_total"))
            & (F.col("source_orders") == F.col("target_orders"))
            & (F.col("source_items") == F.col("target_items")))
    return j.select(
        F.when(F.col("__s").isNotNull(), F.col("s_customer")).otherwise(F.col("t_customer")).alias("customer_id"),
        F.coalesce("s_month", "t_month").alias("revenue_month"),
        "source_total", "target_total",
        F.coalesce("source_orders", F.lit(0)).cast("long").alias("source_orders"),
        F.coalesce("target_orders", F.lit(0)).cast("long").alias("target_orders"),
        F.coalesce("source_items", F.lit(0)).cast("long").alias("source_items"),
        F.coalesce("target_items", F.lit(0)).cast("long").alias("target_items"),
        F.coalesce(same, F.lit(False)).alias("same"))


def status_drift(source_headers: DataFrame, target_headers: DataFrame) -> DataFrame:
    """Orders whose warehouse header differs from the source header.

    One row per distinct differing (status, customer_id, order_date) of the
    warehouse copy; compared null-safely and exactly.
    """
    tgt = (target_headers.select("order_id", F.col("status").alias("target_status"),
                                 F.col("customer_id").alias("target_customer_id"),
                                 F.col("order_date").alias("t_date")))
    src = source_headers.select("order_id", F.col("status").alias("source_status"),
                                F.col("customer_id").alias("source_customer_id"),
                                F.col("order_date").alias("s_date"))
    j = src.join(tgt, "order_id", "inner")
    same = (F.col("source_status").eqNullSafe(F.col("target_status"))
            & F.col("source_customer_id").eqNullSafe(F.col("target_customer_id"))
            & F.col("s_date").eqNullSafe(F.col("t_date")))
    columns = ["order_id", "source_status", "target_status", "source_customer_id", "target_customer_id"]
    return j.where(~same).select(*columns, "t_date").distinct().select(*columns)


def layer_parity(results: DataFrame, prep_label: str, serve_label: str) -> DataFrame:
    """Per run and metric, whether prep and serve diverged by the same amount.

    A run needs rows for both labels; repeated rows of one side take the
    largest divergence.
    """
    is_p = F.col("table") == F.lit(prep_label)
    is_s = F.col("table") == F.lit(serve_label)
    agg = (results.where(is_p | is_s).groupBy("run_id", "metric")
           .agg(F.max(F.when(is_p, F.col("diff_pct"))).alias("prep_diff_pct"),
                F.max(F.when(is_s, F.col("diff_pct"))).alias("serve_diff_pct"),
                F.count_if(is_p).alias("__np"), F.count_if(is_s).alias("__ns")))
    return (agg.where((F.col("__np") > 0) & (F.col("__ns") > 0))
            .select("run_id", "metric", "prep_diff_pct", "serve_diff_pct",
                    (F.col("prep_diff_pct") == F.col("serve_diff_pct")).alias("parity")))
