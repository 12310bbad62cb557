"""Why two versions of the sales data differ, and by how much.

Every comparison is one tagged aggregation over both sides, so neither side is
collected per key and a hot order, customer or month is combined before the
shuffle.
"""

from __future__ import annotations

from functools import reduce
from typing import Any, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concord.functions.compare import pct_diff
from concord.functions.filters import apply_filters, validate_filters
from concord.operators import layers as L
from concord.operators.relational import PROFILE_FUNCTIONS, column_profile

MONEY = "decimal(25,2)"


def _money(value: Column) -> Column:
    """An exact sum, 0 when there was nothing to add."""
    return F.coalesce(value, F.lit(0)).cast(MONEY)


def population_profiles(source: DataFrame, target: DataFrame, column: str,
                        populations: Mapping[str, tuple[Mapping[str, Any], Mapping[str, Any]]],
                        functions: Sequence[str] = PROFILE_FUNCTIONS) -> DataFrame:
    """Counts and aggregates of ``column`` for named populations of two tables.

    ``populations`` gives each name its filter map for the source and for the
    target; they differ only in the tables that lookups read.
    """
    for filters in populations.values():
        for side in filters:
            validate_filters(side)
    profiles = [
        column_profile(apply_filters(table, side), column, functions)
        .select(F.lit(name).alias("population"), "function", F.lit(which).alias("side"), "value")
        for name, filters in populations.items()
        for which, table, side in zip(("source", "target"), (source, target), filters)]
    value = lambda which: F.max(F.when(F.col("side") == which, F.col("value"))).alias(f"{which}_value")
    return (reduce(DataFrame.unionAll, profiles).groupBy("population", "function")
            .agg(value("source"), value("target"))
            .withColumn("diff_pct", pct_diff(F.col("source_value"), F.col("target_value"))))


def stale_rows(model: str, stored: DataFrame, fresh: DataFrame, day: str) -> DataFrame:
    """Per month of ``day``: rows of a stored model against a fresh build, as multisets."""
    columns = fresh.columns
    sides = (stored.select(*columns, F.lit(1).alias("__stored"), F.lit(0).alias("__fresh"))
             .unionAll(fresh.select(*columns, F.lit(0), F.lit(1))))
    counts = sides.groupBy(*columns).agg(F.sum("__stored").alias("__stored"), F.sum("__fresh").alias("__fresh"))
    surplus = F.col("__stored") - F.col("__fresh")
    return (counts.groupBy(F.trunc(day, "month").alias("month"))
            .agg(F.sum("__stored").alias("stored_rows"), F.sum("__fresh").alias("fresh_rows"),
                 F.sum(F.greatest(-surplus, F.lit(0))).alias("missing_rows"),
                 F.sum(F.greatest(surplus, F.lit(0))).alias("extra_rows"))
            .select(F.lit(model).alias("model"), "*",
                    ((F.col("missing_rows") > 0) | (F.col("extra_rows") > 0)).alias("stale")))


def rule_change(headers: DataFrame, items: DataFrame, before: Sequence[str], after: Sequence[str]) -> DataFrame:
    """Order lines, orders, revenue and customers per month under two exclusion rules.

    The join runs once, over headers that either rule keeps. Each line then
    counts once for its order and once for its customer.
    """
    lines = L.prep_sales_orders(headers, items, [s for s in before if s in after])
    order = F.struct(F.lit(True).alias("is_order"), "order_id", F.lit(None).cast("string").alias("customer_id"))
    customer = F.struct(F.lit(False).alias("is_order"), F.lit(None).cast("long").alias("order_id"), "customer_id")
    rules = {"before": L.kept_condition(before), "after": L.kept_condition(after)}
    per_key = (
        lines.select(F.trunc("order_date", "month").alias("month"), "net_value",
                     *[kept.alias(f"__{rule}") for rule, kept in rules.items()],
                     F.explode(F.array(order, customer)).alias("key"))
        .groupBy("month", "key")
        .agg(*[F.count_if(f"__{rule}").alias(f"lines_{rule}") for rule in rules],
             *[F.sum(F.when(F.col(f"__{rule}"), F.col("net_value"))).alias(f"value_{rule}") for rule in rules]))
    is_order, known = F.col("key.is_order"), F.col("key.customer_id").isNotNull()
    had, has = F.col("lines_before") > 0, F.col("lines_after") > 0
    return per_key.groupBy("month").agg(
        *[F.sum(F.when(is_order, F.col(f"lines_{rule}"))).alias(f"lines_{rule}") for rule in rules],
        F.count_if(is_order & had).alias("orders_before"), F.count_if(is_order & has).alias("orders_after"),
        *[_money(F.sum(F.when(is_order, F.col(f"value_{rule}")))).alias(f"net_value_{rule}") for rule in rules],
        F.count_if(known & had & ~has).alias("customers_lost"),
        F.count_if(known & has & ~had).alias("customers_gained"))


def divergence_causes(population: DataFrame, headers: DataFrame, items: DataFrame,
                      excluded: Sequence[str] = L.SHIPPED_EXCLUSIONS) -> DataFrame:
    """Orders, lines and value per cause of a difference between the source population and prep.

    Prep holds each item once for every kept header of its order, so its rows
    follow from counts per order and the lines need no join.
    """
    line = ["order_id", "item_id", "material_id", "quantity", "net_value"]
    sides = (population.select(*line, F.lit(1).alias("source"), F.lit(0).alias("loaded"))
             .unionAll(items.select(*line, F.lit(0), F.lit(1))))
    per_order = (
        sides.groupBy(*line).agg(
            F.sum("source").alias("source"), F.sum("loaded").alias("loaded"),
            F.sum(F.when(F.col("source") == 1, F.col("net_value"))).alias("source_value"),
            F.sum(F.when(F.col("loaded") == 1, F.col("net_value"))).alias("loaded_value"))
        .groupBy("order_id").agg(
            F.sum("source").alias("source_rows"), F.sum("loaded").alias("loaded_rows"),
            _money(F.sum("source_value")).alias("source_value"), _money(F.sum("loaded_value")).alias("loaded_value"),
            F.bool_or(F.col("source") != F.col("loaded")).alias("changed")))
    per_header = headers.groupBy("order_id").agg(F.count_if(L.kept_condition(excluded)).alias("kept"))
    kept = F.coalesce("kept", F.lit(0))
    orders = per_order.join(per_header, "order_id", "left").select(
        "*", (F.col("loaded_rows") * kept).alias("target_rows"),
        (F.col("loaded_value") * kept).cast(MONEY).alias("target_value"))
    source, target = F.col("source_rows"), F.col("target_rows")
    cause = (F.when(source == 0, "unexpected")
             .when(F.col("kept").isNull(), "header_missing")
             .when(F.col("loaded_rows") == 0, "items_missing")
             .when(F.col("kept") == 0, "excluded")
             .when(F.col("kept") > 1, "header_repeated")
             .when(target > source, "extra_lines")
             .when(target < source, "missing_lines")
             .when(F.col("changed"), "changed")
             .otherwise("none"))
    return orders.where((source > 0) | (target > 0)).groupBy(cause.alias("cause")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(source).alias("source_rows"), F.sum(target).alias("target_rows"),
        _money(F.sum("source_value")).alias("source_net_value"),
        _money(F.sum("target_value")).alias("target_net_value"))
