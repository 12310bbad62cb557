"""Data-quality assertions over the layers.

Each assertion returns its violating rows; no rows means it passes. A
summary form reports ``failures`` and a pass/fail ``status`` per assertion.
NULL handling follows the usual warehouse test definitions: ``unique`` and
``relationships`` ignore NULL values, composite keys group NULLs together.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Rows ``(table_name, column_name, null_rows, status)``, from one scan of ``df``."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = wide.unpivot([], list(columns), "column_name", "null_rows")
    return long.select(F.lit(table).alias("table_name"), "column_name",
                       F.col("null_rows").cast("long"),
                       F.when(F.col("null_rows") == 0, "pass").otherwise("fail").alias("status"))


def not_null_violations(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def unique_violations(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` held by more than one row, with ``n_records``."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n_records")).where(F.col("n_records") > 1))


def composite_unique_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Key groups (NULLs grouped together) with more than one row, with ``row_count``."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1))


def relationship_violations(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no parent row; repeats all returned."""
    keys = parent.select(F.col(parent_column).alias("__parent_key"))
    return (child.where(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("__parent_key"), "left_anti"))


def forbidden_rows(df: DataFrame, predicate: Column) -> DataFrame:
    return df.where(predicate)


@dataclass(frozen=True, eq=False)
class Assertion:
    """One declared assertion: the table it checks and its lazy violation rows."""

    table_name: str
    test: str
    column_name: str | None
    relation: DataFrame
    violations: DataFrame


def not_null_assertion(table: str, df: DataFrame, column: str) -> Assertion:
    return Assertion(table, "not_null", column, df, not_null_violations(df, column))


def summarize(assertions: Sequence[Assertion]) -> DataFrame:
    """One summary row per assertion: ``failures`` and ``status``.

    Not-null assertions on the same relation share one aggregation; every
    other assertion counts its own violation rows (or key groups).
    """
    parts: list[DataFrame] = []
    grouped: list[tuple[str, DataFrame, list[str]]] = []
    for a in assertions:
        if a.test != "not_null":
            continue
        entry = next((g for g in grouped if g[0] == a.table_name and g[1] is a.relation), None)
        if entry is None:
            entry = (a.table_name, a.relation, [])
            grouped.append(entry)
        entry[2].append(a.column_name)
    for table, relation, columns in grouped:
        counts = null_counts(relation, table, columns)
        parts.append(counts.select("table_name", F.lit("not_null").alias("test"), "column_name",
                                   F.col("null_rows").alias("failures")))
    for a in assertions:
        if a.test == "not_null":
            continue
        parts.append(a.violations.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(a.table_name).alias("table_name"), F.lit(a.test).alias("test"),
            F.lit(a.column_name).cast("string").alias("column_name"), F.col("failures").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def _safe(name: str) -> str:
    return re.sub(r"[^A-Za-z0-9_]+", "_", name)


def store_violations(spark: SparkSession, assertions: Sequence[Assertion], folder: str) -> DataFrame:
    """Store every assertion's violating rows once and summarise from what was stored.

    Not-null assertions on one relation share a single pass: rows with a NULL
    in any checked column are stored once, tagged with ``null_columns``. Every
    other assertion stores its violating rows (or key groups). The summary
    (``failures`` and ``status`` per assertion) is counted from the stored
    violations, so no table is scanned twice.
    """
    parts: list[DataFrame] = []
    grouped: list[tuple[str, DataFrame, list[str]]] = []
    for a in assertions:
        if a.test != "not_null":
            continue
        entry = next((g for g in grouped if g[0] == a.table_name and g[1] is a.relation), None)
        if entry is None:
            entry = (a.table_name, a.relation, [])
            grouped.append(entry)
        entry[2].append(a.column_name)
    for table, relation, columns in grouped:
        path = f"{folder}/{_safe(table)}__not_null"
        any_null = F.lit(False)
        for c in columns:
            any_null = any_null | F.col(c).isNull()
        tags = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]), lambda x: x.isNotNull())
        relation.where(any_null).withColumn("null_columns", tags).write.mode("overwrite").parquet(path)
        stored = spark.read.parquet(path)
        counts = stored.agg(*[F.count_if(F.array_contains("null_columns", c)).alias(c) for c in columns])
        parts.append(counts.unpivot([], list(columns), "column_name", "failures").select(
            F.lit(table).alias("table_name"), F.lit("not_null").alias("test"), "column_name",
            F.col("failures").cast("long")))
    for a in assertions:
        if a.test == "not_null":
            continue
        path = f"{folder}/{_safe(f'{a.table_name}__{a.test}__{a.column_name or "rows"}')}"
        a.violations.write.mode("overwrite").parquet(path)
        parts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(a.table_name).alias("table_name"), F.lit(a.test).alias("test"),
            F.lit(a.column_name).cast("string").alias("column_name"), F.col("failures").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))
