"""The few groups of rows that explain where two tables disagree.

A slice fixes some attributes to one value each. Its excess is how many more unmatched
rows it holds than its size lets one expect. The search is greedy: the slice with the
greatest excess is taken, its rows are removed, and the next is found among the rest.

An excess can't be above the number of unmatched rows, and a slice is of interest only
above LEAST_PERCENT of all of these. So a value that falls short of that by itself can't
be part of any slice, and fewer than 100 values of an attribute reach it. All other
values are merged before the search starts, which leaves a small table however many
rows, customers or materials there are.
"""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from concord.session import run_folder

LEAST_PERCENT = 1
MOST_SLICES = 10


def _frequent(cells: DataFrame, attributes: Sequence[str], unmatched: int) -> dict[str, set[str | None]]:
    """The values, as text, that hold more than LEAST_PERCENT of the unmatched rows."""
    pairs = F.array(*(F.struct(F.lit(a).alias("name"), F.col(a).cast("string").alias("value")) for a in attributes))
    rows = cells.where("unmatched_lines > 0").select(F.inline(pairs), "unmatched_lines").groupBy("name", "value") \
        .agg(F.sum("unmatched_lines").alias("n")).where(F.col("n") * 100 > unmatched * LEAST_PERCENT).collect()
    return {a: {r["value"] for r in rows if r["name"] == a} for a in attributes}


def _merged(cells: DataFrame, attributes: Sequence[str], unmatched: int) -> DataFrame:
    """Cells with each frequent value as a struct, so that it can be NULL, and NULL for all others."""
    values = _frequent(cells, attributes, unmatched)

    def kept(name: str) -> Column:
        text, known = F.col(name).cast("string"), [v for v in values[name] if v is not None]
        known = F.when(text.isNull(), F.lit(None in values[name])).otherwise(text.isin(known))
        return F.when(known, F.struct(F.col(name).alias("value"))).alias(name)

    return cells.select(*map(kept, attributes), "lines", "unmatched_lines").groupBy(*attributes).agg(
        F.sum("lines").alias("lines"), F.sum("unmatched_lines").alias("unmatched_lines"))


def _fixed(row: Row, attributes: Sequence[str]) -> dict[str, object]:
    """The attributes that a row of a cube fixes, with their values."""
    last = len(attributes) - 1
    return {a: row[a]["value"] for i, a in enumerate(attributes) if not row["left_out"] >> (last - i) & 1}


def _rank(fixed: dict[str, object], attributes: Sequence[str]) -> tuple:
    """Order of slices with equal excess: fewer attributes, then by value, unfixed and NULL first."""
    return len(fixed), [(0,) if a not in fixed else (1,) if fixed[a] is None else (2, fixed[a]) for a in attributes]


def explaining_slices(lines: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """At most MOST_SLICES slices of ``lines`` that best explain which rows aren't ``matched``.

    ``attributes`` are text or date columns, in the order that breaks ties. Tables that
    are empty or match throughout have no slices.
    """
    spark, folder = lines.sparkSession, run_folder(lines.sparkSession, "slices")
    lines.groupBy(*attributes).agg(F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("matched")).alias("unmatched_lines")) \
        .write.parquet(f"{folder}/cells")
    cells = spark.read.parquet(f"{folder}/cells")
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("lines", "unmatched_lines")]
    n, unmatched = cells.agg(*sums).first()
    at_first = unmatched
    if unmatched:
        _merged(cells, attributes, unmatched).write.parquet(f"{folder}/merged")
        rest = spark.read.parquet(f"{folder}/merged")
    found = []
    while unmatched and len(found) < MOST_SLICES:
        # Slices of the same attributes share no rows, so fewer than 100 of each kind are left.
        by_name = [F.when(F.grouping(a) == 0, F.col(a).isNotNull()).otherwise(True) for a in attributes]
        slices = rest.cube(*attributes).agg(*sums, F.grouping_id().alias("left_out"), reduce(and_, by_name).alias("named")) \
            .where(F.col("named") & (F.col("unmatched_lines") * 100 > at_first * LEAST_PERCENT)).collect()
        choices = [(r["lines"] * unmatched - r["unmatched_lines"] * n, _rank(fixed, attributes), fixed, r)
                   for r in slices if (fixed := _fixed(r, attributes))]
        shortfall, _, fixed, best = min(choices, key=lambda c: c[:2], default=(0, None, {}, None))
        if -shortfall * 100 <= at_first * LEAST_PERCENT * n:
            break
        found.append((len(found) + 1, sorted(fixed), *map(fixed.get, attributes), best["lines"],
                      best["unmatched_lines"], -shortfall / n))
        rest = rest.where(~reduce(and_, (
            F.col(a).isNotNull() & F.col(a)["value"].eqNullSafe(F.lit(value)) for a, value in fixed.items())))
        n, unmatched = n - best["lines"], unmatched - best["unmatched_lines"]
    kinds = ", ".join(f"{a} {lines.schema[a].dataType.simpleString()}" for a in attributes)
    return spark.createDataFrame(
        found, f"slice int, attributes array<string>, {kinds}, lines bigint, unmatched_lines bigint, excess double")
