"""Filter maps: an AND of column-against-literal comparisons, and lookups.

A filter map is ``{column: value}`` (meaning ``=``), ``{column: (op, value)}``
with ``op`` one of ``= != > >= < <=``, or ``{column: ("in", Lookup(...))}``,
which keeps rows whose column value appears in another filtered table. SQL
NULL logic applies: a comparison with a NULL operand is not true, so the row
is dropped, also for ``!=``. A lookup becomes a left semi join, so it never
multiplies rows. Operators are validated before any data is read.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Any, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPARISONS = {
    "=": lambda c, v: c == v,
    "!=": lambda c, v: c != v,
    ">": lambda c, v: c > v,
    ">=": lambda c, v: c >= v,
    "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v,
}


@dataclass(frozen=True)
class Lookup:
    """Values of ``column`` in ``table`` after applying ``filters`` (may nest)."""

    table: DataFrame
    column: str
    filters: Mapping[str, Any] = field(default_factory=dict)


def _split(spec: Any) -> tuple[str, Any]:
    if isinstance(spec, tuple):
        if len(spec) != 2:
            raise ValueError(f"filter must be a value or an (op, value) pair, got {spec!r}")
        return spec
    return "=", spec


def validate_filters(filters: Mapping[str, Any] | None) -> None:
    """Raise ``ValueError`` on any unsupported operator or operand."""
    for column, spec in (filters or {}).items():
        op, value = _split(spec)
        if op == "in":
            if not isinstance(value, Lookup):
                raise ValueError(f"'in' on {column} needs a Lookup, got {type(value).__name__}")
            validate_filters(value.filters)
        elif op not in COMPARISONS:
            raise ValueError(f"unsupported operator {op!r} on {column}")


def comparison_predicate(filters: Mapping[str, Any] | None) -> Column:
    """AND of the plain comparisons in ``filters`` (lookups excluded)."""
    predicate = F.lit(True)
    for column, spec in (filters or {}).items():
        op, value = _split(spec)
        if op == "in":
            continue
        predicate = predicate & COMPARISONS[op](F.col(column), F.lit(value))
    return predicate


def apply_filters(df: DataFrame, filters: Mapping[str, Any] | None) -> DataFrame:
    """Keep the rows of ``df`` that satisfy every entry of ``filters``.

    Comparisons become one pushed-down ``where``; each lookup becomes a left
    semi join against the filtered lookup table's distinct-free column.
    """
    validate_filters(filters)
    if not filters:
        return df
    out = df.where(comparison_predicate(filters))
    for column, spec in filters.items():
        op, value = _split(spec)
        if op != "in":
            continue
        keys = apply_filters(value.table, value.filters).select(F.col(value.column).alias("__lookup"))
        out = out.join(keys, F.col(column) == F.col("__lookup"), "left_semi")
    return out
