"""Scans of the named tables in a folder of Parquet files.

A folder holds one ``<name>.parquet`` per table. Known tables are read with
their declared schema (never inferred), which keeps Parquet column pruning and
filter pushdown intact and makes a type drift fail at read time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from concord import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    schema = schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def stored_schema(spark: SparkSession, path: str) -> T.StructType:
    """Schema as stored in the files' footers; reads no rows."""
    return spark.read.parquet(path).schema


def check_schema(spark: SparkSession, path: str, declared: T.StructType) -> None:
    """Raise if the stored files do not carry every declared column with its type."""
    stored = {f.name: f.dataType for f in stored_schema(spark, path).fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise ValueError(f"{path} does not fit its declared schema: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` after checking that it fits ``declared``."""
    check_schema(spark, path, declared)
    return spark.read.schema(declared).parquet(path)
