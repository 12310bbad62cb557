"""CSV exchange of history tables: typed round trips, archives and BI exports.

Writers put NULL as an empty field, an empty string as a quoted empty
field (Spark's default in each direction), quotes doubled inside quoted fields, booleans as 'true'/'false' and
doubles in Java's shortest round-trip notation. Readers always declare the
schema and fail on a malformed row instead of inferring or skipping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Timestamps in a lossless archive keep their microseconds.
MICROS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Timestamps for a reporting tool are cut to the second.
SECONDS_FORMAT = "yyyy-MM-dd HH:mm:ss"

_COMMON = {"header": "true", "quote": '"', "escape": '"', "nullValue": "",
           "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists",
              timestamp_format: str = MICROS_FORMAT) -> None:
    """Write ``df`` as headered CSV; by default refuse to overwrite an existing path."""
    (df.write.mode(mode).options(**_COMMON)
     .option("timestampNTZFormat", timestamp_format)
     .option("timestampFormat", timestamp_format)
     .csv(path))


# Read-side stand-in for a quoted empty field, so that it is not taken for
# NULL (an unquoted empty field); it is turned back into '' after parsing.
_EMPTY_MARK = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType,
             timestamp_format: str = MICROS_FORMAT) -> DataFrame:
    """Read headered CSV with a declared schema; a row that does not parse fails the read.

    Multi-line parsing keeps quoted fields with embedded newlines whole; an
    unquoted empty field is NULL and a quoted one the empty string.
    """
    raw = _reader(spark, schema, timestamp_format).csv(path)
    return raw.select(*[
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields])


def _reader(spark: SparkSession, schema: T.StructType, timestamp_format: str):
    return (spark.read.schema(schema).options(**_COMMON).option("emptyValue", _EMPTY_MARK)
            .option("mode", "FAILFAST").option("multiLine", "true")
            .option("enforceSchema", "false")
            .option("timestampNTZFormat", timestamp_format)
            .option("timestampFormat", timestamp_format))


def as_report_text(df: DataFrame) -> DataFrame:
    """Every column as text for a reporting tool.

    Timestamps to the second, booleans lower case, doubles in a notation
    that parses back to the same double, NULL kept NULL (an empty field).
    """
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            out.append(F.date_format(c, SECONDS_FORMAT).alias(f.name))
        else:
            out.append(c.cast("string").alias(f.name))
    return df.select(*out)
