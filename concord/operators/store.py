"""The append-only results history and its archive.

History rows carry the run fields on every row and four nullable verdict
fields. The store is Parquet partitioned by environment and run month, so
report queries that filter on either prune whole folders, while each folder
stays large enough to avoid a flood of small files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from concord import schemas
from concord.operators.relational import at_time

PARTITION_COLUMNS = ["environment", "run_month"]


# The stored layout: the 16 history columns plus the partition columns.
STORED_SCHEMA = T.StructType(
    [f for f in schemas.RESULTS.fields if f.name != "environment"]
    + [T.StructField("environment", T.StringType()), T.StructField("run_month", T.DateType())])


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The stored history with its partition columns, read with the declared layout.

    Works on a history that holds no rows yet (an emptied or fresh store).
    """
    return spark.read.schema(STORED_SCHEMA).parquet(path)


def run_month(ts=None):
    """Partition value of a run: the first day of its run month."""
    return F.trunc(F.to_date(ts if ts is not None else F.col("run_timestamp")), "month")


def history_rows(checks: DataFrame, run_id: str | Column, trigger_type: str,
                 run_timestamp: dt.datetime | Column) -> DataFrame:
    """Stamp check rows with run fields and NULL verdict fields (16 columns)."""
    stamped = checks.withColumns({
        "run_id": F.lit(run_id),
        "trigger_type": F.lit(trigger_type),
        "run_timestamp": run_timestamp if isinstance(run_timestamp, Column) else at_time(run_timestamp),
        "final_classification": F.lit(None).cast("string"),
        "confidence": F.lit(None).cast("double"),
        "pr_claims_no_impact": F.lit(None).cast("boolean"),
        "downgraded": F.lit(None).cast("boolean"),
    })
    return stamped.select(*schemas.RESULT_COLUMNS)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def read_history(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored history in its 16 columns, or None when nothing was written yet."""
    if not path_exists(spark, path):
        return None
    df = read_stored(spark, path)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schemas.RESULTS.fields])


def append_results(spark: SparkSession, rows: DataFrame, path: str,
                   run_ids: list[str] | None = None) -> None:
    """Append history rows, skipping runs whose ``run_id`` is already stored.

    Retrying a run therefore adds nothing, and a run without rows writes no
    data. When the caller knows the run ids, the lookup of stored runs is a
    pushed-down filter on the history scan; otherwise it is a semi join with
    the new rows' ids. Only the matching ids take part in the anti join. One
    writer per run is assumed.
    """
    existing = read_history(spark, path)
    new = rows
    if existing is not None:
        if run_ids is not None:
            stored = existing.where(F.col("run_id").isin(list(run_ids)))
        else:
            stored = existing.join(rows.select("run_id").distinct(), "run_id", "left_semi")
        new = rows.join(stored.select("run_id").distinct(), "run_id", "left_anti")
    (new.withColumn("run_month", run_month())
     .select(*schemas.RESULT_COLUMNS, "run_month")
     .write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(path))


def write_history(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a whole history table in the partitioned layout."""
    (df.select(*schemas.RESULT_COLUMNS).withColumn("run_month", run_month())
     .write.mode(mode).option("partitionOverwriteMode", "static")
     .partitionBy(*PARTITION_COLUMNS).parquet(path))


def evolve(legacy: DataFrame, current: DataFrame) -> DataFrame:
    """Old twelve-column rows and current rows as one 16-column table.

    Columns are matched by name; legacy rows get NULL verdict fields. Nothing
    is dropped, merged or deduplicated.
    """
    return (legacy.unionByName(current, allowMissingColumns=True)
            .select(*[F.col(f.name).cast(f.dataType) for f in schemas.RESULTS.fields]))


def multiset_difference(live: DataFrame, copy: DataFrame) -> DataFrame:
    """One row ``(missing, extra)`` comparing two tables as multisets.

    ``missing`` counts live rows without a matching copy row and ``extra``
    copy rows without a live row, with multiplicity; NULL equals NULL. Both
    directions come from one aggregation over the tagged union, so each
    side is shuffled once.
    """
    cols = live.columns
    tagged = (live.select(*cols).withColumn("__w", F.lit(1))
              .unionByName(copy.select(*cols).withColumn("__w", F.lit(-1))))
    net = tagged.groupBy(*cols).agg(F.sum("__w").alias("__d"))
    return net.agg(
        F.coalesce(F.sum(F.when(F.col("__d") > 0, F.col("__d"))), F.lit(0)).cast("long").alias("missing"),
        F.coalesce(F.sum(F.when(F.col("__d") < 0, -F.col("__d"))), F.lit(0)).cast("long").alias("extra"))


def compact_history(spark: SparkSession, path: str, staging: str, buckets: int = 8,
                    months: list | None = None) -> None:
    """Rewrite history partitions into a few files each.

    Every append adds small files per run and partition; compaction stages
    the chosen partitions (all, or only ``months``) and swaps them in with
    dynamic partition overwrite, leaving other partitions untouched. Rows of
    one partition are spread over ``buckets`` tasks by a hash of the run id,
    so a partition holding most of the history is not written by one task.
    Rows are never changed, dropped or merged.
    """
    stored = read_stored(spark, path)
    if months is not None:
        stored = stored.where(F.col("run_month").isin(list(months)))
    bucket = F.pmod(F.xxhash64("run_id"), F.lit(buckets))
    (stored.repartition(*[F.col(c) for c in PARTITION_COLUMNS], bucket)
     .write.mode("overwrite").partitionBy(*PARTITION_COLUMNS).parquet(staging))
    (read_stored(spark, staging).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITION_COLUMNS).parquet(path))
