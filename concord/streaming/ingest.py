"""Continuous, exactly-once ingestion of appended check-result files.

The stream tracks which files arrived (its checkpoint records every file it
has handed out, so a restart never re-lists a committed file). Each
micro-batch checks every new file's stored schema against the declared
history schema: files that fit are appended, files that do not are recorded
in a rejects table with the reason and never half-loaded. A batch is written
to a folder named by its batch id with overwrite, so a batch replayed after a
failure replaces its own output instead of adding it twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord import schemas
from concord.sources.tables import check_schema

# Files handed to one micro-batch at most; bounds the per-batch file list.
FILES_PER_BATCH = 100
# Fixed schema of a file listing; only ``path`` is read, so contents are never loaded.
_LISTING = "path string, modificationTime timestamp, length bigint, content binary"


def _ingest(spark: SparkSession, history: str, rejects: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        # The batch holds file paths only (bounded by FILES_PER_BATCH).
        paths = sorted(r.path for r in batch.select("path").collect())
        good, bad = [], []
        for p in paths:
            try:
                check_schema(spark, p, schemas.RESULTS)
                good.append(p)
            except ValueError as err:  # a schema that doesn't fit; other errors fail the batch, which is then retried
                bad.append((batch_id, p, str(err)))
        if good:
            (spark.read.schema(schemas.RESULTS).parquet(*good)
             .write.mode("overwrite").parquet(f"{history}/ingest_batch={batch_id}"))
        if bad:
            (spark.createDataFrame(bad, "batch_id long, path string, reason string")
             .write.mode("overwrite").parquet(f"{rejects}/ingest_batch={batch_id}"))
    return handle


def start_ingest(spark: SparkSession, source: str, history: str, checkpoint: str,
                 glob: str = "*.parquet", files_per_batch: int = FILES_PER_BATCH,
                 available_now: bool = True, processing_time: str | None = None):
    """Start the ingest stream from ``source`` (a folder or a pattern) into ``history``; returns the query.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps polling every ``processing_time``.
    """
    files = (spark.readStream.format("binaryFile").schema(_LISTING)
             .option("pathGlobFilter", glob)
             .option("maxFilesPerTrigger", files_per_batch)
             .load(source).select("path"))
    writer = (files.writeStream.foreachBatch(_ingest(spark, history, f"{checkpoint}_rejects"))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_ingested(spark: SparkSession, history: str) -> DataFrame:
    """The ingested history in its declared 16 columns."""
    return spark.read.parquet(history).select(*[F.col(f.name).cast(f.dataType) for f in schemas.RESULTS.fields])


def read_rejects(spark: SparkSession, checkpoint: str) -> DataFrame:
    return spark.read.parquet(f"{checkpoint}_rejects")
