"""Load monitoring: lines, orders and net value per load day as loads arrive.

Each micro-batch contributes per-day partial aggregates (rows and the exact
net-value sum) and the distinct (load day, order) pairs it saw, written to a
folder named by the batch id with overwrite, so a replayed batch replaces
itself. Day totals are the sums of the contributions, and distinct orders
count over the pairs, so rows that arrive late still land in their own load
day and nothing is dropped as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord import schemas

FILES_PER_BATCH = 100


def _contribute(out: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        dated = batch.withColumn("load_day", F.to_date("loaded_at"))
        (dated.groupBy("load_day")
         .agg(F.count(F.lit(1)).alias("rows"), F.sum("net_value").alias("net_value"))
         .write.mode("overwrite").parquet(f"{out}/totals/batch={batch_id}"))
        (dated.where(F.col("order_id").isNotNull()).select("load_day", "order_id").distinct()
         .write.mode("overwrite").parquet(f"{out}/orders/batch={batch_id}"))
    return handle


def start_monitor(spark: SparkSession, source: str, out: str, checkpoint: str,
                  glob: str = "*.parquet", files_per_batch: int = FILES_PER_BATCH,
                  available_now: bool = True, processing_time: str | None = None):
    """Start the monitor over item files arriving in ``source``; returns the query."""
    items = (spark.readStream.schema(schemas.WH_ITEMS)
             .option("pathGlobFilter", glob)
             .option("maxFilesPerTrigger", files_per_batch)
             .parquet(source))
    writer = items.writeStream.foreachBatch(_contribute(out)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def daily_totals(spark: SparkSession, out: str) -> DataFrame:
    """Current per-day totals from every committed batch's contribution."""
    totals = (spark.read.parquet(f"{out}/totals").groupBy("load_day")
              .agg(F.sum("rows").cast("long").alias("rows"),
                   F.sum("net_value").cast("decimal(25,2)").alias("net_value")))
    orders = (spark.read.parquet(f"{out}/orders").groupBy("load_day")
              .agg(F.count_distinct("order_id").alias("orders")))
    return totals.join(orders, "load_day", "left").select(
        "load_day", "rows", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"), "net_value")
