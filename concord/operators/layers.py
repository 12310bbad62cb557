"""The warehouse's layered sales models: landing, prep and serve.

Landing is a typed one-to-one copy of the raw loaded tables, so any
divergence there is a load fault. Prep is the only layer with business rules:
headers with an excluded status are dropped and incomplete orders are kept
but marked. Serve renames prep for consumers and rolls it up to monthly
revenue; serve tables are stored physically, so they can go stale on their own.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from concord import schemas

# Header statuses the shipped prep model drops.
SHIPPED_EXCLUSIONS = ("cancelled", "in_process")
# Header statuses the documented rule drops (in-process orders stay).
HEALTHY_EXCLUSIONS = ("cancelled",)

# Renames from prep to serve_sales_orders.
SERVE_RENAMES = {
    "order_id": "sales_order_id",
    "status": "order_status",
    "item_id": "line_item_number",
    "material_id": "product_id",
}

PREP_COLUMNS = ["order_id", "customer_id", "order_date", "status", "is_incomplete",
                "item_id", "material_id", "quantity", "net_value"]


def landing_headers(raw_headers: DataFrame) -> DataFrame:
    """landing_vbak: the header columns, values unchanged, load metadata dropped."""
    return raw_headers.select(*[F.col(f.name).cast(f.dataType) for f in schemas.ERP_HEADERS.fields])


def landing_items(raw_items: DataFrame) -> DataFrame:
    """landing_vbap: the item columns, money as DECIMAL(15,2), load metadata dropped."""
    return raw_items.select(*[F.col(f.name).cast(f.dataType) for f in schemas.ERP_ITEMS.fields])


def kept_condition(excluded: Sequence[str] = SHIPPED_EXCLUSIONS) -> Column:
    """A header is kept when its status is set and not exactly one of ``excluded``.

    The comparison is exact, so 'Cancelled' or ' cancelled' are kept; a NULL
    status is dropped.
    """
    return F.col("status").isNotNull() & ~F.col("status").isin(list(excluded))


def kept_headers(headers: DataFrame, excluded: Sequence[str] = SHIPPED_EXCLUSIONS) -> DataFrame:
    """Headers that prep keeps (see ``kept_condition``)."""
    return headers.where(kept_condition(excluded))


def prep_sales_orders(headers: DataFrame, items: DataFrame,
                      excluded: Sequence[str] = SHIPPED_EXCLUSIONS) -> DataFrame:
    """Order-line prep: kept headers inner-joined to their items on ``order_id``.

    A header present twice doubles its lines; items without a kept header
    vanish. ``is_incomplete`` marks lines of incomplete orders.
    """
    h = kept_headers(headers, excluded).select("order_id", "customer_id", "order_date", "status")
    i = items.select("order_id", "item_id", "material_id", "quantity", "net_value")
    return (h.join(i, "order_id", "inner")
            .withColumn("is_incomplete", F.col("status") == F.lit("incomplete"))
            .select(*PREP_COLUMNS))


def serve_sales_orders(prep: DataFrame) -> DataFrame:
    """Prep with consumer-facing names."""
    return prep.withColumnsRenamed(SERVE_RENAMES)


def monthly_revenue(prep: DataFrame, customer: str = "customer_id", order: str = "order_id") -> DataFrame:
    """Revenue, distinct orders and lines per customer and calendar month.

    Spark aggregates partially before the shuffle, and the distinct order
    count is planned as a two-level aggregation keyed by the order, so a
    customer holding a large share of the lines does not land in one task.
    """
    return (prep.groupBy(F.col(customer).alias("customer_id"),
                         F.trunc("order_date", "month").alias("revenue_month"))
            .agg(F.sum("net_value").alias("total_net_value"),
                 F.count_distinct(F.col(order)).alias("order_count"),
                 F.count(F.lit(1)).alias("item_count")))


def monthly_revenue_from_parts(headers: DataFrame, items: DataFrame,
                               excluded: Sequence[str] = SHIPPED_EXCLUSIONS) -> DataFrame:
    """``monthly_revenue(prep_sales_orders(headers, items))`` without joining every line.

    Lines are first reduced to one row per order (exact value sum and line
    count, combined map-side), then joined to the kept headers. A header
    present twice still doubles its order's value and lines, and an order
    whose values are all NULL still contributes a NULL sum, so the result
    equals the roll-up of prep while the join moves one row per order.
    """
    per_order = items.groupBy("order_id").agg(
        F.sum("net_value").alias("order_value"), F.count(F.lit(1)).alias("order_lines"))
    h = kept_headers(headers, excluded).select("order_id", "customer_id", "order_date")
    joined = h.join(per_order, "order_id", "inner")
    return (joined.groupBy("customer_id", F.trunc("order_date", "month").alias("revenue_month"))
            .agg(F.sum("order_value").cast("decimal(25,2)").alias("total_net_value"),
                 F.count_distinct("order_id").alias("order_count"),
                 F.sum("order_lines").cast("long").alias("item_count")))


@dataclass(frozen=True)
class Layers:
    """The built layers; serve tables are read back from storage."""

    landing_vbak: DataFrame
    landing_vbap: DataFrame
    prep_sales_orders: DataFrame
    serve_sales_orders: DataFrame
    serve_monthly_revenue: DataFrame


def build_layers(spark: SparkSession, raw_headers: DataFrame, raw_items: DataFrame,
                 warehouse: str, excluded: Sequence[str] = SHIPPED_EXCLUSIONS) -> Layers:
    """Build all layers and store the serve tables under ``warehouse``.

    Landing and prep stay lazy views; the two serve tables are written with
    overwrite, so a rerun replaces them, and returned as fresh scans of what
    was stored.
    """
    vbak = landing_headers(raw_headers)
    vbap = landing_items(raw_items)
    prep = prep_sales_orders(vbak, vbap, excluded)
    vbak.createOrReplaceTempView("landing_vbak")
    vbap.createOrReplaceTempView("landing_vbap")
    prep.createOrReplaceTempView("prep_sales_orders")
    serve_path = f"{warehouse}/serve_sales_orders"
    revenue_path = f"{warehouse}/serve_monthly_revenue"
    serve_sales_orders(prep).write.mode("overwrite").parquet(serve_path)
    serve = spark.read.parquet(serve_path)
    # The roll-up reads the stored serve table, so the prep join runs once.
    monthly_revenue(serve, order="sales_order_id").write.mode("overwrite").parquet(revenue_path)
    return Layers(vbak, vbap, prep, serve, spark.read.parquet(revenue_path))
