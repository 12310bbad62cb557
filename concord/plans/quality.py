"""Data-quality jobs over the warehouse's landing, prep and serve layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.operators import layers as L
from concord.operators import quality as Q
from concord.session import run_folder
from concord.sources.tables import read_table

LANDING_HEADER_COLUMNS = ["order_id", "customer_id", "order_date", "status"]
LANDING_ITEM_COLUMNS = ["order_id", "item_id", "material_id", "quantity", "net_value"]


def _landing(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return (L.landing_headers(read_table(spark, folder, "wh_headers")),
            L.landing_items(read_table(spark, folder, "wh_items")))


def dq_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of every landing column with pass or fail."""
    vbak, vbap = _landing(spark, folder)
    return (Q.null_counts(vbak, "landing_vbak", LANDING_HEADER_COLUMNS)
            .unionByName(Q.null_counts(vbap, "landing_vbap", LANDING_ITEM_COLUMNS)))


def dq_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Landing header order numbers held by more than one row."""
    vbak, _ = _landing(spark, folder)
    return Q.unique_violations(vbak, "order_id")


def dq_composite_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Landing item keys (order, line) held by more than one row."""
    _, vbap = _landing(spark, folder)
    return Q.composite_unique_violations(vbap, ["order_id", "item_id"])


def dq_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Landing item rows whose order number has no landing header."""
    vbak, vbap = _landing(spark, folder)
    return Q.relationship_violations(vbap, "order_id", vbak, "order_id")


def _forbidden(prep: DataFrame, serve: DataFrame) -> tuple[DataFrame, DataFrame]:
    p = Q.forbidden_rows(prep, F.col("status") == "cancelled").select(
        F.lit("prep_sales_orders").alias("model"), "order_id", "item_id")
    s = Q.forbidden_rows(serve, F.col("order_status") == "cancelled").select(
        F.lit("serve_sales_orders").alias("model"),
        F.col("sales_order_id").alias("order_id"), F.col("line_item_number").alias("item_id"))
    return p, s


def dq_forbidden_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Cancelled order lines that leaked into prep or serve."""
    vbak, vbap = _landing(spark, folder)
    prep = L.prep_sales_orders(vbak, vbap)
    p, s = _forbidden(prep, L.serve_sales_orders(prep))
    return p.unionByName(s)


def declared_assertions(layers: L.Layers) -> list[Q.Assertion]:
    """The nineteen assertions declared on the sales layers."""
    vbak, vbap = layers.landing_vbak, layers.landing_vbap
    prep, serve, revenue = layers.prep_sales_orders, layers.serve_sales_orders, layers.serve_monthly_revenue
    out = [Q.not_null_assertion("landing_vbak", vbak, c) for c in LANDING_HEADER_COLUMNS]
    out += [Q.not_null_assertion("landing_vbap", vbap, c) for c in LANDING_ITEM_COLUMNS]
    out.append(Q.not_null_assertion("prep_sales_orders", prep, "order_id"))
    out += [Q.not_null_assertion("serve_sales_orders", serve, c) for c in ("sales_order_id", "order_status")]
    out += [Q.not_null_assertion("serve_monthly_revenue", revenue, c) for c in ("customer_id", "revenue_month")]
    out.append(Q.Assertion("landing_vbak", "unique", "order_id", vbak, Q.unique_violations(vbak, "order_id")))
    out.append(Q.Assertion("landing_vbap", "relationships", "order_id", vbap,
                           Q.relationship_violations(vbap, "order_id", vbak, "order_id")))
    out.append(Q.Assertion("landing_vbap", "composite_unique", "order_id,item_id", vbap,
                           Q.composite_unique_violations(vbap, ["order_id", "item_id"])))
    p, s = _forbidden(prep, serve)
    out.append(Q.Assertion("prep_sales_orders", "forbidden_rows", None, prep, p))
    out.append(Q.Assertion("serve_sales_orders", "forbidden_rows", None, serve, s))
    return out


def dq_suite(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Run the declared assertions over freshly built layers.

    Stores every assertion's violating rows under ``output`` (a fresh folder
    by default; passing assertions store none), then the summary counted from
    them. Returns the stored summary.
    """
    base = output or run_folder(spark, "dq")
    layers = L.build_layers(spark, read_table(spark, folder, "wh_headers"),
                            read_table(spark, folder, "wh_items"), f"{base}/warehouse")
    summary = Q.store_violations(spark, declared_assertions(layers), f"{base}/violations")
    summary.write.mode("overwrite").parquet(f"{base}/summary")
    return spark.read.parquet(f"{base}/summary")


# Reference SQL (DuckDB) for the assertions above, over the tables
# registered as views under their names.

DQ_NOT_NULL_SQL = """
SELECT table_name, column_name, null_rows, CASE WHEN null_rows = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (
  SELECT 'landing_vbak' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_rows FROM wh_headers
  UNION ALL SELECT 'landing_vbak', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM wh_headers
  UNION ALL SELECT 'landing_vbak', 'order_date', count(*) FILTER (WHERE order_date IS NULL) FROM wh_headers
  UNION ALL SELECT 'landing_vbak', 'status', count(*) FILTER (WHERE status IS NULL) FROM wh_headers
  UNION ALL SELECT 'landing_vbap', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM wh_items
  UNION ALL SELECT 'landing_vbap', 'item_id', count(*) FILTER (WHERE item_id IS NULL) FROM wh_items
  UNION ALL SELECT 'landing_vbap', 'material_id', count(*) FILTER (WHERE material_id IS NULL) FROM wh_items
  UNION ALL SELECT 'landing_vbap', 'quantity', count(*) FILTER (WHERE quantity IS NULL) FROM wh_items
  UNION ALL SELECT 'landing_vbap', 'net_value', count(*) FILTER (WHERE net_value IS NULL) FROM wh_items
) c
"""

DQ_UNIQUE_SQL = """
SELECT order_id, count(*) AS n_records FROM wh_headers WHERE order_id IS NOT NULL
GROUP BY order_id HAVING count(*) > 1
"""

DQ_COMPOSITE_UNIQUE_SQL = """
SELECT order_id, item_id, count(*) AS row_count FROM wh_items GROUP BY order_id, item_id HAVING count(*) > 1
"""

DQ_RELATIONSHIPS_SQL = """
SELECT order_id, item_id, material_id, quantity, net_value FROM wh_items i
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_headers h WHERE h.order_id = i.order_id)
"""

_PREP = """SELECT h.order_id, h.status, i.item_id FROM wh_headers h JOIN wh_items i ON h.order_id = i.order_id
           WHERE h.status IS NOT NULL AND h.status NOT IN ('cancelled', 'in_process')"""

DQ_FORBIDDEN_ROWS_SQL = f"""
WITH prep AS ({_PREP})
SELECT 'prep_sales_orders' AS model, order_id, item_id FROM prep WHERE status = 'cancelled'
UNION ALL
SELECT 'serve_sales_orders', order_id, item_id FROM prep WHERE status = 'cancelled'
"""

DQ_SUITE_SQL = f"""
WITH prep AS ({_PREP}),
rev AS (SELECT h.customer_id, CAST(date_trunc('month', h.order_date) AS DATE) AS revenue_month
        FROM wh_headers h JOIN wh_items i ON h.order_id = i.order_id
        WHERE h.status IS NOT NULL AND h.status NOT IN ('cancelled', 'in_process')
        GROUP BY 1, 2),
f AS (
  SELECT 'landing_vbak' AS table_name, 'not_null' AS test, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS failures FROM wh_headers
  UNION ALL SELECT 'landing_vbak', 'not_null', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM wh_headers
  UNION ALL SELECT 'landing_vbak', 'not_null', 'order_date', count(*) FILTER (WHERE order_date IS NULL) FROM wh_headers
  UNION ALL SELECT 'landing_vbak', 'not_null', 'status', count(*) FILTER (WHERE status IS NULL) FROM wh_headers
  UNION ALL SELECT 'landing_vbap', 'not_null', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM wh_items
  UNION ALL SELECT 'landing_vbap', 'not_null', 'item_id', count(*) FILTER (WHERE item_id IS NULL) FROM wh_items
  UNION ALL SELECT 'landing_vbap', 'not_null', 'material_id', count(*) FILTER (WHERE material_id IS NULL) FROM wh_items
  UNION ALL SELECT 'landing_vbap', 'not_null', 'quantity', count(*) FILTER (WHERE quantity IS NULL) FROM wh_items
  UNION ALL SELECT 'landing_vbap', 'not_null', 'net_value', count(*) FILTER (WHERE net_value IS NULL) FROM wh_items
  UNION ALL SELECT 'prep_sales_orders', 'not_null', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM prep
  UNION ALL SELECT 'serve_sales_orders', 'not_null', 'sales_order_id', count(*) FILTER (WHERE order_id IS NULL) FROM prep
  UNION ALL SELECT 'serve_sales_orders', 'not_null', 'order_status', count(*) FILTER (WHERE status IS NULL) FROM prep
  UNION ALL SELECT 'serve_monthly_revenue', 'not_null', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM rev
  UNION ALL SELECT 'serve_monthly_revenue', 'not_null', 'revenue_month', count(*) FILTER (WHERE revenue_month IS NULL) FROM rev
  UNION ALL SELECT 'landing_vbak', 'unique', 'order_id', (SELECT count(*) FROM ({DQ_UNIQUE_SQL}) u)
  UNION ALL SELECT 'landing_vbap', 'relationships', 'order_id', (SELECT count(*) FROM ({DQ_RELATIONSHIPS_SQL}) r)
  UNION ALL SELECT 'landing_vbap', 'composite_unique', 'order_id,item_id', (SELECT count(*) FROM ({DQ_COMPOSITE_UNIQUE_SQL}) c)
  UNION ALL SELECT 'prep_sales_orders', 'forbidden_rows', NULL, count(*) FILTER (WHERE status = 'cancelled') FROM prep
  UNION ALL SELECT 'serve_sales_orders', 'forbidden_rows', NULL, count(*) FILTER (WHERE status = 'cancelled') FROM prep)
SELECT table_name, test, column_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM f
"""
