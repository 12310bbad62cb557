"""Jobs that find where the warehouse departs from the ERP extract order by order, and mend it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.operators import layers as L
from concord.operators import repair as R
from concord.plans.reconciliation import ITEM_VALUES, PREP_SALES_ORDERS_SQL, SERVE_MONTHLY_REVENUE_SQL
from concord.session import run_folder
from concord.sources.tables import read_table, table_path

COPIES = {"wh_headers": "erp_headers", "wh_items": "erp_items"}
REVENUE = ["total_net_value", "order_count", "item_count"]


def warehouse_repair(spark: SparkSession, folder: str, warehouse: str | None = None, output: str | None = None,
                     repaired_at: dt.datetime | None = None) -> DataFrame:
    """Reload the orders in which the warehouse's copies differ from the extract; one row per order and table.

    ``warehouse`` holds the copies and defaults to ``folder``. They are left as they
    are: the repaired tables are written to ``output``, a new folder, and compared
    with the extract before the job ends. Readers move on to that folder afterwards,
    so a repair that fails changes nothing. Reloaded rows carry the repair time (now,
    if not given), all others keep their load time.
    """
    output = output or run_folder(spark, "repaired")
    loaded_at = F.lit(repaired_at or dt.datetime.now(dt.UTC).replace(tzinfo=None)).cast("timestamp_ntz")
    found = []
    for name, extract in COPIES.items():
        source, target = read_table(spark, folder, extract), read_table(spark, warehouse or folder, name)
        orders = R.stored(R.differing_keys(source, target, "order_id"), f"{output}/orders/{name}")
        repaired = R.stored(R.reloaded(source, target, orders, "order_id", loaded_at=loaded_at), table_path(output, name))
        if not R.differing_keys(source, repaired, "order_id").isEmpty():
            raise RuntimeError(f"{output}: the repaired {name} still differ from the extract")
        found.append(orders.select(F.lit(name).alias("table_name"), "order_id", "action", "removed_rows", "loaded_rows"))
    return found[0].unionAll(found[1])


def range_digests(spark: SparkSession, folder: str, width: int = 10, output: str | None = None) -> DataFrame:
    """Digests of both sides' headers and items per range of order numbers, and the orders that differ in each."""
    output = output or run_folder(spark, "digests")
    found = [
        R.range_digests(read_table(spark, folder, extract), read_table(spark, folder, name), "order_id", width,
                        f"{output}/{name}").select(F.lit(name.removeprefix("wh_")).alias("content"), "*")
        for name, extract in COPIES.items()]
    return found[0].unionAll(found[1])


def difference_sketch(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The orders that ``warehouse_repair`` would reload, found by exchanging summaries as large as the differences."""
    output = output or run_folder(spark, "sketches")
    found = [
        R.sketched_differences(read_table(spark, folder, extract), read_table(spark, folder, name), "order_id",
                               f"{output}/{name}").select(F.lit(name).alias("table_name"), "*")
        for name, extract in COPIES.items()]
    return found[0].unionAll(found[1])


def double_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse lines under numbers that the extract doesn't have, with the line that each repeats."""
    return R.copied_lines(read_table(spark, folder, "erp_items"), read_table(spark, folder, "wh_items"),
                          "order_id", "item_id", ITEM_VALUES).drop("material_id", "quantity")


def serve_refresh(spark: SparkSession, folder: str, serve: str | None = None, output: str | None = None) -> DataFrame:
    """Bring the stored serve tables level with the warehouse; one row per customer and month whose revenue changes.

    ``serve`` holds the stored tables and defaults to ``folder``. Lines of orders that
    are still right are kept, the others come from the warehouse. Both refreshed
    tables are written to ``output``, a new folder; revenue is rolled up from the
    refreshed lines.
    """
    output = output or run_folder(spark, "serve")
    stored = read_table(spark, serve or folder, "wh_serve_orders")
    fresh = L.serve_sales_orders(L.prep_sales_orders(
        L.landing_headers(read_table(spark, folder, "wh_headers")), L.landing_items(read_table(spark, folder, "wh_items"))))
    fresh = fresh.select(*stored.columns)
    stale = R.stored(R.differing_keys(fresh, stored, "sales_order_id"), f"{output}/orders")
    orders = R.stored(R.reloaded(fresh, stored, stale, "sales_order_id"), table_path(output, "wh_serve_orders"))
    money = F.col("total_net_value").cast("decimal(25,2)")
    revenue = R.stored(L.monthly_revenue(orders, order="sales_order_id").withColumn("total_net_value", money),
                       table_path(output, "wh_serve_revenue"))
    keys = ["customer_id", "revenue_month"]
    before = read_table(spark, serve or folder, "wh_serve_revenue").groupBy(*keys) \
        .agg(*[F.sum(c).alias(c) for c in REVENUE]).withColumn("total_net_value", money)
    # A row of either side at most for each group, brought together without a join on a nullable customer.
    sides = before.select(*keys, F.struct(*REVENUE).alias("old"), F.lit(None).alias("new")) \
        .unionByName(revenue.select(*keys, F.lit(None).alias("old"), F.struct(*REVENUE).alias("new"))) \
        .groupBy(*keys).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    action = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return sides.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        *keys, action.alias("action"), *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in REVENUE for side in ("old", "new")])


def _differing_sql(source: str, target: str, columns: str) -> str:
    return f"""
  SELECT '{target}' AS table_name, order_id, sum(t)::BIGINT AS removed_rows, sum(s)::BIGINT AS loaded_rows
  FROM (SELECT {columns}, sum(s) AS s, sum(t) AS t
        FROM (SELECT {columns}, 1 AS s, 0 AS t FROM {source} UNION ALL SELECT {columns}, 0, 1 FROM {target})
        GROUP BY ALL)
  GROUP BY order_id HAVING bool_or(s <> t)"""


DIFFERING_ORDERS_SQL = _differing_sql("erp_headers", "wh_headers", "order_id, customer_id, order_date, status") \
    + " UNION ALL " + _differing_sql("erp_items", "wh_items", "order_id, item_id, material_id, quantity, net_value")

WAREHOUSE_REPAIR_SQL = f"""
SELECT table_name, order_id,
       CASE WHEN removed_rows = 0 THEN 'load' WHEN loaded_rows = 0 THEN 'remove' ELSE 'replace' END AS action,
       removed_rows, loaded_rows
FROM ({DIFFERING_ORDERS_SQL})
"""

DIFFERENCE_SKETCH_SQL = f"SELECT table_name, order_id, action FROM ({WAREHOUSE_REPAIR_SQL})"

# The digests themselves are left out; ``same`` says whether they are equal.
RANGE_DIGESTS_SQL = f"""
WITH ranges AS (
  SELECT content, order_id // 10 AS range_no, sum(s)::BIGINT AS source_rows, sum(t)::BIGINT AS target_rows
  FROM (SELECT 'headers' AS content, order_id, 1 AS s, 0 AS t FROM erp_headers
        UNION ALL SELECT 'headers', order_id, 0, 1 FROM wh_headers
        UNION ALL SELECT 'items', order_id, 1, 0 FROM erp_items UNION ALL SELECT 'items', order_id, 0, 1 FROM wh_items)
  GROUP BY ALL),
orders AS (
  SELECT replace(table_name, 'wh_', '') AS content, order_id // 10 AS range_no, count(*) AS n
  FROM ({DIFFERING_ORDERS_SQL}) GROUP BY ALL)
SELECT r.*, o.n IS NULL AS same, coalesce(o.n, 0) AS differing_orders
FROM ranges r LEFT JOIN orders o ON r.content = o.content AND r.range_no = o.range_no
"""

DOUBLE_LOADS_SQL = """
WITH extra AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, material_id, quantity, net_value ORDER BY item_id) AS n
  FROM wh_items WHERE (order_id, item_id) NOT IN (SELECT (order_id, item_id) FROM erp_items)),
given AS (SELECT *, (order_id, item_id) IN (SELECT (order_id, item_id) FROM wh_items) AS held FROM erp_items),
partner AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, material_id, quantity, net_value, held ORDER BY item_id) AS n
  FROM given),
renumbered AS (
  SELECT e.order_id, e.item_id, p.item_id AS source_item_id, e.net_value, e.material_id, e.quantity, e.n
  FROM extra e LEFT JOIN partner p ON NOT p.held AND e.order_id = p.order_id AND e.n = p.n
   AND e.material_id IS NOT DISTINCT FROM p.material_id AND e.quantity IS NOT DISTINCT FROM p.quantity
   AND e.net_value IS NOT DISTINCT FROM p.net_value),
rest AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, material_id, quantity, net_value ORDER BY item_id) AS m
  FROM renumbered WHERE source_item_id IS NULL)
SELECT order_id, item_id, source_item_id, 'renumbered' AS kind, net_value
FROM renumbered WHERE source_item_id IS NOT NULL
UNION ALL
SELECT r.order_id, r.item_id, p.item_id, CASE WHEN p.item_id IS NULL THEN 'unmatched' ELSE 'second_load' END, r.net_value
FROM rest r LEFT JOIN partner p ON p.held AND r.order_id = p.order_id AND r.m = p.n
 AND r.material_id IS NOT DISTINCT FROM p.material_id AND r.quantity IS NOT DISTINCT FROM p.quantity
 AND r.net_value IS NOT DISTINCT FROM p.net_value
"""

SERVE_REFRESH_SQL = f"""
WITH prep AS ({PREP_SALES_ORDERS_SQL}), fresh AS ({SERVE_MONTHLY_REVENUE_SQL}),
stored AS (
  SELECT customer_id, revenue_month, sum(total_net_value)::DECIMAL(25,2) AS total_net_value,
         sum(order_count)::BIGINT AS order_count, sum(item_count)::BIGINT AS item_count
  FROM wh_serve_revenue GROUP BY ALL)
SELECT coalesce(s.customer_id, f.customer_id) AS customer_id, coalesce(s.revenue_month, f.revenue_month) AS revenue_month,
       CASE WHEN s.item_count IS NULL THEN 'insert' WHEN f.item_count IS NULL THEN 'delete' ELSE 'update' END AS action,
       s.total_net_value AS old_total_net_value, f.total_net_value AS new_total_net_value,
       s.order_count AS old_order_count, f.order_count AS new_order_count,
       s.item_count AS old_item_count, f.item_count AS new_item_count
FROM stored s FULL JOIN fresh f
  ON s.customer_id IS NOT DISTINCT FROM f.customer_id AND s.revenue_month = f.revenue_month
WHERE s.total_net_value IS DISTINCT FROM f.total_net_value OR s.order_count IS DISTINCT FROM f.order_count
   OR s.item_count IS DISTINCT FROM f.item_count
"""
