"""Jobs that explain differences between the ERP extract, the warehouse and its stored models."""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.functions.filters import Lookup
from concord.operators import divergence as D
from concord.operators import layers as L
from concord.operators import reconcile as R
from concord.operators.slices import explaining_slices
from concord.plans.reconciliation import PREP_SALES_ORDERS_SQL, RECON_POPULATION_SQL, keyed_row_match
from concord.sources.tables import read_table


def _populations(headers: DataFrame) -> dict:
    """The order-line populations that are watched, with lookups into one side's headers."""
    second_half = {"status": ("!=", "cancelled"), "order_date": (">=", dt.date(2026, 7, 1))}
    return {
        "credits": {"net_value": ("<", 0)},
        "completed": {"order_id": ("in", Lookup(headers, "order_id", {"status": "completed"}))},
        "hot_second_half": {"material_id": "MAT000417",
                            "order_id": ("in", Lookup(headers, "order_id", second_half))},
    }


def filtered_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and net-value aggregates of the watched populations, ERP extract against warehouse."""
    source, target = (_populations(read_table(spark, folder, name)) for name in ("erp_headers", "wh_headers"))
    return D.population_profiles(
        read_table(spark, folder, "erp_items"), read_table(spark, folder, "wh_items"), "net_value",
        {name: (source[name], target[name]) for name in source})


def stale_serve_check(spark: SparkSession, folder: str) -> DataFrame:
    """The stored serve tables against a fresh build from prep, per model and month; writes nothing."""
    headers = L.landing_headers(read_table(spark, folder, "wh_headers"))
    items = L.landing_items(read_table(spark, folder, "wh_items"))
    orders = L.serve_sales_orders(L.prep_sales_orders(headers, items))
    money = F.col("total_net_value").cast(D.MONEY).alias("total_net_value")
    keys, counts = ["revenue_month", "customer_id"], ["order_count", "item_count"]
    revenue = L.monthly_revenue_from_parts(headers, items).select(*keys, money, *counts)
    stored = read_table(spark, folder, "wh_serve_revenue").groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in ["total_net_value", *counts]]).select(*keys, money, *counts)
    return D.stale_rows("serve_sales_orders", read_table(spark, folder, "wh_serve_orders"), orders, "order_date") \
        .unionAll(D.stale_rows("serve_monthly_revenue", stored, revenue, "revenue_month"))


def rule_change_preview(spark: SparkSession, folder: str, before: Sequence[str] = L.HEALTHY_EXCLUSIONS,
                        after: Sequence[str] = L.SHIPPED_EXCLUSIONS) -> DataFrame:
    """What prep would hold per month if it excluded the statuses ``after`` instead of ``before``."""
    return D.rule_change(read_table(spark, folder, "wh_headers"), read_table(spark, folder, "wh_items"), before, after)


def divergence_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's first cause of a difference between source population and prep, summed per cause."""
    population = R.recon_population(read_table(spark, folder, "erp_items"), read_table(spark, folder, "erp_headers"))
    return D.divergence_causes(population, read_table(spark, folder, "wh_headers"), read_table(spark, folder, "wh_items"))


def divergence_slices(spark: SparkSession, folder: str) -> DataFrame:
    """The customers, materials, months and statuses, alone or together, in which prep lacks most source lines."""
    headers = read_table(spark, folder, "erp_headers").select(
        "order_id", "customer_id", F.trunc("order_date", "month").alias("month"), "status")
    lines = keyed_row_match(spark, folder).join(headers, "order_id")
    return explaining_slices(lines, ["customer_id", "material_id", "month", "status"])


FILTERED_AGGREGATES_SQL = """
WITH lines AS (
  SELECT 's' AS side, i.net_value, i.material_id,
         i.order_id IN (SELECT order_id FROM erp_headers WHERE status = 'completed') AS completed,
         i.order_id IN (SELECT order_id FROM erp_headers
                        WHERE status <> 'cancelled' AND order_date >= DATE '2026-07-01') AS late
  FROM erp_items i
  UNION ALL
  SELECT 't', i.net_value, i.material_id,
         i.order_id IN (SELECT order_id FROM wh_headers WHERE status = 'completed'),
         i.order_id IN (SELECT order_id FROM wh_headers
                        WHERE status <> 'cancelled' AND order_date >= DATE '2026-07-01')
  FROM wh_items i),
picked AS (
  SELECT 'credits' AS population, side, net_value FROM lines WHERE net_value < 0
  UNION ALL SELECT 'completed', side, net_value FROM lines WHERE completed
  UNION ALL SELECT 'hot_second_half', side, net_value FROM lines WHERE late AND material_id = 'MAT000417'),
names AS (SELECT unnest(['credits', 'completed', 'hot_second_half']) AS population),
functions AS (SELECT unnest(['row_count', 'count', 'sum', 'avg', 'min', 'max']) AS function),
figures AS (
  SELECT n.population, f.function, s.side, coalesce(CASE f.function
           WHEN 'row_count' THEN count(p.side)::DOUBLE WHEN 'count' THEN count(p.net_value)::DOUBLE
           WHEN 'sum' THEN sum(p.net_value)::DOUBLE WHEN 'avg' THEN sum(p.net_value)::DOUBLE / count(p.net_value)
           WHEN 'min' THEN min(p.net_value)::DOUBLE ELSE max(p.net_value)::DOUBLE END, 0) AS value
  FROM names n CROSS JOIN functions f CROSS JOIN (SELECT unnest(['s', 't']) AS side) s
  LEFT JOIN picked p ON p.population = n.population AND p.side = s.side
  GROUP BY n.population, f.function, s.side)
SELECT a.population, a.function, a.value AS source_value, b.value AS target_value,
       CASE WHEN a.value = 0 THEN CASE WHEN b.value = 0 THEN 0.0 ELSE 100.0 END
            ELSE abs(b.value - a.value) / abs(a.value) * 100 END AS diff_pct
FROM figures a JOIN figures b ON a.population = b.population AND a.function = b.function
WHERE a.side = 's' AND b.side = 't'
"""

# Equal rows are numbered on both sides; a number without a partner is a missing or an extra row.
STALE_SERVE_CHECK_SQL = f"""
WITH prep AS ({PREP_SALES_ORDERS_SQL}),
fresh AS (
  SELECT 'serve_sales_orders' AS model, date_trunc('month', order_date)::DATE AS month,
         row(order_id, customer_id, order_date, status, is_incomplete, item_id, material_id, quantity,
             net_value)::VARCHAR AS line FROM prep
  UNION ALL
  SELECT 'serve_monthly_revenue', date_trunc('month', order_date)::DATE,
         row(customer_id, sum(net_value)::DECIMAL(25,2), count(DISTINCT order_id), count(*))::VARCHAR
  FROM prep GROUP BY customer_id, date_trunc('month', order_date)),
stored AS (
  SELECT 'serve_sales_orders' AS model, date_trunc('month', order_date)::DATE AS month,
         row(sales_order_id, customer_id, order_date, order_status, is_incomplete, line_item_number, product_id,
             quantity, net_value)::VARCHAR AS line FROM wh_serve_orders
  UNION ALL
  SELECT 'serve_monthly_revenue', revenue_month,
         row(customer_id, sum(total_net_value)::DECIMAL(25,2), sum(order_count)::BIGINT,
             sum(item_count)::BIGINT)::VARCHAR
  FROM wh_serve_revenue GROUP BY revenue_month, customer_id),
f AS (SELECT *, row_number() OVER (PARTITION BY model, month, line) AS n FROM fresh),
s AS (SELECT *, row_number() OVER (PARTITION BY model, month, line) AS n FROM stored)
SELECT coalesce(s.model, f.model) AS model, coalesce(s.month, f.month) AS month, count(s.n) AS stored_rows,
       count(f.n) AS fresh_rows, count(*) - count(s.n) AS missing_rows, count(*) - count(f.n) AS extra_rows,
       count(*) > count(s.n) OR count(*) > count(f.n) AS stale
FROM s FULL JOIN f ON s.model = f.model AND s.month = f.month AND s.line = f.line AND s.n = f.n
GROUP BY ALL
"""

RULE_CHANGE_PREVIEW_SQL = """
WITH lines AS (
  SELECT date_trunc('month', h.order_date)::DATE AS month, h.customer_id, h.order_id, i.net_value,
         h.status <> 'in_process' AS still
  FROM wh_headers h JOIN wh_items i ON h.order_id = i.order_id WHERE h.status <> 'cancelled')
SELECT month, count(*) AS lines_before, count(*) FILTER (WHERE still) AS lines_after,
       count(DISTINCT order_id) AS orders_before, count(DISTINCT order_id) FILTER (WHERE still) AS orders_after,
       coalesce(sum(net_value), 0)::DECIMAL(25,2) AS net_value_before,
       coalesce(sum(net_value) FILTER (WHERE still), 0)::DECIMAL(25,2) AS net_value_after,
       count(DISTINCT customer_id) - count(DISTINCT customer_id) FILTER (WHERE still) AS customers_lost,
       0::BIGINT AS customers_gained
FROM lines GROUP BY month
"""

DIVERGENCE_CAUSES_SQL = f"""
WITH source AS ({RECON_POPULATION_SQL}), target AS ({PREP_SALES_ORDERS_SQL}),
s AS (SELECT order_id, count(*) AS n, coalesce(sum(net_value), 0) AS v,
             list_sort(list(row(item_id, material_id, quantity, net_value)::VARCHAR)) AS lines
      FROM source GROUP BY order_id),
t AS (SELECT order_id, count(*) AS n, coalesce(sum(net_value), 0) AS v,
             list_sort(list(row(item_id, material_id, quantity, net_value)::VARCHAR)) AS lines
      FROM target GROUP BY order_id),
h AS (SELECT order_id, count(*) FILTER (WHERE status NOT IN ('cancelled', 'in_process')) AS kept
      FROM wh_headers GROUP BY order_id),
judged AS (
  SELECT coalesce(s.n, 0) AS sn, coalesce(t.n, 0) AS tn, coalesce(s.v, 0) AS sv, coalesce(t.v, 0) AS tv,
         CASE WHEN s.n IS NULL THEN 'unexpected' WHEN h.kept IS NULL THEN 'header_missing'
              WHEN s.order_id NOT IN (SELECT order_id FROM wh_items) THEN 'items_missing'
              WHEN h.kept = 0 THEN 'excluded' WHEN h.kept > 1 THEN 'header_repeated'
              WHEN t.n > s.n THEN 'extra_lines' WHEN t.n < s.n THEN 'missing_lines'
              WHEN s.lines <> t.lines THEN 'changed' ELSE 'none' END AS cause
  FROM s FULL JOIN t ON s.order_id = t.order_id LEFT JOIN h ON h.order_id = coalesce(s.order_id, t.order_id))
SELECT cause, count(*) AS orders, sum(sn)::BIGINT AS source_rows, sum(tn)::BIGINT AS target_rows,
       sum(sv)::DECIMAL(25,2) AS source_net_value, sum(tv)::DECIMAL(25,2) AS target_net_value
FROM judged GROUP BY cause
"""
