"""Checks of past days, recomputed to refill a history that is lost or was wrong."""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from concord import schemas
from concord.operators import layers as L
from concord.operators import reconcile as R
from concord.operators import store
from concord.operators.relational import as_metric, at_time
from concord.plans.reconciliation import sales_checks
from concord.session import run_folder
from concord.sources.tables import read_table

MONTH_STARTS = tuple(dt.datetime(2026 + month // 12, month % 12 + 1, 1) for month in range(1, 13))


def _totals(rows: DataFrame, since: Column, times: Sequence[dt.datetime], name: str) -> DataFrame:
    """Count and, if there is one, net value of the rows from before each time.

    Rows are first summed by the first time that sees them, so that only one row for
    each time is copied to the later ones.
    """
    after = F.filter(F.array(*map(at_time, times)), lambda time: time > since)
    value = F.col("net_value") if "net_value" in rows.columns else F.lit(None).cast("decimal(15,2)")
    first = rows.select(after.alias("seen_at"), value.alias("value")).groupBy("seen_at").agg(
        F.count(F.lit(1)).alias("n"), F.sum("value").alias("value"))
    return first.select(F.explode("seen_at").alias("checked_at"), "n", "value").groupBy("checked_at").agg(
        as_metric(F.sum("n")).alias(f"{name}_rows"), as_metric(F.sum("value")).alias(f"{name}_value"))


def past_checks(erp_headers: DataFrame, erp_items: DataFrame, wh_headers: DataFrame, wh_items: DataFrame,
                policy: DataFrame, environment: str, times: Sequence[dt.datetime]) -> DataFrame:
    """The seven count and sum checks as they would have come out at each of ``times``.

    The extract has no load times, so its orders count from the day after their date; the
    warehouse's rows count once they are loaded. Orders unknown to the extract have no
    date and are left out on both sides. A line is in prep once it and its header are
    loaded. All times come from one pass over the rows.
    """
    def ordered(headers: DataFrame) -> DataFrame:
        return headers.groupBy("order_id").agg(F.min("order_date").cast("timestamp_ntz").alias("since"))

    known = erp_headers.select("order_id").distinct()
    heads, lines = (rows.join(known, "order_id", "left_semi") for rows in (wh_headers, wh_items))
    prep = L.kept_headers(heads).select("order_id", F.col("loaded_at").alias("header_at")).join(lines, "order_id")
    dated, loaded = F.col("since"), F.col("loaded_at")
    parts = [
        _totals(erp_headers, F.col("order_date").cast("timestamp_ntz"), times, "src_header"),
        _totals(erp_items.join(ordered(erp_headers), "order_id"), dated, times, "src_item"),
        _totals(erp_items.join(ordered(erp_headers.where("status <> 'cancelled'")), "order_id"), dated, times, "src_joined"),
        _totals(heads, loaded, times, "tgt_header"),
        _totals(lines, loaded, times, "tgt_item"),
        _totals(prep, F.greatest("header_at", "loaded_at"), times, "tgt_joined"),
    ]
    return R.checks_from_totals(parts, sales_checks(), policy, environment, times=times)


def check_backfill(spark: SparkSession, folder: str, environment: str = "dev",
                   times: Sequence[dt.datetime] = MONTH_STARTS, history: str | None = None) -> DataFrame:
    """Append one data-load run for each of ``times`` to the history and return these runs as stored.

    A run's id follows from its environment and time, so a second backfill adds
    nothing. An unknown environment fails before anything is appended.
    """
    base = run_folder(spark, "backfill")
    history = history or f"{base}/results_history"
    checks = past_checks(*(read_table(spark, folder, name) for name in (
        "erp_headers", "erp_items", "wh_headers", "wh_items", "env_policy")), environment, times)
    run_ids = [f"backfill-{environment}-{time:%Y-%m-%dT%H:%M:%S}" for time in times]
    run_id = F.concat(F.lit(f"backfill-{environment}-"), F.date_format("checked_at", "yyyy-MM-dd'T'HH:mm:ss"))
    # Stored first: a failing check then leaves the history as it was.
    store.history_rows(checks, run_id, "data_load", F.col("checked_at")).write.parquet(f"{base}/checks")
    store.append_results(spark, spark.read.parquet(f"{base}/checks"), history, run_ids=run_ids)
    return store.read_history(spark, history).where(F.col("run_id").isin(run_ids)).select(*schemas.RESULT_COLUMNS[:12])


CHECK_BACKFILL_SQL = """
WITH days AS (SELECT unnest(generate_series(TIMESTAMP '2026-02-01', TIMESTAMP '2027-01-01', INTERVAL 1 MONTH)) AS d),
eh AS (SELECT d, h.* FROM days JOIN erp_headers h ON h.order_date < d),
ei AS (SELECT days.d, i.* FROM days, erp_items i WHERE (days.d, i.order_id) IN (SELECT (d, order_id) FROM eh)),
wh AS (SELECT d, h.* FROM days JOIN wh_headers h ON h.loaded_at < d WHERE order_id IN (SELECT order_id FROM erp_headers)),
wi AS (SELECT d, i.* FROM days JOIN wh_items i ON i.loaded_at < d WHERE order_id IN (SELECT order_id FROM erp_headers)),
pop AS (SELECT * FROM ei WHERE (d, order_id) IN (SELECT (d, order_id) FROM eh WHERE status <> 'cancelled')),
prep AS (SELECT wi.d, wi.net_value FROM wi JOIN wh ON wi.d = wh.d AND wi.order_id = wh.order_id
         WHERE wh.status NOT IN ('cancelled', 'in_process')),
sides AS (
  SELECT 'vbak -> landing_vbak' AS pair, 's' AS side, d, 0 AS net_value FROM eh
  UNION ALL SELECT 'vbak -> landing_vbak', 't', d, 0 FROM wh
  UNION ALL SELECT 'vbap -> landing_vbap', 's', d, net_value FROM ei
  UNION ALL SELECT 'vbap -> landing_vbap', 't', d, net_value FROM wi
  UNION ALL SELECT 'vbap (excl. cancelled) -> ' || model, 's', d, net_value
            FROM pop, (VALUES ('prep_sales_orders'), ('serve_sales_orders')) m(model)
  UNION ALL SELECT 'vbap (excl. cancelled) -> ' || model, 't', d, net_value
            FROM prep, (VALUES ('prep_sales_orders'), ('serve_sales_orders')) m(model)),
wanted AS (
  SELECT pair, metric FROM (VALUES ('vbak -> landing_vbak'), ('vbap -> landing_vbap'),
    ('vbap (excl. cancelled) -> prep_sales_orders'), ('vbap (excl. cancelled) -> serve_sales_orders')) p(pair),
    (VALUES ('row_count'), ('sum_net_value')) m(metric)
  WHERE pair <> 'vbak -> landing_vbak' OR metric = 'row_count'),
figures AS (
  SELECT days.d, w.pair, w.metric,
         CASE metric WHEN 'row_count' THEN count(*) FILTER (WHERE side = 's')
              ELSE coalesce(sum(net_value) FILTER (WHERE side = 's'), 0)::DOUBLE END AS s,
         CASE metric WHEN 'row_count' THEN count(*) FILTER (WHERE side = 't')
              ELSE coalesce(sum(net_value) FILTER (WHERE side = 't'), 0)::DOUBLE END AS t
  FROM days CROSS JOIN wanted w LEFT JOIN sides ON sides.d = days.d AND sides.pair = w.pair
  GROUP BY days.d, w.pair, w.metric),
judged AS (
  SELECT *, CASE WHEN s = 0 THEN CASE WHEN t = 0 THEN 0.0 ELSE 100.0 END ELSE abs(t - s) / abs(s) * 100 END AS diff_pct
  FROM figures)
SELECT 'backfill-dev-' || strftime(d, '%Y-%m-%dT%H:%M:%S') AS run_id, 'dev' AS environment, 'data_load' AS trigger_type,
       d AS run_timestamp, 'aggregate' AS check_type, pair AS "table", metric, s AS source_value, t AS target_value,
       diff_pct, CASE metric WHEN 'row_count' THEN row_count_diff_pct ELSE sum_diff_pct END AS threshold,
       CASE WHEN diff_pct > threshold THEN 'flag' ELSE 'pass' END AS status
FROM judged JOIN env_policy ON environment = 'dev'
"""
