"""Reconciliation jobs: the ERP extract against the warehouse's layers.

The source is the ERP extract (``erp_headers``, ``erp_items``); the target
is the warehouse's raw landing copy (``wh_headers``, ``wh_items``) and the
prep and serve layers built from it. Pairs and their labels:

* ``vbak -> landing_vbak``: header row counts;
* ``vbap -> landing_vbap``: item row counts and net-value sums;
* ``vbap (excl. cancelled) -> prep_sales_orders`` and ``... -> serve_sales_orders``:
  the source population (lines of non-cancelled orders) against each layer,
  by count, sum and keyed sample.
"""

from __future__ import annotations

import datetime as dt
import uuid
from typing import Any, Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from concord import schemas
from concord.functions.filters import Lookup, apply_filters, validate_filters
from concord.operators import layers as L
from concord.operators import reconcile as R
from concord.operators import monitoring, relational
from concord.operators.relational import as_metric
from concord.operators import store
from concord.operators import triage as T
from concord.session import run_folder
from concord.sources.tables import read_table

ITEM_KEYS = ("order_id", "item_id")
ITEM_VALUES = ("material_id", "quantity", "net_value")


def _source(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "erp_headers"), read_table(spark, folder, "erp_items")


def _warehouse(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "wh_headers"), read_table(spark, folder, "wh_items")


def sales_pairs(erp_headers: DataFrame, erp_items: DataFrame, landing_vbak: DataFrame,
                landing_vbap: DataFrame, prep: DataFrame, serve: DataFrame | None = None,
                lookup: Callable[[DataFrame], DataFrame] | None = None) -> list[R.PairSpec]:
    """The four sales pairs at row level; the population DataFrame is shared by two of them.

    Without a stored ``serve`` table, serve is prep renamed, so the serve pair
    looks up prep itself (under prep's names) and shares prep's lookups.
    ``lookup`` gives prep's rows for some keys without building all of it.
    """
    population = R.recon_population(erp_items, erp_headers)
    label = R.POPULATION_LABEL
    serve_map = {k: v for k, v in L.SERVE_RENAMES.items() if k != "status"}
    serve_pair = (R.PairSpec(f"{label} -> serve_sales_orders", population, prep, "net_value",
                             ITEM_KEYS, ITEM_VALUES, lookup=lookup) if serve is None else
                  R.PairSpec(f"{label} -> serve_sales_orders", population, serve, "net_value",
                             ITEM_KEYS, ITEM_VALUES, serve_map))
    return [
        R.PairSpec("vbak -> landing_vbak", erp_headers, landing_vbak),
        R.PairSpec("vbap -> landing_vbap", erp_items, landing_vbap, "net_value"),
        R.PairSpec(f"{label} -> prep_sales_orders", population, prep, "net_value",
                   ITEM_KEYS, ITEM_VALUES, lookup=lookup),
        serve_pair,
    ]


def sales_checks(serve_rows: str = "tgt_joined_rows", serve_value: str = "tgt_joined_value") -> list[tuple]:
    """The seven count and sum checks, with the totals that each compares."""
    label = R.POPULATION_LABEL
    return [
        ("vbak -> landing_vbak", "row_count", "row_count", "src_header_rows", "tgt_header_rows"),
        ("vbap -> landing_vbap", "row_count", "row_count", "src_item_rows", "tgt_item_rows"),
        ("vbap -> landing_vbap", "sum_net_value", "sum", "src_item_value", "tgt_item_value"),
        (f"{label} -> prep_sales_orders", "row_count", "row_count", "src_joined_rows", "tgt_joined_rows"),
        (f"{label} -> prep_sales_orders", "sum_net_value", "sum", "src_joined_value", "tgt_joined_value"),
        (f"{label} -> serve_sales_orders", "row_count", "row_count", "src_joined_rows", serve_rows),
        (f"{label} -> serve_sales_orders", "sum_net_value", "sum", "src_joined_value", serve_value),
    ]


def sales_aggregate_checks(spark: SparkSession, erp_headers: DataFrame, erp_items: DataFrame,
                           landing_vbak: DataFrame, landing_vbap: DataFrame, policy: DataFrame,
                           environment: str, serve: DataFrame | None = None) -> DataFrame:
    """The seven count and sum checks of the sales pairs from one pass over each table.

    The source side yields header and item totals and the population (lines
    with at least one header not exactly 'cancelled'); the warehouse side
    yields landing totals and prep (lines times their kept headers). Serve is
    prep renamed, so it shares prep's totals unless a stored ``serve`` table
    is given, which is then aggregated on its own.
    """
    src = R.header_item_totals(erp_headers, erp_items, F.col("status") != F.lit("cancelled"),
                               multiply=False, prefix="src_")
    tgt = R.header_item_totals(landing_vbak, landing_vbap, L.kept_condition(), multiply=True, prefix="tgt_")
    parts = [src, tgt]
    serve_rows, serve_value = "tgt_joined_rows", "tgt_joined_value"
    if serve is not None:
        parts.append(serve.agg(as_metric(F.count(F.lit(1))).alias("serve_rows"),
                               as_metric(F.sum("net_value")).alias("serve_value")))
        serve_rows, serve_value = "serve_rows", "serve_value"
    return R.checks_from_totals(parts, sales_checks(serve_rows, serve_value), policy, environment)


def _lazy_pairs(spark: SparkSession, folder: str, serve: DataFrame | None = None) -> list[R.PairSpec]:
    eh, ei = _source(spark, folder)
    wh, wi = _warehouse(spark, folder)
    vbak, vbap = L.landing_headers(wh), L.landing_items(wi)
    return sales_pairs(eh, ei, vbak, vbap, L.prep_sales_orders(vbak, vbap), serve,
                       lambda wanted: L.prep_sales_orders(vbak, relational.keyed_rows(vbap, wanted)))


def recon_population(spark: SparkSession, folder: str) -> DataFrame:
    """ERP items of orders with a header that is not cancelled: what prep and serve should hold."""
    headers, items = _source(spark, folder)
    return R.recon_population(items, headers)


def prep_sales_orders(spark: SparkSession, folder: str,
                      excluded: Sequence[str] = L.SHIPPED_EXCLUSIONS) -> DataFrame:
    """The order-line prep model over the warehouse's landing tables."""
    headers, items = _warehouse(spark, folder)
    return L.prep_sales_orders(L.landing_headers(headers), L.landing_items(items), excluded)


def serve_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue, distinct orders and lines per customer from the prep model."""
    headers, items = _warehouse(spark, folder)
    return L.monthly_revenue_from_parts(L.landing_headers(headers), L.landing_items(items))


def build_layers(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Build landing, prep and serve from the warehouse tables; store serve.

    Returns the stored ``serve_sales_orders`` rows. ``warehouse`` defaults to a
    fresh folder under the shared folder; building twice into the same
    folder replaces the stored tables.
    """
    headers, items = _warehouse(spark, folder)
    target = warehouse or run_folder(spark, "warehouse")
    return L.build_layers(spark, headers, items, target).serve_sales_orders


def sample_rows(spark: SparkSession, folder: str, n: int | None = 50, seed: str = "42") -> DataFrame:
    """A deterministic sample of the reconciliation population in hashed key order."""
    population = recon_population(spark, folder)
    return relational.sample_rows(population, ITEM_KEYS, n, seed,
                                  list(ITEM_KEYS) + list(ITEM_VALUES))


def keyed_row_match(spark: SparkSession, folder: str) -> DataFrame:
    """Every population line with whether the prep target holds an agreeing row."""
    pop = recon_population(spark, folder)
    return R.keyed_row_match(pop, prep_sales_orders(spark, folder), ITEM_KEYS, ITEM_VALUES)


def recon_aggregate_suite(spark: SparkSession, folder: str, environment: str = "dev") -> DataFrame:
    """Seven count and sum checks over the four pairs under ``environment``'s tolerances."""
    policy = read_table(spark, folder, "env_policy")
    eh, ei = _source(spark, folder)
    wh, wi = _warehouse(spark, folder)
    checks = sales_aggregate_checks(spark, eh, ei, L.landing_headers(wh), L.landing_items(wi),
                                    policy, environment)
    return checks.orderBy("ordinal").drop("ordinal")


def recon_sample_suite(spark: SparkSession, folder: str, environment: str = "dev",
                       n: int | None = 50, seed: str = "42") -> DataFrame:
    """Two sample checks: the population sample looked up in prep and in serve."""
    policy = read_table(spark, folder, "env_policy")
    pairs = [p for p in _lazy_pairs(spark, folder) if p.keys]
    return R.sample_checks(spark, pairs, policy, environment, n, seed).orderBy("ordinal").drop("ordinal")


def reconciliation_run(spark: SparkSession, folder: str, environment: str = "dev",
                       n: int | None = 50, seed: str = "42", warehouse: str | None = None,
                       serve: DataFrame | None = None) -> DataFrame:
    """The nine checks of one run (seven aggregate, then two sample), unstamped.

    When ``warehouse`` is given the layers are built and the serve tables
    stored there first, and serve checks read the stored tables. Otherwise
    nothing is built, and serve checks read ``serve`` as it stands, if given.
    """
    policy = read_table(spark, folder, "env_policy")
    eh, ei = _source(spark, folder)
    wh, wi = _warehouse(spark, folder)
    if warehouse is None:
        pairs = _lazy_pairs(spark, folder, serve)
        agg = sales_aggregate_checks(spark, eh, ei, L.landing_headers(wh), L.landing_items(wi),
                                     policy, environment, serve)
    else:
        built = L.build_layers(spark, wh, wi, warehouse)
        pairs = sales_pairs(eh, ei, built.landing_vbak, built.landing_vbap,
                            built.prep_sales_orders, built.serve_sales_orders)
        agg = sales_aggregate_checks(spark, eh, ei, built.landing_vbak, built.landing_vbap,
                                     policy, environment, built.serve_sales_orders)
    smp = R.sample_checks(spark, [p for p in pairs if p.keys], policy, environment, n, seed)
    return (agg.withColumn("__block", F.lit(0))
            .unionByName(smp.withColumn("__block", F.lit(1)))
            .orderBy("__block", "ordinal").drop("__block", "ordinal"))


def data_load_check(spark: SparkSession, folder: str, environment: str = "dev",
                    run_id: str | None = None, run_timestamp: dt.datetime | None = None,
                    n: int | None = 50, seed: str = "42", history: str | None = None,
                    warehouse: str | None = None) -> DataFrame:
    """Reconcile the extract against freshly built layers and append the run.

    Builds the layers from the warehouse tables, runs the nine checks, stamps
    them with ``run_id``, trigger 'data_load' and ``run_timestamp`` and appends
    them to the results history at ``history``; appending the same
    ``run_id`` again adds nothing. Returns the run's rows as stored, in check
    order. An unknown environment fails before anything is appended.
    """
    base = run_folder(spark, "data_load")
    run_id = run_id or str(uuid.uuid4())
    run_timestamp = run_timestamp or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    history = history or f"{base}/results_history"
    checks = reconciliation_run(spark, folder, environment, n, seed, warehouse or f"{base}/warehouse")
    rows = store.history_rows(checks, run_id, "data_load", run_timestamp)
    store.append_results(spark, rows, history, run_ids=[run_id])
    stored = store.read_history(spark, history)
    return (stored.where(F.col("run_id") == run_id).orderBy(*_suite_order())
            .select(*schemas.RESULT_COLUMNS[:12]))


def _suite_order() -> list[Column]:
    """Checks in the order of the suites: aggregates before samples, then by layer and metric."""
    layers = F.array(*map(F.lit, ("landing_vbak", "landing_vbap", "prep_sales_orders", "serve_sales_orders")))
    return [F.col("check_type"), F.array_position(layers, F.substring_index("table", " -> ", -1)), F.col("metric")]


def warehouse_check(spark: SparkSession, folder: str, environment: str = "dev",
                    trigger_type: str = "code_change", run_id: str | None = None,
                    run_timestamp: dt.datetime | None = None,
                    sql_diff: str = "+++ b/dbt_project/models/prep/prep_sales_orders.sql",
                    verdict: str | None = '{"classification": "expected", "confidence": 0.95, '
                                          '"reasoning": "", "pr_claims_no_impact": true}',
                    history: str | None = None) -> DataFrame:
    """Reconcile the extract against the warehouse as it stands and append the run.

    The stored serve table is read, never rebuilt, so rows lost in it alone
    show. For a flagged code change with a valid ``verdict`` (JSON text), the
    triage rules decide, and every row of the run carries the outcome.
    Appending the same ``run_id`` again adds nothing. Returns the run as stored.
    """
    base = run_folder(spark, "warehouse_check")
    run_id = run_id or str(uuid.uuid4())
    run_timestamp = run_timestamp or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    history = history or f"{base}/results_history"
    serve = read_table(spark, folder, "wh_serve_orders")
    checks = reconciliation_run(spark, folder, environment, serve=serve)
    store.history_rows(checks, run_id, trigger_type, run_timestamp).write.parquet(f"{base}/checks")
    rows = spark.read.parquet(f"{base}/checks")
    if trigger_type == "code_change" and verdict is not None and not rows.where("status = 'flag'").isEmpty():
        one = spark.range(1)
        payload = one.select(F.lit(run_id).alias("run_id"), F.lit(None).cast("timestamp_ntz").alias("received_at"),
                             F.lit(verdict).alias("payload"))
        change = one.select(F.lit(run_id).alias("run_id"), F.lit(sql_diff).alias("sql_diff"))
        facts = T.run_facts(rows)
        decided = T.decide(T.validate_verdicts(payload), facts, read_table(spark, folder, "env_policy"),
                           T.touched_tables(change, facts))
        rows = rows.drop(*schemas.RESULT_COLUMNS[12:]).join(
            decided.select("run_id", *schemas.RESULT_COLUMNS[12:]), "run_id", "left")
    store.append_results(spark, rows, history, run_ids=[run_id])
    return store.read_history(spark, history).where(F.col("run_id") == run_id).orderBy(*_suite_order())


def keyed_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Every order-line key of ERP vs warehouse items as missing, extra, changed or equal."""
    _, ei = _source(spark, folder)
    _, wi = _warehouse(spark, folder)
    return R.keyed_diff(ei, wi, ITEM_KEYS, ITEM_VALUES)


def column_mismatch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per compared column, single-held keys whose ERP and warehouse values differ."""
    _, ei = _source(spark, folder)
    _, wi = _warehouse(spark, folder)
    return R.column_mismatch_counts(ei, wi, ITEM_KEYS, ITEM_VALUES)


def recon_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and net value per order month, ERP against warehouse."""
    eh, ei = _source(spark, folder)
    _, wi = _warehouse(spark, folder)
    return R.recon_by_month(ei, wi, eh)


def recon_by_material(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and net value per material code, ERP against warehouse."""
    _, ei = _source(spark, folder)
    _, wi = _warehouse(spark, folder)
    return R.recon_by_material(ei, wi)


def recon_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue per customer built from the extract against the warehouse's."""
    eh, ei = _source(spark, folder)
    wh, wi = _warehouse(spark, folder)
    src = L.monthly_revenue_from_parts(eh, ei)
    tgt = L.monthly_revenue_from_parts(L.landing_headers(wh), L.landing_items(wi))
    return R.compare_monthly_revenue(src, tgt)


def status_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose warehouse header no longer matches the extract's."""
    eh, _ = _source(spark, folder)
    wh, _ = _warehouse(spark, folder)
    return R.status_drift(eh, wh)


def column_aggregates(spark: SparkSession, folder: str, column: str = "net_value",
                      functions: Sequence[str] = relational.PROFILE_FUNCTIONS) -> DataFrame:
    """Row count and count, sum, avg, min, max of a column on both item tables."""
    _, ei = _source(spark, folder)
    _, wi = _warehouse(spark, folder)
    src = relational.column_profile(ei, column, functions).withColumn("side", F.lit("source"))
    tgt = relational.column_profile(wi, column, functions).withColumn("side", F.lit("target"))
    return src.unionByName(tgt).select("side", "function", "value")


# The filter map of the item filter example: at least 10 units, under 1000.00
# net value, and the material exactly 'MAT000417'.
ITEM_FILTERS: Mapping[str, Any] = {
    "quantity": (">=", 10),
    "net_value": ("<", 1000.00),
    "material_id": "MAT000417",
}


def filter_compare(spark: SparkSession, folder: str,
                   filters: Mapping[str, Any] | None = None) -> DataFrame:
    """ERP item rows satisfying an AND of column-against-literal comparisons."""
    chosen = ITEM_FILTERS if filters is None else filters
    validate_filters(chosen)
    _, items = _source(spark, folder)
    return apply_filters(items, chosen)


def layer_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and metric, whether prep and serve diverged from the source alike."""
    results = read_table(spark, folder, "check_results")
    return R.layer_parity(results, f"{R.POPULATION_LABEL} -> prep_sales_orders",
                          f"{R.POPULATION_LABEL} -> serve_sales_orders")


# Reference SQL (DuckDB) for the queries above, over the tables registered as
# views under their names. Each states the same result in plain SQL.

RECON_POPULATION_SQL = """
SELECT i.order_id, i.item_id, i.material_id, i.quantity, i.net_value
FROM erp_items i
WHERE i.order_id IN (SELECT order_id FROM erp_headers WHERE status <> 'cancelled')
"""

PREP_SALES_ORDERS_SQL = """
SELECT h.order_id, h.customer_id, h.order_date, h.status, h.status = 'incomplete' AS is_incomplete,
       i.item_id, i.material_id, i.quantity, i.net_value
FROM wh_headers h JOIN wh_items i ON h.order_id = i.order_id
WHERE h.status IS NOT NULL AND h.status NOT IN ('cancelled', 'in_process')
"""

SERVE_MONTHLY_REVENUE_SQL = f"""
WITH prep AS ({PREP_SALES_ORDERS_SQL})
SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS revenue_month,
       CAST(sum(net_value) AS DECIMAL(25,2)) AS total_net_value,
       count(DISTINCT order_id) AS order_count, count(*) AS item_count
FROM prep GROUP BY customer_id, CAST(date_trunc('month', order_date) AS DATE)
"""

BUILD_LAYERS_SQL = f"""
WITH prep AS ({PREP_SALES_ORDERS_SQL})
SELECT order_id AS sales_order_id, customer_id, order_date, status AS order_status, is_incomplete,
       item_id AS line_item_number, material_id AS product_id, quantity, net_value
FROM prep
"""

SAMPLE_ROWS_SQL = f"""
WITH pop AS ({RECON_POPULATION_SQL})
SELECT * FROM pop
ORDER BY md5(concat_ws('|', '42', CAST(order_id AS VARCHAR), CAST(item_id AS VARCHAR))),
         order_id NULLS FIRST, item_id NULLS FIRST, material_id NULLS FIRST,
         quantity NULLS FIRST, net_value NULLS FIRST
LIMIT 50
"""

KEYED_ROW_MATCH_SQL = f"""
WITH pop AS ({RECON_POPULATION_SQL}), prep AS ({PREP_SALES_ORDERS_SQL})
SELECT p.*, EXISTS (SELECT 1 FROM prep t WHERE t.order_id = p.order_id AND t.item_id = p.item_id
                    AND t.material_id IS NOT DISTINCT FROM p.material_id
                    AND t.quantity IS NOT DISTINCT FROM p.quantity
                    AND t.net_value IS NOT DISTINCT FROM p.net_value) AS matched
FROM pop p
"""

_PCT = "CASE WHEN {s} = 0 THEN CASE WHEN {t} = 0 THEN 0.0 ELSE 100.0 END " \
       "ELSE abs(CAST({t} AS DOUBLE) - CAST({s} AS DOUBLE)) / abs(CAST({s} AS DOUBLE)) * 100.0 END"

RECON_AGGREGATE_SUITE_SQL = f"""
WITH pop AS ({RECON_POPULATION_SQL}), prep AS ({PREP_SALES_ORDERS_SQL}),
m AS (
  SELECT 1 AS o, 'vbak -> landing_vbak' AS tbl, 'row_count' AS metric, 'r' AS kind,
         CAST((SELECT count(*) FROM erp_headers) AS DOUBLE) AS s, CAST((SELECT count(*) FROM wh_headers) AS DOUBLE) AS t
  UNION ALL SELECT 2, 'vbap -> landing_vbap', 'row_count', 'r',
         (SELECT count(*) FROM erp_items), (SELECT count(*) FROM wh_items)
  UNION ALL SELECT 3, 'vbap -> landing_vbap', 'sum_net_value', 's',
         coalesce((SELECT CAST(sum(net_value) AS DOUBLE) FROM erp_items), 0.0),
         coalesce((SELECT CAST(sum(net_value) AS DOUBLE) FROM wh_items), 0.0)
  UNION ALL SELECT 4, 'vbap (excl. cancelled) -> prep_sales_orders', 'row_count', 'r',
         (SELECT count(*) FROM pop), (SELECT count(*) FROM prep)
  UNION ALL SELECT 5, 'vbap (excl. cancelled) -> prep_sales_orders', 'sum_net_value', 's',
         coalesce((SELECT CAST(sum(net_value) AS DOUBLE) FROM pop), 0.0),
         coalesce((SELECT CAST(sum(net_value) AS DOUBLE) FROM prep), 0.0)
  UNION ALL SELECT 6, 'vbap (excl. cancelled) -> serve_sales_orders', 'row_count', 'r',
         (SELECT count(*) FROM pop), (SELECT count(*) FROM prep)
  UNION ALL SELECT 7, 'vbap (excl. cancelled) -> serve_sales_orders', 'sum_net_value', 's',
         coalesce((SELECT CAST(sum(net_value) AS DOUBLE) FROM pop), 0.0),
         coalesce((SELECT CAST(sum(net_value) AS DOUBLE) FROM prep), 0.0)
), d AS (
  SELECT m.*, {_PCT.format(s='s', t='t')} AS diff_pct,
         CASE WHEN kind = 'r' THEN p.row_count_diff_pct ELSE p.sum_diff_pct END AS threshold
  FROM m, env_policy p WHERE p.environment = 'dev'
)
SELECT 'aggregate' AS check_type, tbl AS "table", metric, s AS source_value, t AS target_value,
       diff_pct, threshold, CASE WHEN diff_pct > threshold OR isnan(diff_pct) THEN 'flag' ELSE 'pass' END AS status,
       'dev' AS environment
FROM d ORDER BY o
"""

RECON_SAMPLE_SUITE_SQL = f"""
WITH smp AS ({SAMPLE_ROWS_SQL}), prep AS ({PREP_SALES_ORDERS_SQL}),
numbered AS (SELECT row_number() OVER () AS sid, * FROM smp),
hit AS (
  SELECT count(*) AS matched FROM numbered n
  WHERE EXISTS (SELECT 1 FROM prep t WHERE t.order_id = n.order_id AND t.item_id = n.item_id
                AND t.material_id IS NOT DISTINCT FROM n.material_id
                AND t.quantity IS NOT DISTINCT FROM n.quantity
                AND t.net_value IS NOT DISTINCT FROM n.net_value)
),
c AS (SELECT CAST((SELECT count(*) FROM smp) AS DOUBLE) AS s, CAST((SELECT matched FROM hit) AS DOUBLE) AS t),
d AS (SELECT s, t, {_PCT.format(s='s', t='t')} AS diff_pct,
             (SELECT sample_mismatch_pct FROM env_policy WHERE environment = 'dev') AS threshold FROM c)
SELECT 'sample' AS check_type, x.tbl AS "table", 'sample_mismatch_pct' AS metric, s AS source_value,
       t AS target_value, diff_pct, threshold,
       CASE WHEN diff_pct > threshold THEN 'flag' ELSE 'pass' END AS status, 'dev' AS environment
FROM d, (VALUES ('vbap (excl. cancelled) -> prep_sales_orders'),
                ('vbap (excl. cancelled) -> serve_sales_orders')) x(tbl)
"""

KEYED_DIFF_SQL = """
WITH s AS (SELECT order_id, item_id, material_id, quantity, net_value, count(*) AS n FROM erp_items
           WHERE order_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL),
     t AS (SELECT order_id, item_id, material_id, quantity, net_value, count(*) AS n FROM wh_items
           WHERE order_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL),
     j AS (SELECT coalesce(s.order_id, t.order_id) AS order_id, coalesce(s.item_id, t.item_id) AS item_id,
                  coalesce(s.n, 0) AS sn, coalesce(t.n, 0) AS tn
           FROM s FULL JOIN t ON s.order_id = t.order_id AND s.item_id = t.item_id
             AND s.material_id IS NOT DISTINCT FROM t.material_id
             AND s.quantity IS NOT DISTINCT FROM t.quantity
             AND s.net_value IS NOT DISTINCT FROM t.net_value)
SELECT order_id, item_id, CAST(sum(sn) AS BIGINT) AS source_rows, CAST(sum(tn) AS BIGINT) AS target_rows,
       CASE WHEN sum(tn) = 0 THEN 'missing' WHEN sum(sn) = 0 THEN 'extra'
            WHEN bool_or(sn <> tn) THEN 'changed' ELSE 'equal' END AS state
FROM j GROUP BY order_id, item_id
"""

COLUMN_MISMATCH_COUNTS_SQL = """
WITH s AS (SELECT order_id, item_id, max(material_id) AS m, max(quantity) AS q, max(net_value) AS v
           FROM erp_items WHERE order_id IS NOT NULL AND item_id IS NOT NULL
           GROUP BY order_id, item_id HAVING count(*) = 1),
     t AS (SELECT order_id, item_id, max(material_id) AS m, max(quantity) AS q, max(net_value) AS v
           FROM wh_items WHERE order_id IS NOT NULL AND item_id IS NOT NULL
           GROUP BY order_id, item_id HAVING count(*) = 1),
     j AS (SELECT s.m AS sm, t.m AS tm, s.q AS sq, t.q AS tq, s.v AS sv, t.v AS tv
           FROM s JOIN t USING (order_id, item_id)),
     c AS (SELECT count(*) AS n,
                  count(*) FILTER (WHERE sm IS DISTINCT FROM tm) AS mm,
                  count(*) FILTER (WHERE sq IS DISTINCT FROM tq) AS mq,
                  count(*) FILTER (WHERE sv IS DISTINCT FROM tv) AS mv FROM j)
SELECT x.column_name, n AS compared_keys, x.mismatched AS mismatched_keys,
       CASE WHEN n = 0 THEN NULL ELSE x.mismatched / n * 100.0 END AS mismatch_pct
FROM c, LATERAL (VALUES ('material_id', c.mm), ('quantity', c.mq), ('net_value', c.mv)) x(column_name, mismatched)
"""

RECON_BY_MONTH_SQL = f"""
WITH months AS (SELECT order_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM erp_headers),
u AS (SELECT order_id, net_value, 0 AS side FROM erp_items UNION ALL SELECT order_id, net_value, 1 FROM wh_items),
g AS (SELECT m.month,
             count(*) FILTER (WHERE side = 0) AS source_rows, count(*) FILTER (WHERE side = 1) AS target_rows,
             CAST(coalesce(sum(net_value) FILTER (WHERE side = 0), 0) AS DECIMAL(25,2)) AS source_net_value,
             CAST(coalesce(sum(net_value) FILTER (WHERE side = 1), 0) AS DECIMAL(25,2)) AS target_net_value
      FROM u LEFT JOIN months m ON u.order_id = m.order_id GROUP BY m.month)
SELECT month, source_rows, target_rows, source_net_value, target_net_value,
       {_PCT.format(s='source_rows', t='target_rows')} AS rows_diff_pct,
       {_PCT.format(s='source_net_value', t='target_net_value')} AS value_diff_pct
FROM g
"""

RECON_BY_MATERIAL_SQL = f"""
WITH u AS (SELECT material_id, net_value, 0 AS side FROM erp_items
           UNION ALL SELECT material_id, net_value, 1 FROM wh_items),
g AS (SELECT material_id,
             count(*) FILTER (WHERE side = 0) AS source_rows, count(*) FILTER (WHERE side = 1) AS target_rows,
             CAST(coalesce(sum(net_value) FILTER (WHERE side = 0), 0) AS DECIMAL(25,2)) AS source_net_value,
             CAST(coalesce(sum(net_value) FILTER (WHERE side = 1), 0) AS DECIMAL(25,2)) AS target_net_value
      FROM u GROUP BY material_id)
SELECT material_id, source_rows, target_rows, source_net_value, target_net_value,
       {_PCT.format(s='source_net_value', t='target_net_value')} AS value_diff_pct
FROM g
"""

RECON_MONTHLY_REVENUE_SQL = """
WITH sp AS (SELECT h.customer_id, h.order_date, h.order_id, i.net_value FROM erp_headers h
            JOIN erp_items i ON h.order_id = i.order_id
            WHERE h.status IS NOT NULL AND h.status NOT IN ('cancelled', 'in_process')),
     tp AS (SELECT h.customer_id, h.order_date, h.order_id, i.net_value FROM wh_headers h
            JOIN wh_items i ON h.order_id = i.order_id
            WHERE h.status IS NOT NULL AND h.status NOT IN ('cancelled', 'in_process')),
     s AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m,
                  CAST(sum(net_value) AS DECIMAL(25,2)) AS tot, count(DISTINCT order_id) AS o, count(*) AS i
           FROM sp GROUP BY 1, 2),
     t AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m,
                  CAST(sum(net_value) AS DECIMAL(25,2)) AS tot, count(DISTINCT order_id) AS o, count(*) AS i
           FROM tp GROUP BY 1, 2)
SELECT CASE WHEN s.m IS NOT NULL THEN s.customer_id ELSE t.customer_id END AS customer_id,
       coalesce(s.m, t.m) AS revenue_month,
       s.tot AS source_total, t.tot AS target_total,
       coalesce(s.o, 0) AS source_orders, coalesce(t.o, 0) AS target_orders,
       coalesce(s.i, 0) AS source_items, coalesce(t.i, 0) AS target_items,
       coalesce(s.m IS NOT NULL AND t.m IS NOT NULL AND s.tot IS NOT DISTINCT FROM t.tot
                AND s.o = t.o AND s.i = t.i, false) AS same
FROM s FULL JOIN t ON s.customer_id IS NOT DISTINCT FROM t.customer_id AND s.m = t.m
"""

STATUS_DRIFT_SQL = """
WITH t AS (SELECT DISTINCT order_id, status, customer_id, order_date FROM wh_headers)
SELECT s.order_id, s.status AS source_status, t.status AS target_status,
       s.customer_id AS source_customer_id, t.customer_id AS target_customer_id
FROM erp_headers s JOIN t ON s.order_id = t.order_id
WHERE s.status IS DISTINCT FROM t.status OR s.customer_id IS DISTINCT FROM t.customer_id
   OR s.order_date IS DISTINCT FROM t.order_date
"""

COLUMN_AGGREGATES_SQL = """
WITH a AS (
  SELECT 'source' AS side, count(*) AS rc, count(net_value) AS c, sum(net_value) AS s,
         min(net_value) AS mn, max(net_value) AS mx FROM erp_items
  UNION ALL
  SELECT 'target', count(*), count(net_value), sum(net_value), min(net_value), max(net_value) FROM wh_items)
SELECT side, f AS function, coalesce(v, 0.0) AS value
FROM a, LATERAL (VALUES ('row_count', CAST(rc AS DOUBLE)), ('count', CAST(c AS DOUBLE)),
                        ('sum', CAST(s AS DOUBLE)),
                        ('avg', CAST(CAST(s AS DECIMAL(38,10)) / nullif(c, 0) AS DOUBLE)),
                        ('min', CAST(mn AS DOUBLE)), ('max', CAST(mx AS DOUBLE))) x(f, v)
"""

FILTER_COMPARE_SQL = """
SELECT order_id, item_id, material_id, quantity, net_value FROM erp_items
WHERE quantity >= 10 AND net_value < 1000.00 AND material_id = 'MAT000417'
"""

LAYER_PARITY_SQL = """
SELECT run_id, metric, prep_diff_pct, serve_diff_pct, prep_diff_pct = serve_diff_pct AS parity FROM (
  SELECT run_id, metric,
         max(diff_pct) FILTER (WHERE "table" = 'vbap (excl. cancelled) -> prep_sales_orders') AS prep_diff_pct,
         max(diff_pct) FILTER (WHERE "table" = 'vbap (excl. cancelled) -> serve_sales_orders') AS serve_diff_pct,
         count(*) FILTER (WHERE "table" = 'vbap (excl. cancelled) -> prep_sales_orders') AS np,
         count(*) FILTER (WHERE "table" = 'vbap (excl. cancelled) -> serve_sales_orders') AS ns
  FROM check_results GROUP BY run_id, metric) g
WHERE np > 0 AND ns > 0
"""


def load_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per order month, how late warehouse item lines were loaded after their order date."""
    wh, wi = _warehouse(spark, folder)
    return monitoring.load_latency(wi, wh)


LOAD_LATENCY_SQL = """
WITH per_day AS (SELECT order_id, CAST(loaded_at AS DATE) AS load_day, count(*) AS lines
                 FROM wh_items GROUP BY 1, 2),
dates AS (SELECT order_id, min(order_date) AS order_date FROM wh_headers GROUP BY 1),
dist AS (SELECT CAST(date_trunc('month', d.order_date) AS DATE) AS order_month,
                datediff('day', d.order_date, p.load_day) AS delay_days, sum(p.lines) AS lines
         FROM per_day p JOIN dates d USING (order_id) GROUP BY 1, 2),
cum AS (SELECT *, sum(lines) OVER (PARTITION BY order_month ORDER BY delay_days) AS c,
               sum(lines) OVER (PARTITION BY order_month) AS n FROM dist)
SELECT order_month, CAST(max(n) AS BIGINT) AS rows,
       CAST(sum(CASE WHEN delay_days > 1 THEN lines ELSE 0 END) AS BIGINT) AS late_rows,
       sum(CASE WHEN delay_days > 1 THEN lines ELSE 0 END) / max(n) * 100.0 AS late_pct,
       CAST(min(delay_days) FILTER (WHERE c >= ceil(n * 0.5)) AS INTEGER) AS p50_delay_days,
       CAST(min(delay_days) FILTER (WHERE c >= ceil(n * 0.95)) AS INTEGER) AS p95_delay_days,
       CAST(max(delay_days) AS INTEGER) AS max_delay_days
FROM cum GROUP BY order_month
"""


def recon_run(spark: SparkSession, folder: str, environment: str = "dev",
              n: int | None = 50, seed: str = "42") -> DataFrame:
    """The nine checks of one reconciliation run (seven aggregate, two sample), not yet stamped or stored."""
    return reconciliation_run(spark, folder, environment, n, seed)


def landing_headers(spark: SparkSession, folder: str) -> DataFrame:
    """landing_vbak: the warehouse's header copy with typed columns and no load metadata."""
    headers, _ = _warehouse(spark, folder)
    return L.landing_headers(headers)


def landing_items(spark: SparkSession, folder: str) -> DataFrame:
    """landing_vbap: the warehouse's item copy with typed columns and no load metadata."""
    _, items = _warehouse(spark, folder)
    return L.landing_items(items)


def serve_sales_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The consumer-facing order-line model: prep with serve names."""
    return L.serve_sales_orders(prep_sales_orders(spark, folder))


def environment_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Tolerance per environment and check metric, from the environment policy."""
    policy = read_table(spark, folder, "env_policy")
    return policy.select("environment", F.explode(F.array(
        F.struct(F.lit("row_count").alias("metric"), F.col("row_count_diff_pct").alias("threshold")),
        F.struct(F.lit("sum_net_value").alias("metric"), F.col("sum_diff_pct").alias("threshold")),
        F.struct(F.lit("sample_mismatch_pct").alias("metric"), F.col("sample_mismatch_pct").alias("threshold")),
    )).alias("t")).select("environment", "t.metric", "t.threshold")


def lookup_semi_join(spark: SparkSession, folder: str) -> DataFrame:
    """ERP items kept by a lookup filter: order ids found among headers that are not cancelled.

    The same population as ``recon_population``, stated through the filter-map
    API: ``{"order_id": ("in", Lookup(erp_headers, "order_id", {"status": ("!=", "cancelled")}))}``.
    """
    headers, items = _source(spark, folder)
    lookup = Lookup(headers, "order_id", {"status": ("!=", "cancelled")})
    return apply_filters(items, {"order_id": ("in", lookup)})


def materialize_layers(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Build every layer and report how each is materialised and how many rows it holds.

    Landing and prep stay views over the raw tables; the serve tables are
    stored (under ``warehouse``, a fresh folder by default) and counted from
    storage, so a stale serve table would show here.
    """
    headers, items = _warehouse(spark, folder)
    built = L.build_layers(spark, headers, items, warehouse or run_folder(spark, "warehouse"))
    parts = [("landing", "landing_vbak", "view", built.landing_vbak),
             ("landing", "landing_vbap", "view", built.landing_vbap),
             ("prep", "prep_sales_orders", "view", built.prep_sales_orders),
             ("serve", "serve_sales_orders", "table", built.serve_sales_orders),
             ("serve", "serve_monthly_revenue", "table", built.serve_monthly_revenue)]
    out = None
    for layer, name, kind, df in parts:
        one = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("model"), F.lit(kind).alias("materialized"), "rows")
        out = one if out is None else out.unionByName(one)
    return out


RECON_RUN_SQL = f"""
SELECT * FROM ({RECON_AGGREGATE_SUITE_SQL})
UNION ALL
SELECT * FROM ({RECON_SAMPLE_SUITE_SQL})
"""

LANDING_HEADERS_SQL = "SELECT order_id, customer_id, order_date, status FROM wh_headers"

LANDING_ITEMS_SQL = "SELECT order_id, item_id, material_id, quantity, net_value FROM wh_items"

SERVE_SALES_ORDERS_SQL = BUILD_LAYERS_SQL

ENVIRONMENT_THRESHOLDS_SQL = """
SELECT environment, 'row_count' AS metric, row_count_diff_pct AS threshold FROM env_policy
UNION ALL SELECT environment, 'sum_net_value', sum_diff_pct FROM env_policy
UNION ALL SELECT environment, 'sample_mismatch_pct', sample_mismatch_pct FROM env_policy
"""

LOOKUP_SEMI_JOIN_SQL = RECON_POPULATION_SQL

MATERIALIZE_LAYERS_SQL = f"""
WITH prep AS ({PREP_SALES_ORDERS_SQL})
SELECT 'landing' AS layer, 'landing_vbak' AS model, 'view' AS materialized, count(*) AS rows FROM wh_headers
UNION ALL SELECT 'landing', 'landing_vbap', 'view', count(*) FROM wh_items
UNION ALL SELECT 'prep', 'prep_sales_orders', 'view', count(*) FROM prep
UNION ALL SELECT 'serve', 'serve_sales_orders', 'table', count(*) FROM prep
UNION ALL SELECT 'serve', 'serve_monthly_revenue', 'table', count(*) FROM ({SERVE_MONTHLY_REVENUE_SQL}) r
"""
