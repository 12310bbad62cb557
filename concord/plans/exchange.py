"""Extract/load, schema listing, archives and exports of the sales and history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from concord import schemas
from concord.operators import history as H
from concord.operators import store
from concord.session import run_folder
from concord.sources import csv_exchange as X
from concord.sources.tables import read_declared, stored_schema, table_path

ORDER_TABLES = ("erp_headers", "erp_items", "wh_headers", "wh_items")
ARCHIVE_ORDER = ["run_timestamp", "run_id", "check_type", "table", "metric"]


def table_schema(spark: SparkSession, folder: str, tables=ORDER_TABLES) -> DataFrame:
    """Columns of each table as stored: ordinal, name and Spark SQL type; reads no rows."""
    rows = []
    for name in tables:
        for i, f in enumerate(stored_schema(spark, table_path(folder, name)).fields, start=1):
            rows.append((name, i, f.name, f.dataType.simpleString()))
    return spark.createDataFrame(rows, "table_name string, ordinal int, column_name string, data_type string")


def extract_load(spark: SparkSession, folder: str, landing: str | None = None) -> DataFrame:
    """Copy the ERP extracts, read with declared schemas, into a landing snapshot.

    A file that does not fit the declared schema fails the job before any
    row is written. Each table is written with overwrite, so a rerun replaces
    the snapshot; rows are copied as they are. The rows read are counted
    while writing (no second scan); the rows written are counted from the
    snapshot read back.
    """
    target = landing or run_folder(spark, "landing")
    declared = {"erp_headers": schemas.ERP_HEADERS, "erp_items": schemas.ERP_ITEMS}
    sources = {name: read_declared(spark, table_path(folder, name), schema)
               for name, schema in declared.items()}
    report = []
    for name, df in sources.items():
        seen = Observation(f"rows_read_{name}")
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(f"{target}/{name}")
        written = spark.read.parquet(f"{target}/{name}").count()
        report.append((name, int(seen.get["rows"]), int(written)))
    return spark.createDataFrame(report, "table_name string, rows_read bigint, rows_written bigint")


def csv_typed_read(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Export the history to headered CSV and read it back with the declared types."""
    path = output or f"{run_folder(spark, 'csv')}/check_results"
    X.write_csv(read_declared(spark, table_path(folder, "check_results"), schemas.RESULTS), path)
    return X.read_csv(spark, path, schemas.RESULTS)


def archive_rollover(spark: SparkSession, folder: str, output: str | None = None,
                     live: str | None = None) -> DataFrame:
    """Archive the live history to CSV, verify it, and only then empty the live history.

    The archive is ordered by run time, run, check type, table and metric,
    keeps microseconds and is never overwritten. It is read back with the
    declared schema and compared with the live history as multisets both
    ways. The live history is emptied (schema kept) only when both
    differences are zero and the schemas match. When ``live`` holds nothing
    yet it is first filled from the folder's ``check_results``.
    """
    base = output or run_folder(spark, "archive")
    live = live or f"{base}/live_history"
    if store.read_history(spark, live) is None:
        store.write_history(read_declared(spark, table_path(folder, "check_results"), schemas.RESULTS), live)
    current = store.read_history(spark, live)
    archive = f"{base}/archive.csv"
    written = Observation("archived_rows")
    ordered = current.orderBy(*ARCHIVE_ORDER).observe(written, F.count(F.lit(1)).alias("rows"))
    X.write_csv(ordered, archive, mode="errorifexists")
    archived = int(written.get["rows"])
    copy = X.read_csv(spark, archive, schemas.RESULTS)
    diff = store.multiset_difference(current, copy).first()
    schemas_match = copy.schema == current.schema
    clean = diff["missing"] == 0 and diff["extra"] == 0 and schemas_match
    if clean:
        empty = spark.createDataFrame([], schemas.RESULTS)
        store.write_history(empty, live)
        left = store.read_history(spark, live)
        clean = left is None or left.isEmpty()
    return spark.createDataFrame(
        [(archived, diff["missing"], diff["extra"], clean)],
        "archived_rows bigint, missing bigint, extra bigint, reset boolean")


def bi_export(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Export the history and the per-run classification history as CSV for reporting.

    Returns the results file read back as text, one string column per
    exported column, empty fields as NULL.
    """
    base = output or run_folder(spark, "bi_export")
    results = read_declared(spark, table_path(folder, "check_results"), schemas.RESULTS)
    X.write_csv(X.as_report_text(results), f"{base}/reconciliation_results", mode="overwrite")
    X.write_csv(X.as_report_text(H.classification_history(results)), f"{base}/classification_history",
                mode="overwrite")
    text = T.StructType([T.StructField(c, T.StringType()) for c in schemas.RESULT_COLUMNS])
    return X.read_csv(spark, f"{base}/reconciliation_results", text)


# Reference SQL (DuckDB) for the exchange jobs, over the tables registered
# as views under their names: what each job must read back.

EXTRACT_LOAD_SQL = """
SELECT 'erp_headers' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM erp_headers
UNION ALL
SELECT 'erp_items', count(*), count(*) FROM erp_items
"""

CSV_TYPED_READ_SQL = """
SELECT run_id, environment, trigger_type, run_timestamp, check_type, "table", metric, source_value,
       target_value, diff_pct, threshold, status, final_classification, confidence,
       pr_claims_no_impact, downgraded
FROM check_results
"""

ARCHIVE_ROLLOVER_SQL = """
SELECT count(*) AS archived_rows, CAST(0 AS BIGINT) AS missing, CAST(0 AS BIGINT) AS extra, true AS reset
FROM check_results
"""
