"""Tables of several files, text with blanks at its ends, strict JSON and faults in the stored warehouse."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from concord import schemas
from concord.operators.triage import parse_object
from concord.plans import exchange, reconciliation, streams
from concord.sources.tables import read_table


@pytest.fixture
def split(spark, sf001, tmp_path):
    """The smallest tables, with history and item loads as folders of part files."""
    folder = tmp_path / "tables"
    for name in ("check_results", "wh_items"):
        read_table(spark, sf001, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_streams_read_tables_of_part_files(spark, sf001, split):
    assert same(streams.results_stream_ingest(spark, split), read_table(spark, sf001, "check_results"))
    assert same(streams.load_monitor_stream(spark, split), streams.load_monitor_stream(spark, sf001))


def test_archive_keeps_blanks_and_empties_the_history(spark, sf001, tmp_path):
    folder = str(tmp_path)
    table = F.when(F.col("metric") == "row_count", F.concat(F.lit("  "), "table", F.lit(" "))).otherwise(F.lit(" "))
    read_table(spark, sf001, "check_results").withColumn("table", table).write.parquet(f"{folder}/check_results.parquet")
    assert same(exchange.csv_typed_read(spark, folder), read_table(spark, folder, "check_results"))
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        row = exchange.archive_rollover(spark, folder, live=f"{folder}/live").first()
        assert (row["missing"], row["extra"], row["reset"]) == (0, 0, True)
        assert spark.read.schema(schemas.RESULTS).parquet(f"{folder}/live").isEmpty()
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_json_is_one_whole_object(spark):
    texts = {'{"a": 1}': True, ' {"a": {}} \n': True, '{"a": 1} {}': False, '{"a": 1} x }': False, '{},{}': False,
             "{}]": False, "[{}]": False, "1": False, "": False, "{": False, '{"a": "]"}': True}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r["t"]: r["ok"] for r in df.select("t", parse_object(F.col("t")).isNotNull().alias("ok")).collect()} == texts


def test_lost_serve_rows_flag_serve_only(spark, sf01, tmp_path):
    folder = str(tmp_path)
    for name in ("erp_headers", "erp_items", "env_policy"):
        read_table(spark, sf01, name).write.parquet(f"{folder}/{name}.parquet")
    for name in ("headers", "items"):  # a warehouse that holds just what the source holds
        read_table(spark, sf01, f"erp_{name}").withColumn("loaded_at", F.lit("2026-12-31").cast("timestamp_ntz")) \
            .write.parquet(f"{folder}/wh_{name}.parquet")
    prep = reconciliation.serve_sales_orders(spark, folder)
    prep.where(F.pmod(F.xxhash64("sales_order_id"), F.lit(4)) > 0).write.parquet(f"{folder}/wh_serve_orders.parquet")

    def run(**options) -> list:
        return reconciliation.warehouse_check(
            spark, folder, "prd", run_id="made-up-run", history=f"{folder}/history", **options).collect()

    rows = run()
    pairs = {(r["table"].split(" -> ")[1], r["check_type"]): r["status"] for r in rows}
    healthy = {(r["table"], r["metric"]): r["status"] for r in
               reconciliation.reconciliation_run(spark, folder, "prd").collect()}
    assert len(rows) == 9 and rows == run()
    assert all(r["status"] == ("flag" if "serve" in r["table"] else healthy[r["table"], r["metric"]]) for r in rows), pairs
    # The change touches prep; only tables of flagged checks count as touched.
    assert {r["final_classification"] for r in rows} <= set(schemas.CLASSIFICATIONS)
    assert all(r["downgraded"] is not None for r in rows)
    with pytest.raises(Exception, match="nowhere"):
        reconciliation.warehouse_check(spark, folder, "nowhere").collect()
