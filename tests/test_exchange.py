"""Extract/load, CSV round trips, archives and exports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from concord import schemas
from concord.operators import store
from concord.plans import exchange as P
from concord.sources import csv_exchange as X


def test_extract_load_rerun_overwrites(spark, sf01, tmp_path):
    landing = str(tmp_path / "landing")
    first = {r.table_name: (r.rows_read, r.rows_written) for r in P.extract_load(spark, sf01, landing).collect()}
    second = {r.table_name: (r.rows_read, r.rows_written) for r in P.extract_load(spark, sf01, landing).collect()}
    n_h = spark.read.parquet(f"{sf01}/erp_headers.parquet").count()
    n_i = spark.read.parquet(f"{sf01}/erp_items.parquet").count()
    assert first == second == {"erp_headers": (n_h, n_h), "erp_items": (n_i, n_i)}
    copy = spark.read.parquet(f"{landing}/erp_items")
    assert copy.exceptAll(spark.read.parquet(f"{sf01}/erp_items.parquet")).count() == 0


def test_extract_load_rejects_drifted_file(spark, tmp_path):
    folder = tmp_path / "drift"
    # A made-up extract whose order_id drifted to text.
    spark.createDataFrame([("A1", "C", dt.date(2026, 1, 1), "completed")],
                          "order_id string, customer_id string, order_date date, status string") \
        .write.parquet(str(folder / "erp_headers.parquet"))
    spark.createDataFrame([], schemas.ERP_ITEMS).write.parquet(str(folder / "erp_items.parquet"))
    with pytest.raises(ValueError, match="order_id"):
        P.extract_load(spark, str(folder), str(tmp_path / "landing"))


def test_csv_round_trip_with_awkward_text(spark, tmp_path):
    # Made-up history rows whose text holds commas, quotes, newlines and empties.
    rows = [("r,1", "dev", "code_change", dt.datetime(2026, 9, 1, 1, 2, 3, 456789), "aggregate",
             'he said "hi"', "line\nbreak", 1.0 / 3.0, 1e-300, float("nan"), 5.0, "", None, None, True, None),
            ("r2", "qa", "data_load", dt.datetime(2026, 9, 2), "sample", "", "m", 0.0, -0.0, 12.5, 2.0,
             "pass", "expected", 0.75, False, True)]
    df = spark.createDataFrame(rows, schemas.RESULTS)
    path = str(tmp_path / "export")
    X.write_csv(df, path)
    back = X.read_csv(spark, path, schemas.RESULTS)
    assert back.schema == df.schema
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    with pytest.raises(Exception):
        X.write_csv(df, path)


def test_csv_read_fails_on_malformed_row(spark, tmp_path):
    path = tmp_path / "bad.csv"
    header = ",".join(schemas.RESULT_COLUMNS)
    path.write_text(header + "\nr1,dev,data_load,not-a-time,aggregate,t,m,1,1,0,5,pass,,,,\n")
    with pytest.raises(Exception):
        X.read_csv(spark, str(path), schemas.RESULTS).collect()


def test_archive_rollover_resets_only_after_clean_check(spark, sf01, tmp_path):
    out = str(tmp_path / "arch")
    row = P.archive_rollover(spark, sf01, output=out).first()
    n = spark.read.parquet(f"{sf01}/check_results.parquet").count()
    assert (row.archived_rows, row.missing, row.extra, row.reset) == (n, 0, 0, True)
    live = store.read_history(spark, f"{out}/live_history")
    assert live.count() == 0 and live.columns == schemas.RESULT_COLUMNS
    with pytest.raises(Exception):
        P.archive_rollover(spark, sf01, output=out)


def test_multiset_difference_counts_multiplicity(spark):
    # Made-up rows with a repeat and a NULL.
    live = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a int, b string")
    copy = spark.createDataFrame([(1, None), (3, "y")], "a int, b string")
    row = store.multiset_difference(live, copy).first()
    assert (row.missing, row.extra) == (2, 1)


def test_bi_export_formats(spark, sf01, tmp_path):
    out = str(tmp_path / "bi")
    text = P.bi_export(spark, sf01, output=out)
    src = spark.read.parquet(f"{sf01}/check_results.parquet")
    assert text.count() == src.count() and text.columns == schemas.RESULT_COLUMNS
    assert text.where(~F.col("run_timestamp").rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")).count() == 0
    assert set(r[0] for r in text.select("downgraded").distinct().collect()) <= {None, "true", "false"}
    back = text.select(F.col("diff_pct").cast("double").alias("d")).groupBy().sum("d").first()[0]
    assert back == pytest.approx(src.groupBy().sum("diff_pct").first()[0])
    ch = spark.read.option("header", True).csv(f"{out}/classification_history")
    assert ch.count() == src.where("trigger_type = 'code_change'").select("run_id").distinct().count()


def test_table_schema(spark, sf01):
    rows = {(r.table_name, r.column_name): (r.ordinal, r.data_type) for r in P.table_schema(spark, sf01).collect()}
    assert rows[("erp_items", "net_value")] == (5, "decimal(15,2)")
    assert rows[("wh_items", "loaded_at")] == (6, "timestamp_ntz")
    assert rows[("erp_headers", "order_id")] == (1, "bigint")
    assert len(rows) == 4 + 5 + 5 + 6
