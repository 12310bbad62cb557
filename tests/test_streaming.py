"""Streams are exactly once across stops and restarts, and never drop late rows."""

from __future__ import annotations

import pyarrow.parquet as pq

from concord import schemas
from concord.streaming import ingest, load_monitor


def _split(src: str, dest, prefix: str, parts: int) -> None:
    table = pq.read_table(src)
    step = (table.num_rows + parts - 1) // parts
    dest.mkdir(parents=True, exist_ok=True)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), str(dest / f"{prefix}-{i:03d}.parquet"))


def test_ingest_survives_restart_and_rejects_bad_files(spark, sf01, tmp_path):
    src = tmp_path / "incoming"
    _split(f"{sf01}/check_results.parquet", src, "check_results", 4)
    # A made-up file with the wrong column types must be rejected, not half-loaded.
    spark.createDataFrame([("x", 1)], "run_id string, environment int").toPandas().to_parquet(
        str(src / "check_results-bad.parquet"))
    history, ckpt = str(tmp_path / "history"), str(tmp_path / "ckpt")
    q = ingest.start_ingest(spark, str(src), history, ckpt, glob="check_results*.parquet", files_per_batch=1,
                            available_now=False, processing_time="1 second")
    q.processAllAvailable()
    q.stop()
    q = ingest.start_ingest(spark, str(src), history, ckpt, glob="check_results*.parquet", files_per_batch=1)
    q.awaitTermination()
    q = ingest.start_ingest(spark, str(src), history, ckpt, glob="check_results*.parquet", files_per_batch=1)
    q.awaitTermination()
    got = ingest.read_ingested(spark, history)
    want = spark.read.schema(schemas.RESULTS).parquet(f"{sf01}/check_results.parquet")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    rejects = ingest.read_rejects(spark, ckpt).collect()
    assert [r.path.rsplit("/", 1)[-1] for r in rejects] == ["check_results-bad.parquet"]


def test_load_monitor_restart_gives_same_totals(spark, sf01, tmp_path):
    src = tmp_path / "loads"
    _split(f"{sf01}/wh_items.parquet", src, "wh_items", 3)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    q = load_monitor.start_monitor(spark, str(src), out, ckpt, glob="wh_items*.parquet", files_per_batch=1,
                                   available_now=False, processing_time="1 second")
    q.processAllAvailable()
    q.stop()
    q = load_monitor.start_monitor(spark, str(src), out, ckpt, glob="wh_items*.parquet", files_per_batch=1)
    q.awaitTermination()
    got = {tuple(r) for r in load_monitor.daily_totals(spark, out).collect()}
    items = spark.read.parquet(f"{sf01}/wh_items.parquet")
    items.createOrReplaceTempView("monitor_items")
    want = {tuple(r) for r in spark.sql(
        "SELECT to_date(loaded_at) AS load_day, count(*) AS rows, "
        "count(DISTINCT order_id) AS orders, CAST(sum(net_value) AS DECIMAL(25,2)) AS net_value "
        "FROM monitor_items GROUP BY 1").collect()}
    assert got == want
