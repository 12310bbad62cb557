"""Reconciliation semantics on small made-up tables and on the test tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from concord import schemas
from concord.functions.compare import pct_diff, threshold_status
from concord.functions.filters import Lookup, apply_filters, validate_filters
from concord.operators import layers as L
from concord.operators import reconcile as R
from concord.operators import relational
from concord.plans import reconciliation as P


@pytest.mark.parametrize("s,t,diff,status", [
    (100.0, 95.0, 5.0, "pass"),
    (100.0, 94.9, None, "flag"),
    (100.0, 95.1, None, "pass"),
    (0.0, 0.0, 0.0, "pass"),
    (0.0, 7.0, 100.0, "flag"),
    (100.0, 93.0, 7.000000000000001, "flag"),
    (10.0, 35.0, 250.0, "flag"),
])
def test_pct_diff_and_status(spark, s, t, diff, status):
    threshold = 7.0 if t == 93.0 else 5.0
    row = spark.range(1).select(pct_diff(F.lit(s), F.lit(t)).alias("d")).select(
        "d", threshold_status(F.col("d"), F.lit(threshold)).alias("st")).first()
    if diff is not None:
        assert row.d == diff
    assert row.st == status


def test_nan_divergence_flags(spark):
    row = spark.range(1).select(threshold_status(F.lit(float("nan")), F.lit(5.0)).alias("s")).first()
    assert row.s == "flag"


def test_unknown_environment_fails(spark, sf01):
    with pytest.raises(Exception, match="unknown environment"):
        P.recon_aggregate_suite(spark, sf01, environment="staging").collect()


def test_same_table_reconciles_at_zero(spark, sf01):
    items = spark.read.parquet(f"{sf01}/erp_items.parquet")
    policy = spark.read.parquet(f"{sf01}/env_policy.parquet")
    pairs = [R.PairSpec("self", items, items, "net_value", ("order_id", "item_id"),
                        ("material_id", "quantity", "net_value"))]
    rows = R.aggregate_checks(spark, pairs, policy, "prd").collect()
    assert [r.diff_pct for r in rows] == [0.0, 0.0] and {r.status for r in rows} == {"pass"}


def test_data_load_check_appends_once(spark, sf01, tmp_path):
    history = str(tmp_path / "history")
    ts = dt.datetime(2026, 12, 1, 8, 30, 0, 123456)
    first = P.data_load_check(spark, sf01, "qa", run_id="run-a", run_timestamp=ts, history=history,
                              warehouse=str(tmp_path / "wh"))
    rows = first.collect()
    assert len(rows) == 9 and {r.run_id for r in rows} == {"run-a"}
    assert [r.check_type for r in rows] == ["aggregate"] * 7 + ["sample"] * 2
    assert {r.run_timestamp for r in rows} == {ts} and {r.environment for r in rows} == {"qa"}
    again = P.data_load_check(spark, sf01, "qa", run_id="run-a", run_timestamp=ts, history=history,
                              warehouse=str(tmp_path / "wh"))
    assert again.count() == 9
    stored = spark.read.parquet(history)
    assert stored.count() == 9
    assert stored.where(F.col("final_classification").isNotNull()).count() == 0
    expected = {(r.table, r.metric, r.source_value, r.target_value)
                for r in P.reconciliation_run(spark, sf01, "qa").collect()}
    assert {(r.table, r.metric, r.source_value, r.target_value) for r in rows} == expected


def test_data_load_check_unknown_environment_writes_nothing(spark, sf01, tmp_path):
    history = str(tmp_path / "history")
    with pytest.raises(Exception, match="unknown environment"):
        P.data_load_check(spark, sf01, "nowhere", run_id="x", history=history)
    from concord.operators import store
    stored = store.read_history(spark, history)
    assert stored is None or stored.count() == 0


def test_build_layers_rerun_replaces(spark, sf01, tmp_path):
    wh = str(tmp_path / "wh")
    first = P.build_layers(spark, sf01, warehouse=wh).count()
    second = P.build_layers(spark, sf01, warehouse=wh).count()
    assert first == second == spark.read.parquet(f"{wh}/serve_sales_orders").count()
    assert spark.read.parquet(f"{wh}/serve_monthly_revenue").count() > 0


def test_sample_is_deterministic_across_partitionings(spark, sf01):
    pop = P.recon_population(spark, sf01)
    cols = ["order_id", "item_id", "material_id", "quantity", "net_value"]
    a = [tuple(r) for r in relational.sample_rows(pop, ["order_id", "item_id"], 50, "42", cols).collect()]
    b = [tuple(r) for r in relational.sample_rows(pop.repartition(7), ["order_id", "item_id"], 50, "42", cols).collect()]
    assert a == b and len(a) == 50
    c = [tuple(r) for r in relational.sample_rows(pop, ["order_id", "item_id"], 50, "7", cols).collect()]
    assert a != c


ITEM_SCHEMA = "order_id bigint, item_id int, material_id string, quantity int, net_value decimal(15,2)"


def test_keyed_match_with_odd_rows(spark):
    # Made-up source and target lines, including NULL keys and repeats.
    src = spark.createDataFrame([
        (1, 1, "MAT1", 2, Decimal("10.00")),
        (1, 1, "MAT1", 2, Decimal("10.00")),
        (1, 2, None, 3, Decimal("5.00")),
        (2, 1, "MAT2", 1, Decimal("1.00")),
        (None, 1, "MAT3", 1, Decimal("1.00")),
        (3, 1, "mat4 ", 1, None),
    ], ITEM_SCHEMA)
    tgt = spark.createDataFrame([
        (1, 1, "MAT1", 2, Decimal("10.00")),
        (1, 1, "MAT1", 2, Decimal("10.00")),
        (1, 2, None, 3, Decimal("5.00")),
        (2, 1, "MAT2", 1, Decimal("2.00")),
        (None, 1, "MAT3", 1, Decimal("1.00")),
        (3, 1, "mat4 ", 1, None),
    ], ITEM_SCHEMA)
    keys, vals = ("order_id", "item_id"), ("material_id", "quantity", "net_value")
    got = R.keyed_row_match(src, tgt, keys, vals).collect()
    assert len(got) == 6
    assert sorted((r.order_id, r.item_id, r.matched) for r in got if r.order_id is not None) == [
        (1, 1, True), (1, 1, True), (1, 2, True), (2, 1, False), (3, 1, True)]
    assert [r.matched for r in got if r.order_id is None] == [False]
    counts = relational.sample_match_counts(src, tgt, keys, vals).first()
    assert (counts.sampled, counts.matched) == (6, 4)


def test_keyed_diff_states(spark):
    # Made-up lines: repeats, a missing key, an extra key, NULL values and a NULL key.
    src = spark.createDataFrame([(1, 1, "A", 1, Decimal("1.00")), (1, 1, "A", 1, Decimal("1.00")),
                                 (2, 1, "B", 1, Decimal("1.00")), (3, 1, "C", 1, Decimal("1.00")),
                                 (4, 1, None, None, None)], ITEM_SCHEMA)
    tgt = spark.createDataFrame([(1, 1, "A", 1, Decimal("1.00")), (2, 1, "B", 1, Decimal("1.00")),
                                 (5, 1, "E", 1, Decimal("1.00")), (4, 1, None, None, None),
                                 (None, 1, "X", 1, Decimal("1.00"))], ITEM_SCHEMA)
    got = {(r.order_id, r.item_id): (r.source_rows, r.target_rows, r.state)
           for r in R.keyed_diff(src, tgt, ("order_id", "item_id"), ("material_id", "quantity", "net_value")).collect()}
    assert got == {(1, 1): (2, 1, "changed"), (2, 1): (1, 1, "equal"), (3, 1): (1, 0, "missing"),
                   (5, 1): (0, 1, "extra"), (4, 1): (1, 1, "equal")}


def test_filters(spark, sf01):
    with pytest.raises(ValueError):
        validate_filters({"quantity": ("~", 1)})
    with pytest.raises(ValueError):
        validate_filters({"order_id": ("in", [1, 2])})
    items = spark.read.parquet(f"{sf01}/erp_items.parquet")
    headers = spark.read.parquet(f"{sf01}/erp_headers.parquet")
    assert apply_filters(items, {}).count() == items.count()
    kept = apply_filters(items, {"order_id": ("in", Lookup(headers, "order_id", {"status": ("!=", "cancelled")}))})
    assert kept.count() == R.recon_population(items, headers).count()
    ne = apply_filters(items, {"material_id": ("!=", "MAT000417")})
    assert ne.count() == items.where(F.col("material_id").isNotNull() & (F.col("material_id") != "MAT000417")).count()


def test_prep_rules(spark):
    # Made-up headers with odd statuses (mixed case, NULL, repeated order) and their lines.
    headers = spark.createDataFrame([
        (1, "C1", dt.date(2026, 1, 5), "completed"), (2, "C1", dt.date(2026, 1, 6), "cancelled"),
        (3, "C2", dt.date(2026, 2, 1), "Cancelled"), (4, "C2", dt.date(2026, 2, 1), None),
        (5, None, dt.date(2026, 2, 2), "incomplete"), (5, None, dt.date(2026, 2, 2), "incomplete"),
        (6, "C3", dt.date(2026, 3, 1), "in_process")], schemas.ERP_HEADERS)
    items = spark.createDataFrame([(k, 1, "M", 1, Decimal("2.50")) for k in (1, 2, 3, 4, 5, 6, 7)], ITEM_SCHEMA)
    prep = L.prep_sales_orders(headers, items)
    assert sorted(r.order_id for r in prep.collect()) == [1, 3, 5, 5]
    assert {r.order_id: r.is_incomplete for r in prep.collect()} == {1: False, 3: False, 5: True}
    rev = {(r.customer_id, r.revenue_month): (r.total_net_value, r.order_count, r.item_count)
           for r in L.monthly_revenue(prep).collect()}
    assert rev[(None, dt.date(2026, 2, 1))] == (Decimal("5.00"), 1, 2)
    assert L.prep_sales_orders(headers, items, L.HEALTHY_EXCLUSIONS).where("order_id = 6").count() == 1


def test_unbounded_sample_compares_every_row(spark, sf01):
    policy = spark.read.parquet(f"{sf01}/env_policy.parquet")
    pairs = [p for p in P._lazy_pairs(spark, sf01) if p.keys][:1]
    row = R.sample_checks(spark, pairs, policy, "dev", n=None).first()
    match = P.keyed_row_match(spark, sf01)
    assert row.source_value == match.count()
    assert row.target_value == match.where("matched").count()


def test_revenue_from_parts_equals_prep_rollup(spark, odd):
    headers = L.landing_headers(spark.read.parquet(f"{odd}/wh_headers.parquet"))
    items = L.landing_items(spark.read.parquet(f"{odd}/wh_items.parquet"))
    a = L.monthly_revenue(L.prep_sales_orders(headers, items))
    b = L.monthly_revenue_from_parts(headers, items)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_history_compaction_keeps_rows(spark, sf01, tmp_path):
    from concord.operators import store
    history = str(tmp_path / "history")
    for i in range(3):
        P.data_load_check(spark, sf01, "dev", run_id=f"run-{i}", run_timestamp=dt.datetime(2026, 12, 1 + i),
                          history=history, warehouse=str(tmp_path / "wh"))
    before = sorted(map(tuple, store.read_history(spark, history).collect()), key=repr)
    files_before = len(spark.read.parquet(history).inputFiles())
    store.compact_history(spark, history, str(tmp_path / "staging"), buckets=1)
    after = sorted(map(tuple, store.read_history(spark, history).collect()), key=repr)
    assert before == after and len(after) == 27
    assert len(spark.read.parquet(history).inputFiles()) < files_before


def test_empty_item_tables(spark, sf01, tmp_path):
    folder = tmp_path / "empty"
    for name in ("erp_headers", "wh_headers", "env_policy"):
        spark.read.parquet(f"{sf01}/{name}.parquet").write.parquet(str(folder / f"{name}.parquet"))
    # Made-up empty item extracts: the tables exist but hold no lines.
    spark.createDataFrame([], schemas.ERP_ITEMS).write.parquet(str(folder / "erp_items.parquet"))
    spark.createDataFrame([], schemas.WH_ITEMS).write.parquet(str(folder / "wh_items.parquet"))
    rows = {(r.table, r.metric): r for r in P.recon_run(spark, str(folder)).collect()}
    assert len(rows) == 9
    for (table, metric), r in rows.items():
        if table.startswith("vbak"):
            continue
        assert (r.source_value, r.target_value, r.diff_pct, r.status) == (0.0, 0.0, 0.0, "pass")
    assert P.keyed_diff(spark, str(folder)).count() == 0
    assert {r.function: r.value for r in P.column_aggregates(spark, str(folder)).collect()}["avg"] == 0.0
