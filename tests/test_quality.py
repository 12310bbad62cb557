"""The assertion suite keeps the violating rows of every failed assertion."""

from __future__ import annotations

from pyspark.sql import functions as F

from concord.plans import quality as P


def test_dq_suite_keeps_violations(spark, odd, tmp_path):
    out = str(tmp_path / "dq")
    summary = {(r.table_name, r.test, r.column_name): r for r in P.dq_suite(spark, odd, output=out).collect()}
    assert len(summary) == 19
    rel = summary[("landing_vbap", "relationships", "order_id")]
    stored = spark.read.parquet(f"{out}/violations/landing_vbap__relationships__order_id")
    assert stored.count() == rel.failures == P.dq_relationships(spark, odd).count()
    nulls = spark.read.parquet(f"{out}/violations/landing_vbap__not_null")
    for column in ("material_id", "quantity", "net_value"):
        row = summary[("landing_vbap", "not_null", column)]
        assert nulls.where(F.array_contains("null_columns", column)).count() == row.failures
        assert nulls.where(F.array_contains("null_columns", column) & F.col(column).isNotNull()).count() == 0
        assert row.status == ("fail" if row.failures else "pass")


def test_lazy_summary_equals_stored_summary(spark, odd, tmp_path):
    from concord.operators import layers as L
    from concord.operators import quality as Q
    built = L.build_layers(spark, spark.read.parquet(f"{odd}/wh_headers.parquet"),
                           spark.read.parquet(f"{odd}/wh_items.parquet"), str(tmp_path / "wh"))
    assertions = P.declared_assertions(built)
    lazy = sorted(tuple(r) for r in Q.summarize(assertions).collect())
    stored = sorted(tuple(r) for r in Q.store_violations(spark, assertions, str(tmp_path / "v")).collect())
    assert lazy == stored and len(lazy) == 19
