"""Approximate answers stay inside their stated error bounds."""

from __future__ import annotations

import math

import pytest

from concord.plans import sketches as P


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_distinct_keys_within_five_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r.side: r for r in P.approx_distinct_keys(spark, folder).collect()}
    for side, table in (("source", "erp_items"), ("target", "wh_items")):
        df = spark.read.parquet(f"{folder}/{table}.parquet")
        orders = df.where("order_id IS NOT NULL").select("order_id").distinct().count()
        lines = df.where("order_id IS NOT NULL AND item_id IS NOT NULL").select("order_id", "item_id").distinct().count()
        assert abs(got[side].distinct_orders - orders) <= 0.05 * orders
        assert abs(got[side].distinct_lines - lines) <= 0.05 * lines


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_quantiles_have_close_ranks(spark, request, which):
    folder = request.getfixturevalue(which)
    values = {}
    for r in spark.read.parquet(f"{folder}/check_results.parquet").select("environment", "metric", "diff_pct").collect():
        values.setdefault((r.environment, r.metric), []).append(r.diff_pct)
    for r in P.diff_pct_quantiles(spark, folder).collect():
        group = sorted(values[(r.environment, r.metric)])
        assert r.rows == len(group)
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * len(group))
            ranks = [i + 1 for i, x in enumerate(group) if x == v]
            assert any(abs(k - target) <= 0.01 * len(group) for k in ranks), (r, q)
