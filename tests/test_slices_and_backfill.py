"""Slices that explain a mismatch, and checks recomputed for past days."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from fractions import Fraction

import pytest
from pyspark.errors import PySparkException

from concord.operators import store
from concord.operators.slices import explaining_slices
from concord.plans import backfill, divergence
from concord.plans.reconciliation import keyed_row_match
from concord.sources.tables import read_table
from tests.compare import duckdb_rows, normalize, spark_rows

NAMES = ["customer_id", "material_id", "month", "status"]


def slices_by_trying_all(rows: list[tuple]) -> list[tuple]:
    """Rows are four values and whether the row is matched."""
    at_first, found = sum(not r[4] for r in rows), []
    while rows and len(found) < 10:
        n, u, counts = len(rows), sum(not r[4] for r in rows), {}
        for row in rows:
            for size in range(1, 5):
                for fixed in itertools.combinations(range(4), size):
                    count = counts.setdefault(tuple((i, row[i]) for i in fixed), [0, 0])
                    count[0] += 1
                    count[1] += not row[4]

        def rank(key):
            values = dict(key)
            ties = [(0,) if i not in values else (1,) if values[i] is None else (2, values[i]) for i in range(4)]
            return counts[key][0] * u - counts[key][1] * n, len(key), ties

        best = min(counts, key=rank)
        lines, unmatched = counts[best]
        excess = unmatched - Fraction(lines * u, n)
        if excess * 100 <= at_first:
            break
        values = dict(best)
        found.append((len(found) + 1, [NAMES[i] for i in sorted(values)], *map(values.get, range(4)), lines, unmatched,
                      float(excess)))
        rows = [r for r in rows if any(r[i] != v for i, v in best)]
    return found


def test_slices_equal_a_search_through_all(spark):
    kind = "customer_id string, material_id string, month date, status string, matched boolean"
    pick = random.Random(5)
    for chance, values in ((0.1, 3), (0.5, 2), (0.02, 40)):
        def value(prefix):
            return pick.choice([None, *(f"{prefix}{i}" for i in range(values))])

        rows = [(value("c"), value("m"), pick.choice([None, dt.date(2026, 1, 1), dt.date(2026, 2, 1)]), value("s"))
                for _ in range(400)]
        rows = [(*r, not (pick.random() < chance or r[0] == "c1" and r[3] is None or r[1] == "m0")) for r in rows]
        found = [tuple(r) for r in explaining_slices(spark.createDataFrame(rows, kind), NAMES).collect()]
        assert found and found == slices_by_trying_all(rows)
    for same in ([], [("c", "m", None, "s", True)] * 3, [("c", "m", None, "s", False)] * 3):
        assert explaining_slices(spark.createDataFrame(same, kind), NAMES).collect() == []


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_slices_of_the_order_lines(spark, request, which):
    folder = request.getfixturevalue(which)
    headers = {r["order_id"]: r for r in read_table(spark, folder, "erp_headers").collect()}
    rows = [(h["customer_id"], r["material_id"], h["order_date"].replace(day=1), h["status"], r["matched"])
            for r in keyed_row_match(spark, folder).collect() for h in [headers[r["order_id"]]]]
    found = [tuple(r) for r in divergence.divergence_slices(spark, folder).collect()]
    assert found == slices_by_trying_all(rows)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_backfill_equals_checking_each_day(spark, request, which):
    folder = request.getfixturevalue(which)
    found, wanted = spark_rows(backfill.check_backfill(spark, folder)), duckdb_rows(folder, backfill.CHECK_BACKFILL_SQL)
    assert found[0] == wanted[0] and len(found[1]) == 84
    assert normalize(found[1]) == normalize(wanted[1])


def test_backfill_adds_each_run_once(spark, sf001, tmp_path):
    history = str(tmp_path / "history")
    with pytest.raises(PySparkException, match="unknown environment"):
        backfill.check_backfill(spark, sf001, "nowhere", history=history)
    assert not store.path_exists(spark, history)
    for times in (backfill.MONTH_STARTS[:3], backfill.MONTH_STARTS[:4], backfill.MONTH_STARTS[:4]):
        assert backfill.check_backfill(spark, sf001, times=times, history=history).count() == 7 * len(times)
    stored = store.read_history(spark, history)
    assert stored.count() == 28 and stored.where("final_classification IS NOT NULL OR confidence IS NOT NULL").isEmpty()


def test_backfill_of_empty_tables(spark, sf001):
    tables = [read_table(spark, sf001, name).limit(0) for name in ("erp_headers", "erp_items", "wh_headers", "wh_items")]
    policy = read_table(spark, sf001, "env_policy")
    rows = backfill.past_checks(*tables, policy, "dev", backfill.MONTH_STARTS).collect()
    assert len(rows) == 84 and {(r["source_value"], r["target_value"], r["status"]) for r in rows} == {(0.0, 0.0, "pass")}
