"""Incidents, waits for a first check, steady periods and claims about impact."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from concord.operators import episodes as E
from concord.plans import episodes
from concord.sources.tables import read_table
from tests.compare import duckdb_rows, normalize, spark_rows

CASES = [("flag_incidents", episodes.flag_incidents, episodes.FLAG_INCIDENTS_SQL),
         ("check_coverage", episodes.check_coverage, episodes.CHECK_COVERAGE_SQL),
         ("impact_claims", episodes.impact_claims, episodes.IMPACT_CLAIMS_SQL)]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, which, name, query, sql):
    folder = request.getfixturevalue(which)
    found, wanted = spark_rows(query(spark, folder)), duckdb_rows(folder, sql)
    assert found[0] == wanted[0] and normalize(found[1]) == normalize(wanted[1])


def at(hour: int) -> dt.datetime:
    return dt.datetime(2026, 1, 30) + dt.timedelta(hours=hour)


def test_incidents_across_months_and_late_rows(spark):
    kind = "environment string, table string, metric string, run_timestamp timestamp_ntz, status string, diff_pct double"
    checks = {0: "flag", 30: "flag", 60: "flag", 61: "pass", 62: "flag", 900: "flag", 2000: "pass", 2001: "pass", 3000: "flag"}
    rows = [("e", "t", "m", at(h), s, float("nan") if h == 900 else float(h)) for h, s in checks.items()]
    rows += [("e", "t", "m", at(62), "pass", 99999.0), *rows[:2]]
    random.Random(1).shuffle(rows)

    def found(rows):
        return sorted(tuple(r)[3:7] for r in E.flag_incidents(spark.createDataFrame(rows, kind)).collect())

    assert found(rows) == [(at(0), at(60), at(61), 3), (at(62), at(900), at(2000), 2), (at(3000), at(3000), None, 1)]
    # A passing check that is appended late splits the incident that it falls into.
    assert found([*rows, ("e", "t", "m", at(31), "pass", 0.0)])[:2] == [(at(0), at(30), at(31), 2), (at(60), at(60), at(61), 1)]
    assert found([]) == []


def test_first_checks(spark):
    results = spark.createDataFrame(
        [("a", at(5), "pass"), ("a", at(5), "flag"), ("a", at(50), "pass"), ("b", at(4), "pass")],
        "environment string, run_timestamp timestamp_ntz, status string")
    loads = spark.createDataFrame([(h, at(h)) for h in (0, 5, 6, 51)], "n int, loaded_at timestamp_ntz")
    found = {(r["environment"], r["n"]): (r["checked_at"], r["flagged"]) for r in E.first_checks(loads, results, ["a", "b"]).collect()}
    assert found == {("a", 0): (at(5), True), ("a", 5): (at(5), True), ("a", 6): (at(50), False), ("a", 51): (None, None),
                     ("b", 0): (at(4), False), ("b", 5): (None, None), ("b", 6): (None, None), ("b", 51): (None, None)}


def test_first_checks_take_time_in_proportion_to_a_days_loads(spark):
    results = spark.createDataFrame([("a", at(5), "pass")], "environment string, run_timestamp timestamp_ntz, status string")
    loads = spark.createDataFrame([(at(0),)], "loaded_at timestamp_ntz")
    plan = E.first_checks(loads, results, ["a"])._jdf.queryExecution().toString().lower()
    # Such a frame is worked out anew for every row.
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan


def test_periods_equal_brute_force():
    pick = random.Random(2)
    for _ in range(150):
        shares = [pick.choice([0, 0, 1, 5]) + pick.choice([0, 0.25]) for _ in range(pick.randint(1, 8))]
        penalty = pick.choice([0.001, 0.5, 4])
        options = []
        for count in range(len(shares)):
            for cuts in itertools.combinations(range(1, len(shares)), count):
                parts = [shares[a:b] for a, b in zip((0, *cuts), (*cuts, len(shares)))]
                cost = sum(float(np.var(p)) * len(p) for p in parts) + penalty * count
                options.append((round(cost, 8), count, cuts))
        assert tuple(E.steady_periods(shares, penalty)) == (0, *min(options)[2])
    assert E.steady_periods([], 1) == []


def test_planted_shifts_are_found(spark):
    level = [2] * 100 + [24] * 40 + [2] * 60
    rows = [(dt.date(2026, 1, 1) + dt.timedelta(days=i), line < share + i % 3) for i, share in enumerate(level) for line in range(80)]
    found = E.divergence_periods(spark.createDataFrame(rows, "day date, differs boolean")).orderBy("first_day").collect()
    starts = [(r["first_day"] - dt.date(2026, 1, 1)).days for r in found]
    assert starts == [0, 100, 140]
    flat = spark.createDataFrame([(day, i % 4 == 0) for i, (day, _) in enumerate(rows)], "day date, differs boolean")
    assert E.divergence_periods(flat).count() == 1 and E.divergence_periods(flat.limit(0)).count() == 0


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_divergence_onset(spark, request, which):
    folder = request.getfixturevalue(which)
    items, target, headers = (read_table(spark, folder, n).collect() for n in ("erp_items", "wh_items", "erp_headers"))
    known, days = {tuple(r)[:-1] for r in target}, {r["order_id"]: r["order_date"] for r in headers}
    counts = defaultdict(lambda: [0, 0])
    for r in items:
        if r["order_id"] in days:
            counts[days[r["order_id"]]][0] += 1
            counts[days[r["order_id"]]][1] += tuple(r) not in known
    found = episodes.divergence_onset(spark, folder).orderBy("first_day").collect()
    covered = []
    for r in found:
        own = [d for d in sorted(counts) if r["first_day"] <= d <= r["last_day"]]
        covered += own
        assert (r["first_day"], r["last_day"]) == (own[0], own[-1])
        assert (r["lines"], r["differing_lines"]) == tuple(map(sum, zip(*(counts[d] for d in own))))
        assert math.isclose(r["mean_share"], np.mean([100 * counts[d][1] / counts[d][0] for d in own]), abs_tol=1e-9)
    assert covered == sorted(counts)
