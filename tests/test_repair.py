"""Order-by-order comparison, repair and refresh of stored tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from concord.operators import repair as R
from concord.plans import reconciliation, repair
from concord.session import run_folder
from concord.sources.tables import read_table
from tests.compare import duckdb_rows, normalize, spark_rows

AT = dt.datetime(2027, 1, 2, 3, 4, 5, 678)
CASES = [("warehouse_repair", repair.warehouse_repair, repair.WAREHOUSE_REPAIR_SQL),
         ("difference_sketch", repair.difference_sketch, repair.DIFFERENCE_SKETCH_SQL),
         ("double_loads", repair.double_loads, repair.DOUBLE_LOADS_SQL),
         ("serve_refresh", repair.serve_refresh, repair.SERVE_REFRESH_SQL)]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, which, name, query, sql):
    folder = request.getfixturevalue(which)
    found, wanted = spark_rows(query(spark, folder)), duckdb_rows(folder, sql)
    assert found[0] == wanted[0] and normalize(found[1]) == normalize(wanted[1])


def empty_tables(spark, folder):
    """A folder with all tables of ``folder``, without rows."""
    empty = run_folder(spark, "empty")
    for name in ("erp_headers", "erp_items", "wh_headers", "wh_items", "wh_serve_orders", "wh_serve_revenue"):
        read_table(spark, folder, name).limit(0).write.parquet(f"{empty}/{name}.parquet")
    return empty


def test_empty_tables(spark, odd):
    empty = empty_tables(spark, odd)
    for query in (*(c[1] for c in CASES), repair.range_digests):
        assert query(spark, empty).count() == 0


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_repaired_tables_hold_the_extract_and_keep_sound_rows(spark, request, which):
    folder, output = request.getfixturevalue(which), run_folder(spark, "repaired")
    orders = {(r["table_name"], r["order_id"])
              for r in repair.warehouse_repair(spark, folder, output=output, repaired_at=AT).collect()}
    assert orders
    for name, extract in repair.COPIES.items():
        old, new = (read_table(spark, f, name).collect() for f in (folder, output))
        source = read_table(spark, folder, extract).collect()
        wanted = [tuple(r) for r in old if (name, r["order_id"]) not in orders] \
            + [(*r, AT) for r in source if (name, r["order_id"]) in orders]
        assert Counter(map(tuple, new)) == Counter(wanted)
        assert Counter(tuple(r)[:-1] for r in new) == Counter(map(tuple, source))
    assert repair.warehouse_repair(spark, folder, warehouse=output).count() == 0


def test_a_repair_does_not_overwrite(spark, odd):
    output = run_folder(spark, "repaired")
    repair.warehouse_repair(spark, odd, output=output)
    with pytest.raises(Exception, match="already exists"):
        repair.warehouse_repair(spark, odd, output=output)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_range_digests(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = repair.range_digests(spark, folder)
    again = repair.range_digests(spark, folder)
    columns, wanted = duckdb_rows(folder, repair.RANGE_DIGESTS_SQL)
    assert normalize(spark_rows(rows.select(*columns))[1]) == normalize(wanted)
    found = rows.collect()
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, found), key=str)
    for r in found:
        assert (r["source_digest"] == r["target_digest"]) == r["same"]
        assert (r["source_digest"] is None) == (r["source_rows"] == 0) and len(r["target_digest"] or "") in (0, 64)


def test_digests_tell_apart_nulls_repeats_and_places(spark):
    versions = [[(1, None, "a")], [(1, "a", None)], [(1, "a", None)] * 2, [(1, "a", "")], [(1, "a", None), (1, "a", "")],
                [(1, "a ", None)], [(1, None, None)]]
    rows = [(i, *row) for i, version in enumerate(versions) for row in version]
    table = spark.createDataFrame(rows, "version long, key long, a string, b string")
    found = {r[0] for i in range(len(versions))
             for r in R.digests(table.where(F.col("version") == i).drop("version"), F.col("key")).select("digest").collect()}
    assert len(found) == len(versions)


def test_crowded_sections_of_a_sketch_are_split(spark):
    pick = random.Random(1)
    source = [(i, pick.randint(0, 9)) for i in range(4000)]
    target = [(k, v + (k % 3 == 0)) for k, v in source if k % 7] + [(k, 1) for k in range(9000, 9100)]
    s, t = (spark.createDataFrame(rows, "key long, value long") for rows in (source, target))
    found = R.sketched_differences(s, t, "key", run_folder(spark, "sketch"), sections=2).collect()
    old, new = dict(source), dict(target)
    wanted = {k: "load" if k not in new else "remove" if k not in old else "replace"
              for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
    assert {r["key"]: r["action"] for r in found} == wanted and len(found) == len(wanted)


def test_rows_of_one_key_that_share_all_cells_are_told_apart(spark):
    # By key and digest alone, both rows of this key fall into the same three cells of any section.
    s, t = (spark.createDataFrame([(21605, value)], "key long, value long") for value in (1, 2))
    assert [tuple(r) for r in R.sketched_differences(s, t, "key", run_folder(spark, "sketch")).collect()] == [(21605, "replace")]


def test_copies_are_paired_in_order(spark):
    kind = "o long, i int, v string"
    source = spark.createDataFrame([(1, 1, "a"), (1, 2, "a"), (1, 3, "a"), (1, 4, None), (2, 1, "a")], kind)
    target = spark.createDataFrame([(1, 1, "a"), (1, 7, "a"), (1, 8, "a"), (1, 9, "a"), (1, 9, "a"), (1, 5, None),
                                    (2, 1, "b"), (2, 2, "b"), (3, 1, "a")], kind)
    found = sorted(tuple(r) for r in R.copied_lines(source, target, "o", "i", ["v"]).drop("v").fillna(0).collect())
    assert found == [(1, 5, 4, "renumbered"), (1, 7, 2, "renumbered"), (1, 8, 3, "renumbered"), (1, 9, 0, "unmatched"),
                     (1, 9, 1, "second_load"), (2, 2, 0, "unmatched"), (3, 1, 0, "unmatched")]


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_refreshed_serve_tables_equal_a_fresh_build(spark, request, which):
    folder, output = request.getfixturevalue(which), run_folder(spark, "serve")
    assert repair.serve_refresh(spark, folder, output=output).count() > 0
    for name, build in {"wh_serve_orders": reconciliation.build_layers,
                        "wh_serve_revenue": reconciliation.serve_monthly_revenue}.items():
        stored = read_table(spark, output, name)
        fresh = build(spark, folder).select(*stored.columns)
        assert stored.exceptAll(fresh).isEmpty() and fresh.exceptAll(stored).isEmpty()
    assert repair.serve_refresh(spark, folder, serve=output).count() == 0
