"""Finding and mending the orders in which two copies of a table differ.

Rows are compared as multisets: an order is sound if both copies hold the same rows
equally often. NULL equals NULL, and text must be exactly the same.
"""

from __future__ import annotations

from hashlib import md5
from typing import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SLOTS = 32  # cells of each of the three parts of a sketch
GROWTH = 16


def stored(frame: DataFrame, path: str) -> DataFrame:
    """``frame`` as read back from a new folder."""
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def differing_keys(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Keys whose rows differ: ``removed_rows`` of the target and ``loaded_rows`` of the source, and what to do.

    Compares the source's columns. Equal rows are counted before the keys are looked
    at, so a key with a large share of all rows is no burden to one task.
    """
    columns = source.columns
    one, none = F.lit(1), F.lit(0)
    both = source.select(*columns, one.alias("s"), none.alias("t")) \
        .unionAll(target.select(*columns, none.alias("s"), one.alias("t")))
    rows = both.groupBy(*columns).agg(F.sum("s").alias("s"), F.sum("t").alias("t"))
    removed, loaded = F.sum("t").alias("removed_rows"), F.sum("s").alias("loaded_rows")
    action = F.when(F.col("removed_rows") == 0, "load").when(F.col("loaded_rows") == 0, "remove").otherwise("replace")
    return rows.groupBy(key).agg(removed, loaded, F.bool_or(F.col("s") != F.col("t")).alias("differs")) \
        .where("differs").select(key, action.alias("action"), "removed_rows", "loaded_rows")


def reloaded(source: DataFrame, target: DataFrame, differing: DataFrame, key: str, **added: Column) -> DataFrame:
    """The target with the rows of ``differing`` keys taken from the source; all others stay as they are.

    ``added`` gives the target's columns that the source lacks.
    """
    keys = differing.select(F.col(key).alias("differing_key"))
    same = F.col(key).eqNullSafe(F.col("differing_key"))
    return target.join(keys, same, "left_anti").unionByName(source.join(keys, same, "left_semi").withColumns(added))


def row_hash(columns: Sequence[str], seed: int) -> Column:
    """A row's hash as a number that can be added up; whether a value is NULL counts too."""
    return F.xxhash64(F.lit(seed), *[x for c in columns for x in (F.col(c).isNull(), F.col(c))]).cast("decimal(20,0)")


def digests(rows: DataFrame, *groups: Column) -> DataFrame:
    """One digest of 64 characters for the rows of each group, whatever their order.

    Two independent hashes of each row are added up, so Spark combines them before
    the shuffle, and no group has to be sorted or held in one place.
    """
    columns = rows.columns
    sums = [F.sum(row_hash(columns, seed)) for seed in (1, 2)]
    return rows.groupBy(*groups).agg(
        F.count("*").alias("rows"), F.sha2(F.concat_ws(",", F.count("*"), *sums), 256).alias("digest"))


def range_digests(source: DataFrame, target: DataFrame, key: str, width: int, folder: str) -> DataFrame:
    """Digests of both sides by ranges of ``width`` keys, and how many keys differ in each range.

    Each side's digests are made from its own rows and stored under ``folder``, so
    two systems can exchange them instead of their rows. Only the rows of ranges
    that differ are read again.
    """
    number = F.floor(F.col(key) / width).cast("long").alias("range_no")
    columns = source.columns
    s = stored(digests(source, number), f"{folder}/source").toDF("range_no", "source_rows", "source_digest")
    t = stored(digests(target.select(*columns), number), f"{folder}/target") \
        .toDF("range_no", "target_rows", "target_digest")
    ranges = s.join(t, "range_no", "full").withColumn(
        "same", F.coalesce(F.col("source_digest") == F.col("target_digest"), F.lit(False)))
    unequal = ranges.where("!same").select("range_no")

    def again(side: DataFrame) -> DataFrame:
        return side.select(*columns, number).join(unequal, "range_no", "left_semi").select(*columns)

    orders = differing_keys(again(source), again(target), key).groupBy(number).agg(F.count("*").alias("differing"))
    return ranges.join(orders, "range_no", "left").select(
        "range_no", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("source_rows", "target_rows")],
        "source_digest", "target_digest", "same", F.coalesce("differing", F.lit(0)).alias("differing_orders"))


def _places(check: str) -> list[int]:
    """The three cells of an item, one in each part, from its checksum."""
    return [part * SLOTS + int(check[16 + 5 * part:21 + 5 * part], 16) % SLOTS for part in range(3)]


def sketch(keys: DataFrame, sections: int) -> DataFrame:
    """An invertible summary of ``keys`` (key, digest), in ``sections`` of 96 cells each.

    Every item is added to three cells of its section. A cell knows how many items it
    has and the exclusive or of their keys, digests and checksums; so in the
    difference of two summaries, all items that both sides have are gone. The cells
    depend on the number of sections: two items of one key share a section in every
    summary, and if they share all cells in one as well, a larger one tells them apart.
    """
    check = F.md5(F.concat_ws(":", F.lit(sections), "key", "digest").cast("binary"))
    places = F.array(*[
        F.conv(F.substring("check", 17 + 5 * part, 5), 16, 10).cast("int") % SLOTS + part * SLOTS for part in range(3)])
    items = keys.select("key", "digest", F.pmod(F.xxhash64("key"), F.lit(sections)).alias("section"), check.alias("check"))
    return items.select("*", F.explode(places).alias("cell")).groupBy("section", "cell").agg(
        F.count("*").alias("items"), F.bit_xor("key").alias("key"), F.bit_xor("digest").alias("digest"),
        F.bit_xor(F.conv(F.substring("check", 1, 15), 16, 10).cast("long")).alias("check"))


def listed(cells: pd.DataFrame, sections: int) -> pd.DataFrame:
    """The items of one of ``sections`` of a difference: key and side (1 source, -1 target); side 0 if it holds too many.

    A cell with a single item shows it. Taking that item out of its other cells leaves
    more cells with a single one, until none is left.
    """
    left = {row[0]: list(row[1:]) for row in cells[["cell", "items", "key", "digest", "check"]].itertuples(index=False)}
    found, todo = [], list(left)
    while todo:
        items, key, digest, check = left.get(todo.pop(), (0, 0, 0, 0))
        text = md5(f"{sections}:{key}:{digest}".encode()).hexdigest() if abs(items) == 1 else ""
        if not text or int(text[:15], 16) != check:
            continue
        found.append((key, items))
        for place in _places(text):
            cell = left.setdefault(place, [0, 0, 0, 0])
            left[place] = [cell[0] - items, cell[1] ^ key, cell[2] ^ digest, cell[3] ^ check]
            todo.append(place)
    if any(map(any, left.values())):
        found = [(None, 0)]
    return pd.DataFrame({"section": int(cells["section"].iloc[0]), "key": pd.array([k for k, _ in found], "Int64"),
                         "side": pd.array([s for _, s in found], "Int32")})


def sketched_differences(source: DataFrame, target: DataFrame, key: str, folder: str, sections: int = 64) -> DataFrame:
    """The keys (whole numbers) whose rows differ, found from two summaries alone, and what to do about them.

    The summaries' size follows the number of differences, not of rows: sections that
    hold too many to be listed are summed up again in GROWTH times as many, until all
    can be. Each side's keys and summaries are stored under ``folder``.
    """
    def keyed(side: DataFrame, name: str) -> DataFrame:
        rows = digests(side.select(*source.columns), F.col(key).alias("key"))
        return stored(rows.select("key", F.xxhash64("digest").alias("digest")), f"{folder}/{name}-keys")

    sides = {name: keyed(side, name) for name, side in (("source", source), ("target", target))}
    found = None
    while True:
        cells = [stored(sketch(keys, sections), f"{folder}/{name}-{sections}") for name, keys in sides.items()]
        sums = {"items": F.sum, "key": F.bit_xor, "digest": F.bit_xor, "check": F.bit_xor}
        apart = cells[0].unionByName(cells[1].withColumn("items", -F.col("items"))) \
            .groupBy("section", "cell").agg(*[f(c).alias(c) for c, f in sums.items()]) \
            .where("items != 0 OR key != 0 OR digest != 0 OR check != 0")
        items = stored(apart.groupBy("section").applyInPandas(lambda cells: listed(cells, sections), "section long, key long, side int"),
                       f"{folder}/found-{sections}")
        found = found.unionAll(items) if found else items
        crowded = items.where("side = 0").select("section")
        if crowded.isEmpty():
            break
        section = F.pmod(F.xxhash64("key"), F.lit(sections)) == F.col("section")
        sides = {name: keys.join(crowded, section, "left_semi") for name, keys in sides.items()}
        sections *= GROWTH
    action = F.when(F.min("side") == 1, "load").when(F.max("side") == -1, "remove").otherwise("replace")
    return found.where("side != 0").groupBy(F.col("key").alias(key)).agg(action.alias("action"))


def copied_lines(source: DataFrame, target: DataFrame, order: str, line: str, values: Sequence[str]) -> DataFrame:
    """Target lines that no source line has the number of, and the source line that each is a copy of.

    Alike lines of an order are paired one to one by ascending number: first with
    source lines that the target lacks (renumbered), then with those it has
    (second_load). The source's lines are numbered in this order, so one number says
    which two belong together.
    """
    alike = [order, *values]
    columns = [order, line, *values]
    lines = source.select(*columns, F.lit(True).alias("given")).unionAll(target.select(*columns, F.lit(False).alias("given")))
    numbered = Window.partitionBy(order, line)
    lines = lines.withColumns({"in_source": F.bool_or("given").over(numbered), "in_target": F.bool_or(~F.col("given")).over(numbered)})
    turn = F.row_number().over(Window.partitionBy(*alike, "given").orderBy(F.col("given") & F.col("in_target"), line))
    extra, partner = ~F.col("given"), F.when(F.col("given"), F.struct(line, "in_target"))
    pairs = lines.where("given OR NOT in_source").withColumn("turn", turn).groupBy(*alike, "turn").agg(
        F.bool_or(extra).alias("extra"), F.max(F.when(extra, F.col(line))).alias(line), F.max(partner).alias("partner"))
    kind = F.when(F.col("partner").isNull(), "unmatched").when(F.col("partner.in_target"), "second_load").otherwise("renumbered")
    return pairs.where("extra").select(
        order, line, F.col("partner")[line].alias(f"source_{line}"), kind.alias("kind"), *values)
