"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.session import run_folder


def _stored(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def component_roots(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (columns a and b), one node of its component: columns node and root.

    In each round every node moves to the neighbour that comes first in a random
    order, and links between nodes that met disappear, so the number of links falls
    by a fraction each time, for chains as for stars. Rounds are stored in the
    shared folder.
    """
    spark, folder = links.sparkSession, run_folder(links.sparkSession, "components")
    links = _stored(links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a != b").distinct(),
                    f"{folder}/links-0")
    moves: list[DataFrame] = []
    while not links.isEmpty():
        n = len(moves) + 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = F.min(F.struct(F.xxhash64("b", F.lit(n)).alias("order"), F.col("b").alias("node"))).alias("first")
        own = F.struct(F.xxhash64("a", F.lit(n)).alias("order"), F.col("a").alias("node"))
        to = _stored(both.groupBy("a").agg(first).select(
            F.col("a").alias("node"), F.least("first", own)["node"].alias("to")), f"{folder}/moves-{n}")
        moves.append(to)
        links = _stored(
            links.join(to.toDF("a", "new_a"), "a").join(to.toDF("b", "new_b"), "b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
            .where("a != b").distinct(), f"{folder}/links-{n}")
    if not moves:
        return spark.createDataFrame([], "node long, root long")
    roots = moves[0].toDF("node", "root")
    for to in moves[1:]:
        roots = roots.join(to.toDF("root", "next"), "root", "left") \
            .select("node", F.coalesce("next", "root").alias("root"))
    return roots
