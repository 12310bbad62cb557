"""A Merkle manifest of a dataset: one root digest, and for every row a proof that it belongs to it.

Rows are the leaves of one tree for each group, in a stated order. Every two
neighbours are hashed together, level by level; a last one without a neighbour is
hashed alone. The roots of the groups are the leaves of one more tree, whose root
stands for the whole dataset.

Trees are built and read in blocks of 4,096 consecutive nodes, so no task holds more
than one block, however many rows a group has. The top nodes of all blocks are the
leaves of the next, much smaller tree of blocks, until one node is left.

Proofs come from a multiproof. The leaves of a block share most of their way to the
root: the block works out which nodes it lacks that it can't derive from its own
leaves, fetches each of them once, derives everything in between, and then writes
down every leaf's own proof.

Defined results: leaves that share their place in the order are ordered by digest;
repeated rows are leaves of their own. Rows without a group have a tree of their own,
which comes first. An empty table has no leaves and no root.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from concord.session import run_folder
from concord.sources.tables import read_table

LEVELS = 12  # a block holds two to this power of nodes
TAMPERED = 7


def field_text(*fields: str | Column) -> Column:
    """Columns as one unambiguous text: each with its length in bytes before it, nulls as a dash."""
    def one(field: str | Column) -> Column:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.concat(*map(one, fields))


def level_above(digests: list[str]) -> list[str]:
    """Digests of neighbours taken together; the last one may be alone."""
    return [sha256("".join(digests[i:i + 2]).encode()).hexdigest() for i in range(0, len(digests), 2)]


def missing_nodes(places: np.ndarray, counts: list[int]) -> list[tuple[int, int]]:
    """Level and place of every node that these leaves lack for their proofs, each once.

    ``counts`` has the number of nodes of each level. Going up, a neighbour is lacking
    unless it is known itself; parents of known nodes are derived.
    """
    known, lacking = np.unique(places), []
    for level, count in enumerate(counts[:-1]):
        beside = known ^ 1
        beside = beside[(beside < count) & ~np.isin(beside, known)]
        lacking += [(level, int(place)) for place in beside]
        known = np.unique(known >> 1)
    return lacking


def level_counts(leaves: int) -> list[int]:
    """Number of nodes of each level, from the leaves to the root."""
    counts = [leaves]
    while counts[-1] > 1:
        counts.append(-(-counts[-1] // 2))
    return counts


def _stored(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def numbered(leaves: DataFrame, folder: str) -> DataFrame:
    """Leaves with their ``place`` in their tree and the number of ``leaves`` that it has.

    ``leaves`` has tree, rank, digest and any other columns. Rows are sorted over
    ranges and stored, so a place is a row's number within its range plus the number
    of the tree's rows in earlier ranges.
    """
    order = ["tree", "rank", "digest"]
    rows = _stored(leaves.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("row", F.monotonically_increasing_id()), f"{folder}/sorted")
    rows = rows.withColumn("part", F.shiftright("row", 33))
    tree = Window.partitionBy("tree")
    starts = _stored(
        rows.groupBy("tree", "part").agg(F.count("*").alias("rows"), F.min("row").alias("first"))
        .withColumn("leaves", F.sum("rows").over(tree))
        .withColumn("start", F.sum("rows").over(tree.orderBy("part")) - F.col("rows") - F.col("first"))
        .drop("rows", "first"), f"{folder}/starts")
    return rows.join(starts, ["tree", "part"]).withColumn("place", F.col("row") + F.col("start")) \
        .drop("row", "part", "start")


def _block() -> Column:
    return F.shiftright("place", LEVELS).alias("block")


def tree_nodes(leaves: DataFrame, folder: str) -> DataFrame:
    """Nodes of all trees from the top of each block of leaves to the root: tree, level, place, digest.

    ``top`` marks the root of each tree.
    """
    kind = "tree string, level int, place long, leaves long, digest string, top boolean"

    def hashed(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        first = {name: block[name][0].as_py() for name in ("tree", "level", "place", "leaves")}
        height, level, place = len(level_counts(first["leaves"])) - 1, first["level"], first["place"]
        digests, nodes = block["digest"].to_pylist(), []
        end = min(level + LEVELS, height)
        while level < end:
            digests, level, place = level_above(digests), level + 1, place >> 1
            if first["level"] or level == end:  # other blocks need nothing from inside a block of leaves
                nodes += [(level, place + i, digest) for i, digest in enumerate(digests)]
        if not height:
            nodes = [(0, 0, digests[0])]
        levels, places, digests = zip(*nodes)
        return pa.table({
            "tree": [first["tree"]] * len(nodes), "level": pa.array(levels, pa.int32()), "place": places,
            "leaves": [first["leaves"]] * len(nodes), "digest": digests,
            "top": [level == height for level in levels]})

    most = leaves.agg(F.max("leaves")).first()[0] or 0
    below = leaves.select("tree", F.lit(0).alias("level"), "place", "leaves", "digest")
    found = None
    for level in range(0, max(len(level_counts(most)) - 1, 1), LEVELS):
        nodes = _stored(below.groupBy("tree", _block()).applyInArrow(hashed, kind), f"{folder}/nodes-{level}")
        found = found.unionByName(nodes) if found else nodes
        below = nodes.where((F.col("level") == level + LEVELS) & ~F.col("top")).drop("top")
    return found


def proofs(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """Leaves with ``root``, ``height`` and ``siblings``: what to hash them with on each level, empty where alone."""
    levels = LEVELS
    lacking = F.udf(lambda block, count: missing_nodes(
        np.arange(block << levels, min((block + 1) << levels, count)), level_counts(count)),
        "array<struct<level: int, place: long>>")
    block = F.explode(F.sequence(F.lit(0).cast("long"), F.shiftright(F.col("leaves") - 1, LEVELS))).alias("block")
    fetched = nodes.where("top").select("tree", "leaves", block) \
        .select("tree", "block", F.inline(lacking("block", "leaves"))) \
        .join(nodes.select("tree", "level", "place", "digest"), ["tree", "level", "place"])

    def expand(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
        places, count = leaves["place"].to_numpy(), leaves["leaves"][0].as_py()
        known = dict(zip(places.tolist(), leaves["digest"].to_pylist()))
        others: dict[int, dict[int, str]] = {}
        for node in fetched.select(["level", "place", "digest"]).to_pylist():
            others.setdefault(node["level"], {})[node["place"]] = node["digest"]
        columns = []
        for level in range(len(level_counts(count)) - 1):
            known |= others.get(level, {})
            columns.append([known.get(place, "") for place in ((places >> level) ^ 1).tolist()])
            known = {place: level_above([known[2 * place], *filter(None, [known.get(2 * place + 1)])])[0]
                     for place in {place >> 1 for place in known}}
        siblings = list(zip(*columns)) or [()] * len(places)
        return leaves.append_column("siblings", pa.array(siblings, pa.list_(pa.string()))) \
            .append_column("height", pa.array([len(columns)] * len(places), pa.int32())) \
            .append_column("root", pa.array([known[0]] * len(places)))

    kind = StructType([*leaves.schema, *StructType.fromDDL("siblings array<string>, height int, root string")])
    return leaves.groupBy("tree", _block()).cogroup(fetched.groupBy("tree", "block")).applyInArrow(expand, kind)


def manifest(leaves: DataFrame) -> DataFrame:
    """The leaves with the proof that they belong to the dataset.

    ``leaves`` has group (a text), rank, digest and any other columns. Added, in place
    of columns of these names, are group_root, root, ``siblings`` from the leaf to the
    root, and ``turns``, whose bits say from the lowest on whether the sibling comes first.
    """
    spark, folder = leaves.sparkSession, run_folder(leaves.sparkSession, "manifest")
    # A text that is never null, in the order of the groups.
    tree = F.coalesce(F.concat(F.lit("="), "group"), F.lit(""))
    leaves = leaves.drop("group_root", "root", "siblings", "turns")
    rows = numbered(leaves.select(F.struct("*").alias("leaf"), tree.alias("tree"), "rank", "digest"), f"{folder}/rows")
    nodes = tree_nodes(rows, f"{folder}/rows")
    roots = numbered(nodes.where("top").select(F.lit("").alias("tree"), F.col("tree").alias("rank"), "digest"),
                     f"{folder}/groups")
    groups = _stored(proofs(roots, tree_nodes(roots, f"{folder}/groups")).select(
        F.col("rank").alias("tree"), F.col("digest").alias("group_root"), F.col("root").alias("dataset_root"),
        F.col("siblings").alias("above"), F.col("place").alias("group_place")), f"{folder}/group-proofs")
    return proofs(rows, nodes).join(groups, "tree").select(
        "leaf.*", "group_root", F.col("dataset_root").alias("root"), F.concat("siblings", "above").alias("siblings"),
        F.col("place").bitwiseOR(F.call_function("shiftleft", "group_place", "height")).alias("turns"))


def folded(digest: Column, siblings: Column, turns: Column) -> Column:
    """The root that a leaf's digest leads to by its proof."""
    start = F.struct(digest.alias("digest"), turns.alias("turns"))

    def up(node: Column, sibling: Column) -> Column:
        both = F.when(node["turns"] % 2 == 1, F.concat(sibling, node["digest"])) \
            .otherwise(F.concat(node["digest"], sibling))
        return F.struct(F.sha2(both, 256).alias("digest"), F.shiftright(node["turns"], 1).alias("turns"))

    return F.aggregate(siblings, start, up)["digest"]


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents, by language, and whether each document as it is now still belongs to it.

    One in seven documents has a number of characters that isn't the recorded one.
    """
    names = ["doc_id", "source", "lang", "n_chars", "text"]
    docs = read_table(spark, folder, "documents")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % TAMPERED == 0
    leaf = F.sha2(field_text(*names), 256)
    rows = docs.select(
        "doc_id", F.col("lang").alias("group"), F.col("doc_id").alias("rank"), leaf.alias("digest"),
        F.when(changed & F.col("n_chars").isNotNull(), F.sha2(field_text(
            "doc_id", "source", "lang", F.try_add("n_chars", F.lit(1)), "text"), 256)).alias("now"))
    proven = manifest(rows).withColumn(
        "folded_root", folded(F.coalesce("now", "digest"), F.col("siblings"), F.col("turns")))
    return proven.select(
        "doc_id", F.col("digest").alias("leaf"), F.col("group_root").alias("subroot"), "root",
        F.sha2(F.array_join("siblings", ""), 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
