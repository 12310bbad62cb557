"""Exact top-k search by inner product over norm-sorted blocks of vectors.

Vectors lie in blocks in descending order of length, so a block whose longest
vector times the query's length stays below the query's best k scores can be left
out. In the blocks that remain, vectors are rotated by the singular vectors of
the whole table: the leading coordinates then hold most of every product, and by
Cauchy and Schwarz the rest can't exceed the product of both residual lengths.
Only vectors whose bound reaches the query's k-th score so far, which comes from
the block of the longest vectors, are scored exactly.

Queries travel in blocks too, each of which meets every block of vectors once; no
task holds more than one of each.

Defined results: components are floor(scale * x). Vectors that are null, or hold a
null or a value that isn't finite, take no part. Shorter vectors count as ending
in zeros. Of several rows with one id, one takes part, and a query never finds its
own id. Equal scores go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from concord.session import run_folder
from concord.sources.tables import read_table

BLOCK = 4096
QUERIES = 1024
LEADING = 0.25  # share of the rotated coordinates in the first sum
SCALE = 256
TOP = 5
EXACT = 2.0**53  # whole numbers up to here are exact as doubles


def whole_vectors(table: DataFrame, scale: int = SCALE) -> DataFrame:
    """Valid vectors as whole numbers: vec_id, values and their squared length."""
    valid = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    values = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return table.where(F.col("embedding").isNotNull() & valid).select("vec_id", values.alias("values")) \
        .dropDuplicates(["vec_id"]).withColumn(
            "length2", F.aggregate("values", F.lit(0.0), lambda total, x: total + x * x))


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    matrix = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        matrix[i, :len(row)] = row
    return matrix


def rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of the table, from its sums of products; width squared numbers reach the driver."""
    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            matrix = _matrix(batch["values"], width)
            total += matrix.T @ matrix
        yield pd.DataFrame({"cell": range(width * width), "value": total.ravel()})

    cells = vectors.select("values").mapInPandas(products, "cell int, value double") \
        .groupBy("cell").agg(F.sum("value").alias("value")).toPandas().sort_values("cell")
    return np.linalg.eigh(cells["value"].to_numpy().reshape(width, width))[1][:, ::-1]


def _packed(vectors: DataFrame, width: int, rows: int) -> DataFrame:
    """One row for up to ``rows`` vectors of a partition: ids in order, values and the greatest length."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), rows):
                part = batch.iloc[i:i + rows].sort_values("vec_id")
                yield pd.DataFrame({
                    "ids": [part["vec_id"].to_numpy(np.int64).tobytes()],
                    "matrix": [_matrix(part["values"], width).tobytes()],
                    "longest": [float(part["length2"].max()) ** 0.5]})

    return vectors.mapInPandas(pack, "ids binary, matrix binary, longest double")


def longest_block(blocks: DataFrame) -> Row:
    """The block of the longest vectors. Blocks are compared by their lengths alone, so one matrix is fetched."""
    place = blocks.select("range", "longest").orderBy("range", F.desc("longest")).first()
    return blocks.where((F.col("range") == place["range"]) & (F.col("longest") == place["longest"])).first()


def _best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, top: int,
          floor: np.ndarray, turned: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query's best vectors of one block that can reach its floor: query, ids and scores."""
    lead = max(1, int(LEADING * queries.shape[1]))
    q, v = queries @ turned, vectors @ turned
    rest = np.outer(np.linalg.norm(q[:, lead:], axis=1), np.linalg.norm(v[:, lead:], axis=1))
    bound = q[:, :lead] @ v[:, :lead].T + rest
    hopeful = bound * (1 + 1e-9) + 1e-3 + 1e-9 * np.abs(rest) >= floor[:, None]
    hopeful &= query_ids[:, None] != ids
    some = hopeful.any(0).nonzero()[0]
    if not len(some):
        return
    largest = np.linalg.norm(queries, axis=1).max() * np.linalg.norm(vectors, axis=1).max()
    kind = np.float64 if largest < EXACT else np.int64
    scores = queries.astype(kind) @ vectors[some].astype(kind).T
    hopeful = hopeful[:, some]
    for i in range(len(queries)):
        places = hopeful[i].nonzero()[0]
        if len(places) > top:
            own = scores[i, places]
            places = places[own >= np.partition(own, -top)[-top]]
        places = places[np.argsort(-scores[i, places], kind="stable")][:top]
        if len(places):
            yield i, ids[some[places]], scores[i, places].astype(np.int64)


def top_products(table: DataFrame, is_query: Column, top: int = TOP, scale: int = SCALE) -> DataFrame:
    """The ``top`` greatest inner products of each query with all other vectors.

    Returns query_id, rank, vec_id and score.
    """
    spark, folder = table.sparkSession, run_folder(table.sparkSession, "products")
    whole_vectors(table, scale).write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")
    count, width, queries = vectors.agg(
        F.count("*"), F.max(F.size("values")), F.count_if(is_query)).first()
    if not count or not width:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    turned = rotation(vectors, width)

    ranges = vectors.repartitionByRange(-(-count // BLOCK), F.desc("length2"), "vec_id")
    _packed(ranges, width, BLOCK).withColumn("range", F.spark_partition_id()) \
        .write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    first = longest_block(blocks)
    shared = spark.sparkContext.broadcast((turned, bytes(first["ids"]), bytes(first["matrix"])))

    def unpack(ids: bytes, matrix: bytes) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(ids, np.int64), np.frombuffer(matrix).reshape(-1, width)

    @F.pandas_udf("binary")
    def floors(ids: pd.Series, matrices: pd.Series) -> pd.Series:
        turned, *longest = shared.value
        known, vectors = unpack(*longest)
        found = []
        for pair in zip(ids, matrices):
            query_ids, queries = unpack(*pair)
            floor = np.full(len(queries), -np.inf)
            for i, _, scores in _best(queries, query_ids, vectors, known, top, floor.copy(), turned):
                if len(scores) == top:
                    floor[i] = scores[-1]
            found.append(floor.tobytes())
        return pd.Series(found)

    @F.pandas_udf("array<struct<query_id: long, vec_id: long, score: long>>")
    def search(ids: pd.Series, matrices: pd.Series, floor: pd.Series, longest: pd.Series,
               block_ids: pd.Series, block_matrices: pd.Series, block_longest: pd.Series) -> pd.Series:
        results = []
        for q_ids, q, low, q_longest, v_ids, v, v_longest in zip(
                ids, matrices, floor, longest, block_ids, block_matrices, block_longest):
            low, rows = np.frombuffer(low), []
            if q_longest * v_longest * (1 + 1e-9) >= low.min():
                query_ids, queries = unpack(q_ids, q)
                known, vectors = unpack(v_ids, v)
                for i, found, scores in _best(queries, query_ids, vectors, known, top, low, shared.value[0]):
                    rows += [{"query_id": query_ids[i], "vec_id": a, "score": b} for a, b in zip(found, scores)]
            results.append(rows)
        return pd.Series(results)

    last = blocks.agg(F.max("range")).first()[0]
    asked = _packed(vectors.where(is_query).repartition(max(1, -(-queries // QUERIES))), width, QUERIES) \
        .withColumn("floor", floors("ids", "matrix")) \
        .select(F.struct("*").alias("q"), F.explode(F.sequence(F.lit(0), F.lit(last))).alias("range"))
    # Stored blocks look small, being compressed. Merging keeps them from being sent whole to every task through the driver.
    asked, blocks = (side.repartition(last + 1, "range") for side in (asked, blocks))
    found = asked.hint("merge").join(blocks, "range").select(F.explode(search(
        "q.ids", "q.matrix", "q.floor", "q.longest", "ids", "matrix", "longest")).alias("found")).select("found.*")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top) \
        .select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
