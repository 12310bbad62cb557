"""Whitening of embeddings by shifted CholeskyQR.

Whitened vectors have no correlations and the same spread in every direction. The
directions are the singular vectors of the centred rows A, found from a triangular
factor R with A = QR, where Q has orthonormal columns. Squaring A once would lose
every direction with less than about 1e-8 of the greatest spread. So each pass over
the table applies the triangular solves found so far to its rows, sums up their
products, and factorises that small matrix; the first factor comes from a matrix
with a little added to its diagonal, which keeps the factorisation possible. After
two to five passes the rows are orthonormal. The product of all factors is R, and
its singular values and vectors are those of A.

Entries are whole numbers, floor(scale * x) + offset, and rows are centred exactly:
count * entry - sum fits a 64-bit integer. Only matrices as wide as a vector reach
the driver, whatever the number of rows.

Defined results: vectors that are null, hold a null or a value that isn't finite, or
reach 2**40 once scaled take no part. Neither do empty ones and those whose length
isn't the most frequent one (of equally frequent ones, the greatest). Repeated rows
count and are returned as often as they occur. Directions without any spread have no
component. ``deviation`` is null where it exceeds a 64-bit integer. An empty table
gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.sources.tables import read_table

SCALE = 64
OFFSET = 1_000_000
COMPONENTS = 32
LARGEST = 2.0**40
PASSES = 12
ORTHONORMAL = 1e-12
EPSILON = np.finfo(float).eps
ROUNDING = 100 * EPSILON  # for each entry, a share of the greatest spread that is no spread


class Whitening(NamedTuple):
    """What turns rows of whole numbers into whitened ones."""

    count: int
    sums: np.ndarray
    directions: np.ndarray  # one column for each component, by falling variance
    variances: np.ndarray
    explained: np.ndarray


def whole_vectors(table: DataFrame, scale: int = SCALE, offset: int = OFFSET) -> DataFrame:
    """Valid vectors as whole numbers: vec_id and ``entries``."""
    def entry(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < LARGEST, F.floor(scaled).cast("long") + offset)

    return table.select("vec_id", F.transform("embedding", entry).alias("entries")) \
        .where((F.size("entries") > 0) & F.forall("entries", F.isnotnull))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The entries of a batch of equally long vectors, one row for each."""
    return batch.column("entries").flatten().to_numpy().reshape(batch.num_rows, -1)


def _summed(vectors: DataFrame, width: int, products: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of a symmetric matrix that ``products`` makes of each batch of rows."""
    upper = np.triu_indices(width)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            if batch.num_rows:
                total += products(_matrix(batch))
        yield pa.RecordBatch.from_pydict({"cell": np.arange(len(upper[0])), "value": total[upper]})

    cells = vectors.select("entries").mapInArrow(add_up, "cell long, value double") \
        .groupBy("cell").agg(F.sum("value").alias("value")).toPandas().sort_values("cell")
    total = np.zeros((width, width))
    total[upper] = cells["value"]
    return np.triu(total) + np.triu(total, 1).T


def centred(entries: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """Entries less their mean; the difference is taken in whole numbers, before it is rounded."""
    return (entries * count - sums) / count


def orthogonal_rows(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """Rows after a triangular solve for each factor."""
    for factor in factors:
        rows = np.linalg.solve(factor.T, rows.T).T
    return rows


def _factor(products: np.ndarray, shift: float) -> np.ndarray:
    """The upper triangular factor, with as much added to the diagonal as it takes."""
    while True:
        try:
            return np.linalg.cholesky(products + shift * np.eye(len(products))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, len(products) * EPSILON * np.trace(products))


def triangular_factor(vectors: DataFrame, count: int, sums: np.ndarray) -> np.ndarray:
    """R of the centred rows; each pass over ``vectors`` makes their orthogonal form more exact."""
    width, factors = len(sums), []
    whole = np.eye(width)
    for _ in range(PASSES):
        def products(entries: np.ndarray, known: tuple = tuple(factors)) -> np.ndarray:
            rows = orthogonal_rows(centred(entries, count, sums), known)
            return rows.T @ rows

        gram = _summed(vectors, width, products)
        # Without spread in some direction the products become a projection instead of the identity,
        # which takes out what the shifts have put there.
        if not gram.any() or factors and np.abs(gram @ gram - gram).max() < ORTHONORMAL * width:
            return gram @ whole
        shift = 0.0 if factors else 11 * width * (min(count, 1e6) + width) * EPSILON * np.trace(gram)
        factors.append(_factor(gram, shift))
        whole = factors[-1] @ whole
    return whole


def fitted_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Mean, directions and variances of equally long ``vectors``; None if there are none."""
    rows = vectors.select(F.posexplode("entries").alias("place", "entry")).groupBy("place") \
        .agg(F.count("*").alias("count"), F.sum("entry").alias("sum")).orderBy("place").collect()
    if not rows:
        return None
    count, sums = rows[0]["count"], np.array([r["sum"] for r in rows], np.int64)
    _, spread, directions = np.linalg.svd(triangular_factor(vectors, count, sums))
    real = (spread > ROUNDING * len(sums) * spread[0])[:components]
    variances = spread**2 / count
    return Whitening(count, sums, directions[:components][real].T, variances[:components][real],
                     (variances / max(variances.sum(), EPSILON))[:components][real])


def whitened(table: DataFrame, components: int = COMPONENTS, scale: int = SCALE, offset: int = OFFSET) -> DataFrame:
    """Every valid vector with its whitened values.

    Returns vec_id, count (of vectors), deviation (the squared distance from the mean
    times the squared count), values (one for each component), explained (each
    component's share of the variance) and identity_error (how far the covariance of
    the values is from the identity, at most).
    """
    spark = table.sparkSession
    kind = ("vec_id long, count long, deviation long, values array<double>, explained array<double>, "
            "identity_error double")
    vectors = whole_vectors(table, scale, offset)
    length = vectors.groupBy(F.size("entries").alias("length")).count() \
        .orderBy(F.desc("count"), F.desc("length")).first()
    if length is None:
        return spark.createDataFrame([], kind)
    vectors = vectors.where(F.size("entries") == length["length"])
    model = fitted_whitening(vectors, components)
    shared = spark.sparkContext.broadcast(model)
    width = len(model.variances)

    def values_of(entries: np.ndarray) -> np.ndarray:
        model = shared.value
        return centred(entries, model.count, model.sums) @ model.directions / np.sqrt(model.variances)

    def products(entries: np.ndarray) -> np.ndarray:
        values = values_of(entries)
        return values.T @ values

    error = float(np.abs(_summed(vectors, width, products) / model.count - np.eye(width)).max()) if width else 0.0

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            entries = _matrix(batch)
            apart = entries * model.count - model.sums
            fits = (apart.astype(float)**2).sum(1) < 2.0**63 * (1 - 1e-9)
            ends = pa.array(np.arange(n + 1, dtype=np.int32) * width)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id"), pa.array(np.full(n, model.count)),
                pa.array((apart * apart).sum(1), mask=~fits),
                pa.ListArray.from_arrays(ends, pa.array(values_of(entries).ravel())),
                pa.ListArray.from_arrays(ends, pa.array(np.tile(model.explained, n))),
                pa.array(np.full(n, error))], names=kind_names)

    kind_names = ["vec_id", "count", "deviation", "values", "explained", "identity_error"]
    return vectors.mapInArrow(turn, kind)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened values of every embedding, one row for each."""
    rows = whitened(read_table(spark, folder, "embeddings"))
    values = rows.select("*", F.posexplode(F.arrays_zip("values", "explained")).alias("place", "c"))
    return values.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.col("count").alias("n"), "deviation",
        F.col("c.values").alias("whitened"), F.col("c.explained").alias("explained"), "identity_error")
