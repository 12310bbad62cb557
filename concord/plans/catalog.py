"""Catalog jobs over project artifacts (``project_artifacts``) and code changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.operators import catalog as C
from concord.session import run_folder, shared_dir
from concord.sources.tables import read_table


def _nodes(spark: SparkSession, folder: str) -> DataFrame:
    return C.model_nodes(read_table(spark, folder, "project_artifacts"))


def model_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every model node of every project's manifest with path, layer, schema and SQL."""
    return C.model_inventory(_nodes(spark, folder))


def lineage_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Direct lineage edges of every model: source tables and referenced models."""
    return C.lineage_edges(_nodes(spark, folder))


def model_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Columns and types of each model, catalog first, manifest as the fallback."""
    cols = C.model_columns(_nodes(spark, folder))
    return cols.select("project_id", "model", "ordinal", "column", "data_type", "provenance")


def _dictionary(artifacts: DataFrame) -> DataFrame:
    return C.data_dictionary(C.model_columns(C.model_nodes(artifacts)))


def data_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Data-dictionary rows for every column of every serve model."""
    return _dictionary(read_table(spark, folder, "project_artifacts"))


def changed_models(spark: SparkSession, folder: str) -> DataFrame:
    """Model SQL files each code change's diff mentions, in first-seen order."""
    return C.changed_models(read_table(spark, folder, "change_requests"))


def docs_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Which changed models get their documentation regenerated, with skip reasons."""
    changed = C.changed_models(read_table(spark, folder, "change_requests"))
    return C.docs_worklist(changed, _nodes(spark, folder))


def lineage_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Every model's full upstream lineage with the least distance."""
    shared_dir(spark)
    nodes = _nodes(spark, folder)
    return C.lineage_closure(C.lineage_edges(nodes), nodes)


def change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per code change, its changed models and every model downstream of them."""
    shared_dir(spark)
    nodes = _nodes(spark, folder)
    changed = C.changed_models(read_table(spark, folder, "change_requests"))
    closure = C.lineage_closure(C.lineage_edges(nodes), nodes, by_kind=True)
    return C.change_impact(changed, nodes, closure)


def model_docs_refresh(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Rebuild the serve data dictionary of projects whose changes touch model files.

    Writes the docs worklist and replaces the dictionary partitions of the
    refreshed projects under ``output`` (other projects' partitions stay as
    they are). Returns the refreshed projects' dictionary rows.
    """
    base = output or run_folder(spark, "model_docs")
    artifacts = read_table(spark, folder, "project_artifacts")
    changed = C.changed_models(read_table(spark, folder, "change_requests"))
    nodes = C.model_nodes(artifacts)
    C.docs_worklist(changed, nodes).write.mode("overwrite").parquet(f"{base}/docs_worklist")
    refreshed = spark.read.parquet(f"{base}/docs_worklist").select("project_id").distinct()
    # A project without rows keeps one empty row, so that its old rows are replaced too.
    rows = refreshed.join(_dictionary(artifacts), "project_id", "left")
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("project_id").parquet(f"{base}/data_dictionary"))
    stored = spark.read.parquet(f"{base}/data_dictionary")
    return stored.where("model is not null").join(refreshed, "project_id", "left_semi").select(
        F.col("project_id").cast("long"), "model", "field", "data_type", "description")
