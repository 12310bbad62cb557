"""Model metadata as tables: inventory, lineage, columns and data dictionary.

Each row of the artifacts table holds one warehouse project's manifest (a
JSON object whose ``nodes`` map node ids to model, test and seed nodes) and
optionally its catalog (column names, types and positions as built). JSON is
parsed by Spark with declared schemas; map order follows the JSON text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.functions.text import changed_model_names, strip_unicode

# Manifest nodes as far as the catalog tables need them. Each ref stays raw
# JSON text because refs come both as {"name": ...} objects and as lists.
MANIFEST_SCHEMA = (
    "struct<nodes: map<string, struct<resource_type: string, name: string, path: string, "
    "schema: string, sources: array<array<string>>, refs: array<string>, "
    "columns: map<string, struct<name: string, data_type: string, description: string>>, "
    "compiled_code: string, raw_code: string, compiled_path: string>>>"
)
CATALOG_SCHEMA = (
    "struct<nodes: map<string, struct<columns: map<string, "
    "struct<name: string, type: string, index: int>>>>>"
)

# Layers whose changed models get their documentation regenerated.
DOCUMENTED_LAYERS = ("landing", "prep", "serve")


def model_nodes(artifacts: DataFrame) -> DataFrame:
    """Every model node: project, node id, name, path, layer, schema, SQL and columns.

    Both JSON documents of a project sit in the same row, so each model's
    catalog entry is looked up inside the row (no join): ``in_catalog`` says
    whether the project's catalog holds the node, ``catalog_columns`` are its
    columns there.
    """
    manifest = F.from_json("manifest_json", MANIFEST_SCHEMA)["nodes"]
    catalog = F.from_json("catalog_json", CATALOG_SCHEMA)["nodes"]
    entries = F.transform(F.map_entries(manifest), lambda e: F.struct(
        e["key"].alias("node_id"), e["value"].alias("node"),
        F.coalesce(F.map_contains_key(catalog, e["key"]), F.lit(False)).alias("in_catalog"),
        F.element_at(catalog, e["key"])["columns"].alias("catalog_columns")))
    nodes = artifacts.select("project_id", F.explode(entries).alias("e")).select("project_id", "e.*")
    n = F.col("node")
    sql = F.coalesce(F.nullif(n["compiled_code"], F.lit("")), F.nullif(n["raw_code"], F.lit("")), F.lit(""))
    return nodes.where(n["resource_type"] == "model").select(
        "project_id", "node_id",
        n["name"].alias("name"),
        F.regexp_replace(n["path"], r"\\", "/").alias("path"),
        F.split(strip_unicode(n["path"]), r"[\\/]")[0].alias("layer"),
        F.coalesce(n["schema"], F.lit("")).alias("schema_name"),
        sql.alias("sql"),
        n["sources"].alias("sources"),
        n["refs"].alias("refs"),
        n["columns"].alias("manifest_columns"),
        "in_catalog", "catalog_columns")


def model_inventory(nodes: DataFrame) -> DataFrame:
    return nodes.select("project_id", "node_id", "name", "path", "layer", "schema_name", "sql")


def lineage_edges(nodes: DataFrame) -> DataFrame:
    """Direct, de-duplicated edges from each model to its source tables and refs.

    A source ``[a, b]`` gives parent ``a.b``; a ref gives its ``name`` when it
    is an object and its first item when it is a list. Sources and refs are
    turned into one array per model and exploded once.
    """
    def ref_name(r):
        return (F.when(F.ltrim(r).startswith("{"), F.get_json_object(r, "$.name"))
                .when(F.ltrim(r).startswith("["), F.get_json_object(r, "$[0]"))
                .otherwise(r))
    sources = F.transform(F.coalesce("sources", F.array()),
                          lambda x: F.struct(F.array_join(x, ".").alias("parent"), F.lit("source").alias("kind")))
    refs = F.transform(F.coalesce("refs", F.array()),
                       lambda r: F.struct(ref_name(r).alias("parent"), F.lit("ref").alias("kind")))
    edges = nodes.select("project_id", F.col("name").alias("model"),
                         F.explode(F.concat(sources, refs)).alias("e"))
    return (edges.select("project_id", "model", "e.parent", "e.kind")
            .where(F.col("parent").isNotNull()).distinct())


def model_columns(nodes: DataFrame) -> DataFrame:
    """Each model's columns with types, from the catalog when it covers the model.

    The choice is per model: catalog columns ordered by ``index`` (named by
    their ``name`` field, since keys may be upper case), else manifest columns
    in JSON order with type 'unknown' when missing or empty. ``ordinal`` is the
    1-based position in that order.
    """
    from_catalog = F.array_sort(F.transform(
        F.map_values(F.col("catalog_columns")),
        lambda c: F.struct(c["index"].alias("i"), c["name"].alias("column"), c["type"].alias("data_type"))))
    from_manifest = F.transform(
        F.map_entries(F.col("manifest_columns")),
        lambda e: F.struct(F.lit(0).alias("i"), e["key"].alias("column"),
                           F.coalesce(F.nullif(e["value"]["data_type"], F.lit("")), F.lit("unknown")).alias("data_type")))
    use_catalog = F.col("in_catalog")
    chosen = F.when(use_catalog, F.coalesce(from_catalog, F.array())).otherwise(
        F.coalesce(from_manifest, F.array()))
    exploded = nodes.select("project_id", "node_id", F.col("name").alias("model"), "manifest_columns",
                        F.when(use_catalog, "catalog").otherwise("manifest").alias("provenance"),
                        F.posexplode(chosen).alias("pos", "c"))
    return exploded.select("project_id", "node_id", "model", (F.col("pos") + 1).alias("ordinal"),
                           F.col("c.column").alias("column"), F.col("c.data_type").alias("data_type"),
                           "provenance", "manifest_columns")


def data_dictionary(columns: DataFrame) -> DataFrame:
    """Columns of models named ``serve_*`` with their stripped manifest descriptions."""
    entry = F.element_at(F.col("manifest_columns"), F.col("column"))
    description = F.nullif(strip_unicode(entry["description"]), F.lit(""))
    return (columns.where(F.col("model").startswith("serve_"))
            .select("project_id", "model", F.col("column").alias("field"), "data_type",
                    description.alias("description")))


def changed_models(changes: DataFrame) -> DataFrame:
    """Per change (one per run), model names its diff mentions, with 1-based position."""
    per_run = changes.dropDuplicates(["run_id"]).select(
        "run_id", "project_id", changed_model_names(F.col("sql_diff")).alias("names"))
    return per_run.select("run_id", "project_id", F.posexplode("names").alias("pos", "model")).select(
        "run_id", "project_id", (F.col("pos") + 1).cast("int").alias("position"), "model")


def docs_worklist(changed: DataFrame, nodes: DataFrame) -> DataFrame:
    """Whether each changed model's documentation is regenerated, or why not.

    Any changed model marks the project's data dictionary for refresh.
    """
    known = nodes.groupBy("project_id", F.col("name").alias("model")).agg(
        F.bool_or(F.col("layer").isin(*DOCUMENTED_LAYERS)).alias("__documented"))
    j = changed.join(known, ["project_id", "model"], "left")
    action = F.when(F.coalesce(F.col("__documented"), F.lit(False)), "document").otherwise("skip")
    reason = (F.when(F.col("__documented").isNull(), F.lit("model is not in the project's manifest"))
              .when(~F.col("__documented"), F.lit("model is outside the landing, prep and serve layers")))
    return j.select("run_id", "project_id", "model", action.alias("action"), reason.alias("skip_reason"),
                    F.lit(True).alias("refresh_dictionary"))


def lineage_closure(edges: DataFrame, nodes: DataFrame, max_depth: int | None = None,
                    by_kind: bool = False) -> DataFrame:
    """Every ancestor of every model, reached over one or more edges, with the least depth.

    One row per pair, or with ``by_kind`` one for each kind of edge that reaches it.

    Breadth-first over all projects at once: each round joins the frontier
    to the direct edges and keeps pairs not reached before over the same kind
    of edge, so the first time a pair appears is its shortest depth, and a
    model that shares its name with a source is still walked. Walks continue only through
    refs that name a model of the same project; sources and unknown refs end
    them. Cycles terminate because a pair is never revisited. Each round is
    checkpointed (the session needs a checkpoint folder, see
    ``concord.session.shared_dir``) so the plan does not grow with the depth.
    """
    models = nodes.select("project_id", F.col("name").alias("mid")).distinct().withColumn("__model", F.lit(True))
    step = edges.select("project_id", F.col("model").alias("mid"), F.col("parent").alias("ancestor"),
                        F.col("kind").alias("ancestor_kind"))
    first = (step.select("project_id", F.col("mid").alias("model"), "ancestor", "ancestor_kind")
             .withColumn("depth", F.lit(1)))
    reached = frontier = first.distinct().checkpoint()
    depth = 1
    while max_depth is None or depth < max_depth:
        walk = (frontier.where(F.col("ancestor_kind") == "ref")
                .join(models, (frontier["project_id"] == models["project_id"])
                      & (frontier["ancestor"] == models["mid"]), "left_semi")
                .select("project_id", "model", F.col("ancestor").alias("mid")))
        nxt = (walk.join(step, ["project_id", "mid"], "inner")
               .select("project_id", "model", "ancestor", "ancestor_kind")
               .withColumn("depth", F.lit(depth + 1)))
        new = (nxt.distinct().join(reached, ["project_id", "model", "ancestor", "ancestor_kind"], "left_anti")
               .checkpoint())
        if new.isEmpty():
            break
        # A union of checkpointed pieces has a flat lineage; no second checkpoint needed.
        reached = reached.unionByName(new)
        frontier = new
        depth += 1
    pairs = reached if by_kind else _first_kind(reached)
    return pairs.select("project_id", "model", "ancestor", "ancestor_kind", F.col("depth").cast("int"))


def _first_kind(pairs: DataFrame) -> DataFrame:
    """One row per (project, model, ancestor): least depth, then 'ref' before 'source'."""
    return (pairs.groupBy("project_id", "model", "ancestor")
            .agg(F.min(F.struct("depth", "ancestor_kind")).alias("m"))
            .select("project_id", "model", "ancestor", F.col("m.ancestor_kind").alias("ancestor_kind"),
                    F.col("m.depth").alias("depth")))


def change_impact(changed: DataFrame, nodes: DataFrame, closure: DataFrame) -> DataFrame:
    """Per change, the changed models of its project and every model downstream of them.

    A changed model has distance 0; a model with a changed model among its
    ref ancestors has the least such depth. Changed names that are not
    models of the project give no rows.
    """
    names = nodes.select("project_id", F.col("name").alias("model")).distinct()
    hit = changed.join(names, ["project_id", "model"], "left_semi").select("run_id", "project_id", "model")
    down = (hit.withColumnRenamed("model", "ancestor")
            .join(closure.where(F.col("ancestor_kind") == "ref"), ["project_id", "ancestor"], "inner")
            .select("run_id", "project_id", "model", "depth"))
    both = hit.withColumn("depth", F.lit(0)).unionByName(down)
    return both.groupBy("run_id", "project_id", "model").agg(F.min("depth").cast("int").alias("distance"))
