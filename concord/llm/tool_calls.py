"""Chats with tool calls as canonical JSON lines, by joins and column functions alone.

Calls and results are linked by a hash join on conversation and identifier. Calls
that use results of others come after them: each round places all calls whose
needs are placed, so a conversation of any length is ordered without gathering it
in one task, and the rounds are as many as the longest chain of needs. Arguments
are checked against the schema of their tool.

Canonical JSON has sorted keys and no spaces. Every message, call and result is one
line; ``turn``, ``level``, ``call_id`` and ``part`` (0 message, 1 call, 2 result) put
the lines of a conversation in order.

An identifier stands for one call in its conversation. If results carry a turn, it
stands for one call in its turn, and a need means the call of the same turn or else
the latest one before it.

Defined results: exact repeats of a message, call or result count once. If
different calls or different results share an identifier, nothing tells which
belong together, so each of them is a row that names this problem. A null role or
text is left out of its line. A call that can't be used has no lines but one row
that names its problem, as does a result without a call.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from concord.session import run_folder

KEY = ["conv_id", "call_id"]
TYPES = {  # names of JSON types in schemas, and how Spark names such values
    "string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|FLOAT|DECIMAL.*", "boolean": "BOOLEAN",
    "object": "OBJECT.*", "array": "ARRAY.*",
}


def _by_identifier(rows: DataFrame, key: list[str], *values: str) -> DataFrame:
    """One row for each identifier, and whether different rows share it."""
    value = F.struct(*values)
    return rows.groupBy(key).agg(F.min(value).alias("v"), (F.min(value) != F.max(value)).alias("shared")) \
        .select(*key, "v.*", "shared")


def _match(rows: DataFrame, identifiers: DataFrame, key: list[str], how: str) -> DataFrame:
    """A semi or anti join in which null equals null."""
    others = identifiers.select(*(F.col(c).alias(f"other_{c}") for c in key))
    return rows.join(others, reduce(and_, (F.col(c).eqNullSafe(F.col(f"other_{c}")) for c in key)), how)


def argument_problem(arguments: Column, fields: Column) -> Column:
    """What is wrong with a call's arguments (JSON text), or null.

    ``fields`` is an array of name, type and required; null for an unknown tool.
    """
    parsed = F.try_parse_json(arguments)
    given = F.when(F.schema_of_variant(parsed).startswith("OBJECT"), parsed.cast("map<string,variant>"))
    pattern = F.create_map(*(F.lit(x) for pair in TYPES.items() for x in pair))

    def fits(field: Column) -> Column:
        kind = F.schema_of_variant(given[field["name"]])
        return ~F.map_contains_key(given, field["name"]) | F.coalesce(
            F.regexp_like(kind, F.concat(F.lit("^("), pattern[field["type"]], F.lit(")$"))), F.lit(False))

    names = F.transform(fields, lambda f: f["name"])
    return (F.when(fields.isNull(), "unknown tool")
            .when(given.isNull(), "arguments are not an object")
            .when(F.exists(fields, lambda f: f["required"] & ~F.map_contains_key(given, f["name"])), "missing argument")
            .when(F.size(F.array_except(F.map_keys(given), names)) > 0, "unexpected argument")
            .when(~F.forall(fields, fits), "wrong type"))


def _needs(calls: DataFrame, known: DataFrame, key: list[str]) -> DataFrame:
    """Each call's needs; with ``need_turn``, the turn of the call that is meant, if identifiers hold for a turn."""
    needs = calls.select(*key, F.explode("needs").alias("need")).distinct()
    if "turn" not in key:
        return needs
    named = known.select("conv_id", "turn", F.col("call_id").alias("need"), F.col("turn").alias("called_in"))
    until = Window.partitionBy("conv_id", "need").orderBy("turn").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return needs.withColumn("is_need", F.lit(True)).unionByName(named, allowMissingColumns=True) \
        .withColumn("need_turn", F.max("called_in").over(until)).where("is_need").drop("is_need", "called_in")


def call_levels(calls: DataFrame, known: DataFrame, key: list[str]) -> DataFrame:
    """Each call's place in topological order: 0 without needs, else one more than the highest need.

    ``known`` holds all identifiers that a need can mean, also those of no use.
    Calls that need themselves in the end, or a call that isn't there, have no row.
    """
    spark, folder = calls.sparkSession, run_folder(calls.sparkSession, "tool-calls")
    _needs(calls, known, key).write.parquet(f"{folder}/needs-0")
    waiting = spark.read.parquet(f"{folder}/needs-0")
    calls.select(key).join(waiting, key, "left_anti").withColumn("level", F.lit(0)).write.parquet(f"{folder}/level-0")
    placed = [spark.read.parquet(f"{folder}/level-0")]
    needed = {"conv_id": "conv_id", "call_id": "need", "turn": "need_turn"}
    while not placed[-1].isEmpty():
        level = len(placed)
        met = placed[-1].select(*(F.col(c).alias(needed[c]) for c in key))
        waiting.join(met, [needed[c] for c in key], "left_anti").write.parquet(f"{folder}/needs-{level}")
        left = spark.read.parquet(f"{folder}/needs-{level}")
        waiting.select(key).distinct().join(left, key, "left_anti").withColumn("level", F.lit(level)) \
            .write.parquet(f"{folder}/level-{level}")
        placed.append(spark.read.parquet(f"{folder}/level-{level}"))
        waiting = left
    levels = placed[0]
    for more in placed[1:]:
        levels = levels.unionByName(more)
    return levels


def chat_lines(messages: DataFrame, calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """All lines of all conversations: conv_id, turn, level, call_id, part, line and problem.

    messages: conv_id, turn, role, text. calls: conv_id, turn, call_id, name,
    arguments (JSON text) and needs, the identifiers of calls whose results it uses.
    results: conv_id, call_id, content and, if identifiers are used anew in each
    turn, the turn of the call. schemas: name and fields.
    """
    nothing = F.lit(None).cast("string")
    said = messages.select("conv_id", "turn", "role", "text").distinct().select(
        "conv_id", "turn", F.lit(-1).alias("level"), nothing.alias("call_id"), F.lit(0).alias("part"),
        F.to_json(F.struct(F.col("text").alias("content"), "role")).alias("line"), nothing.alias("problem"))

    key = [*KEY, "turn"] if "turn" in results.columns else KEY
    values = [c for c in ("turn", "name", "arguments", "needs") if c not in key]
    known, answered = _by_identifier(calls, key, *values), _by_identifier(results, key, "content")
    shared = known.where("shared").select(key).unionByName(answered.where("shared").select(key)).distinct()
    called, answered = (_match(rows.drop("shared"), shared, key, "left_anti") for rows in (known, answered))
    unclear = _match(calls.select(*key, *values).distinct(), shared, key, "left_semi") \
        .select("conv_id", "turn", "call_id", F.lit(1).alias("part")) \
        .unionByName(_match(results.select(*key, "content").distinct(), shared, key, "left_semi")
                     .select(*key, F.lit(2).alias("part")), allowMissingColumns=True) \
        .select("*", F.lit(None).cast("int").alias("level"), nothing.alias("line"),
                F.lit("identifier of different calls or results").alias("problem"))

    linked = called.withColumn("called", F.lit(True)) \
        .join(answered.withColumn("answered", F.lit(True)), key, "full") \
        .join(call_levels(called, known, key), key, "left").join(schemas, "name", "left")
    problem = (F.when(F.col("called").isNull(), "result without a call")
               .when(F.col("answered").isNull(), "call without a result")
               .when(F.col("level").isNull(), "needs can't be met")
               .otherwise(argument_problem(F.col("arguments"), F.col("fields"))))
    call = F.to_json(F.struct(
        F.try_parse_json("arguments").alias("arguments"), F.col("call_id").alias("id"), "name",
        F.lit("call").alias("role")))
    result = F.to_json(F.struct("content", F.col("call_id").alias("id"), F.lit("tool").alias("role")))
    lines = F.when(F.col("problem").isNotNull(), F.array(F.struct(F.lit(1).alias("part"), nothing.alias("line")))) \
        .otherwise(F.array(F.struct(F.lit(1).alias("part"), call.alias("line")),
                           F.struct(F.lit(2).alias("part"), result.alias("line"))))
    return said.unionByName(linked.withColumn("problem", problem).select(
        "conv_id", "turn", "level", "call_id", "problem", F.inline(lines))).unionByName(unclear)
