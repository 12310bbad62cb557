"""Discrepancy triage across all runs at once.

The history, the code changes (``changes``: run_id, sql_diff,
pr_description) and the raw classifier verdicts are joined on ``run_id``.
Whatever produced a raw verdict is outside the engine; here it is validated,
then two deterministic rules decide the final class:

1. confidence gate: a raw 'expected' below the environment's confidence
   threshold becomes 'needs_review' (equality stays);
2. honesty override: a no-impact claim, a flagged table named in the diff
   and an exceeded check together force 'needs_review', whatever the raw
   class.

Decisions route to actions and gate the release.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concord import schemas
from concord.functions.text import pair_sides, sanitize
from concord.operators.history import run_value_combos, run_value_pick

RESULT_FIELDS = ["check_type", "table", "metric", "source_value", "target_value",
                 "diff_pct", "threshold", "status"]

_NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"


def exceeded(row_diff: Column | None = None, row_threshold: Column | None = None) -> Column:
    """A check exceeded its tolerance (the status column is not consulted)."""
    return (row_diff if row_diff is not None else F.col("diff_pct")) > \
        (row_threshold if row_threshold is not None else F.col("threshold"))


def runs_nested(results: DataFrame) -> DataFrame:
    """One row per run with its sorted result list, ``has_flags`` and ``needs_triage``.

    A run's list holds every row sharing its ``run_id`` (repeats kept),
    sorted by check type, table, metric and then the remaining fields; its
    environment, trigger and timestamp are the run's values (see
    ``history.run_summaries``). The list is bounded by the checks of one run.
    """
    item = F.struct(*[F.col(c) for c in RESULT_FIELDS])
    combos = run_value_combos(results, __items=F.collect_list(item),
                              __flag=F.bool_or(F.col("status") == "flag"))
    runs = combos.groupBy("run_id").agg(
        F.sort_array(F.flatten(F.collect_list("__items"))).alias("results"),
        F.bool_or("__flag").alias("has_flags"),
        run_value_pick().alias("__v"))
    return runs.select(
        "run_id", *[F.col(f"__v.{c}").alias(c) for c in ("environment", "trigger_type", "run_timestamp")],
        "results", "has_flags",
        (F.col("has_flags") & (F.col("__v.trigger_type") == "code_change")).alias("needs_triage"))


def flagged_tables(results: DataFrame) -> DataFrame:
    """Distinct (run_id, table_name) of both sides of every exceeded check."""
    return (results.where(exceeded())
            .select("run_id", F.explode(pair_sides(F.col("table"))).alias("table_name"))
            .distinct())


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One change row per run; rows sharing a run_id are copies."""
    return changes.dropDuplicates(["run_id"])


def diff_touched_tables(changes: DataFrame, flagged: DataFrame) -> DataFrame:
    """Per change, its run's flagged tables that occur in the diff text.

    A raw case-sensitive substring test anywhere in the diff (context and
    removed lines too), so 'vbap' counts inside 'landing_vbap'. Sorted by
    code point; an empty array when nothing matches.
    """
    c = distinct_changes(changes).select("run_id", "sql_diff")
    f = flagged.select(F.col("run_id").alias("__run"), "table_name")
    cond = (F.col("run_id") == F.col("__run")) & (F.instr(F.col("sql_diff"), F.col("table_name")) > 0)
    return (c.join(f, cond, "left").groupBy("run_id")
            .agg(F.sort_array(F.collect_set("table_name")).alias("touched")))


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _type(v: Column, name: str) -> Column:
    return F.schema_of_variant(_field(v, name))


def _missing(v: Column, name: str) -> Column:
    field = _field(v, name)
    return field.isNull() | F.is_variant_null(field)


def parse_object(text: Column) -> Column:
    """Strictly parse JSON text into a variant; NULL unless it is one whole object.

    The parser stops after the first value. So the text is parsed as the first
    item of a list whose second item is the text's hash: only if the text is
    exactly one value does the hash come out second.
    """
    body = F.regexp_replace(text, r"^[ \t\n\r]+", "")
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))
    whole = F.try_variant_get(pair, "$[1]", "bigint") == F.xxhash64(text)
    return F.when(body.startswith("{") & whole, F.try_variant_get(pair, "$[0]", "variant"))


def validate_verdicts(payloads: DataFrame) -> DataFrame:
    """Parse each raw verdict strictly and accept it or give a reject reason.

    Valid means: a JSON object (white space between tokens allowed, a raw
    line break inside a string is not) with ``classification`` a string equal
    to one of the three classes, ``confidence`` a number in [0, 1],
    ``reasoning`` a string and ``pr_claims_no_impact`` a boolean. Extra fields
    are ignored. Parsing and type checks run in the JVM on the variant type.
    """
    v = parse_object(F.col("payload"))
    cls = F.try_variant_get(v, "$.classification", "string")
    conf = F.try_variant_get(v, "$.confidence", "double")
    reasons = [
        (v.isNull(), F.lit("payload is not valid JSON")),
        (~F.schema_of_variant(v).startswith("OBJECT"), F.lit("payload is not a JSON object")),
        (_missing(v, "classification"), F.lit("classification is missing or null")),
        (_type(v, "classification") != "STRING", F.lit("classification is not a string")),
        (~cls.isin(*schemas.CLASSIFICATIONS), F.concat(F.lit("unknown classification: "), cls)),
        (_missing(v, "confidence"), F.lit("confidence is missing or null")),
        (~_type(v, "confidence").rlike(_NUMBER_TYPE), F.lit("confidence is not a number")),
        (~conf.between(0.0, 1.0) | F.isnan(conf), F.lit("confidence is outside [0, 1]")),
        (_missing(v, "reasoning"), F.lit("reasoning is missing or null")),
        (_type(v, "reasoning") != "STRING", F.lit("reasoning is not a string")),
        (_missing(v, "pr_claims_no_impact"), F.lit("pr_claims_no_impact is missing or null")),
        (_type(v, "pr_claims_no_impact") != "BOOLEAN", F.lit("pr_claims_no_impact is not a boolean")),
    ]
    reason = F.lit(None).cast("string")
    for cond, why in reversed(reasons):
        reason = F.when(F.coalesce(cond, F.lit(False)), why).otherwise(reason)
    checked = payloads.select("run_id", "received_at", "payload", v.alias("__v"), reason.alias("reject_reason"))
    ok = F.col("reject_reason").isNull()
    pv = F.col("__v")
    return checked.select(
        "run_id", "received_at", ok.alias("valid"),
        F.when(ok, F.try_variant_get(pv, "$.classification", "string")).alias("classification"),
        F.when(ok, F.try_variant_get(pv, "$.confidence", "double")).alias("confidence"),
        F.when(ok, F.try_variant_get(pv, "$.reasoning", "string")).alias("reasoning"),
        F.when(ok, F.try_variant_get(pv, "$.pr_claims_no_impact", "boolean")).alias("pr_claims_no_impact"),
        "reject_reason")


def sanitized_reasoning(payloads: DataFrame) -> DataFrame:
    """Reasoning of every payload that is a JSON object with a string reasoning, cleaned."""
    v = parse_object(F.col("payload"))
    parsed = payloads.select("run_id", v.alias("__v"))
    ok = (F.schema_of_variant(F.col("__v")).startswith("OBJECT")
          & (F.schema_of_variant(F.try_variant_get(F.col("__v"), "$.reasoning", "variant")) == "STRING"))
    reasoning = F.try_variant_get(F.col("__v"), "$.reasoning", "string")
    return (parsed.where(F.coalesce(ok, F.lit(False)))
            .select("run_id", reasoning.alias("reasoning"), sanitize(reasoning).alias("cleaned")))


def run_facts(results: DataFrame) -> DataFrame:
    """Per run: its values, whether any row is a code change, exceeded or flagged, stored class, flagged tables.

    ``environment``, ``trigger_type`` and ``run_timestamp`` are the run's
    values (its most frequent combination); ``has_code_change``,
    ``exceeded`` and ``any_flag`` hold if any row sharing the run id says so.
    The flagged tables come from the set of distinct exceeded pair labels, so
    every buffer stays small however many rows a run has.
    """
    combos = run_value_combos(
        results,
        __x=F.bool_or(exceeded()),
        __flag=F.bool_or(F.col("status") == "flag"),
        __class=F.max("final_classification"),
        __labels=F.collect_set(F.when(exceeded(), F.col("table"))),
        __cc=F.bool_or(F.col("trigger_type") == "code_change"))
    agg = combos.groupBy("run_id").agg(
        F.bool_or("__x").alias("exceeded"),
        F.bool_or("__flag").alias("any_flag"),
        F.bool_or("__cc").alias("has_code_change"),
        F.max("__class").alias("__class"),
        F.array_distinct(F.flatten(F.collect_list("__labels"))).alias("__labels"),
        run_value_pick().alias("__v"))
    flagged = F.array_sort(F.array_distinct(F.flatten(F.transform(F.col("__labels"), pair_sides))))
    return agg.select(
        "run_id", *[F.col(f"__v.{c}").alias(c) for c in ("environment", "trigger_type", "run_timestamp")],
        "has_code_change", "exceeded", "any_flag",
        F.col("__class").alias("stored_classification"), flagged.alias("flagged_tables"))


def touched_tables(changes: DataFrame, facts: DataFrame) -> DataFrame:
    """Per change, its run's flagged tables that occur in the diff text (see ``diff_touched_tables``)."""
    c = distinct_changes(changes).select("run_id", "sql_diff")
    j = c.join(facts.select("run_id", "flagged_tables"), "run_id", "left")
    hits = F.filter(F.coalesce(F.col("flagged_tables"), F.array().cast("array<string>")),
                    lambda name: F.instr(F.col("sql_diff"), name) > 0)
    return j.select("run_id", F.array_sort(hits).alias("touched"))


def decide(valid: DataFrame, facts: DataFrame, policy: DataFrame, touched: DataFrame) -> DataFrame:
    """Apply the confidence gate and the honesty override to valid verdicts.

    One row per run with a valid verdict and history rows. ``downgraded`` is
    whether the final class differs from the raw one; ``rule_fired`` names
    the rule that changed it.
    """
    v = (valid.where(F.col("valid")).dropDuplicates(["run_id"])
         .select("run_id", F.col("classification").alias("raw_classification"), "confidence",
                 "reasoning", "pr_claims_no_impact"))
    pol = policy.select("environment", "confidence_threshold")
    base = (v.join(facts.select("run_id", "environment", "exceeded"), "run_id", "inner")
            .join(pol, "environment", "left")
            .join(touched, "run_id", "left")
            .withColumn("touched", F.coalesce(F.col("touched"), F.array().cast("array<string>"))))
    raw = F.col("raw_classification")
    gate = (raw == "expected") & (F.col("confidence") < F.col("confidence_threshold"))
    gated = F.when(gate, F.lit("needs_review")).otherwise(raw)
    override = (F.col("pr_claims_no_impact") & (F.size("touched") > 0) & F.col("exceeded"))
    final = F.when(override, F.lit("needs_review")).otherwise(gated)
    rule = (F.when(override & (raw != "needs_review"), F.lit("honesty_override"))
            .when(gate, F.lit("confidence_gate")))
    return base.select(
        "run_id", "environment", "raw_classification", "confidence", "confidence_threshold",
        "pr_claims_no_impact", "touched", "exceeded", final.alias("final_classification"),
        (final != raw).alias("downgraded"), rule.alias("rule_fired"), "reasoning")


# Where each final class is routed.
ACTIONS = {"expected": "doc_update", "needs_review": "notification", "anomaly": "ticket"}


def action_outbox(decisions: DataFrame, policy: DataFrame) -> DataFrame:
    """One outbox row per decided run: action, permission, title and body.

    Documentation updates need ``can_publish_docs`` and tickets
    ``can_create_ticket``; notifications are always permitted. The body names
    the environment, the final class, the confidence to two decimals, the
    cleaned reasoning and, for downgraded runs, the real raw class.
    """
    final = F.col("final_classification")
    action = F.lit(None).cast("string")
    for cls, name in ACTIONS.items():
        action = F.when(final == cls, F.lit(name)).otherwise(action)
    pol = policy.select("environment", "can_publish_docs", "can_create_ticket")
    d = decisions.join(pol, "environment", "left").withColumn("action", action)
    permitted = (F.when(F.col("action") == "doc_update", F.col("can_publish_docs"))
                 .when(F.col("action") == "ticket", F.col("can_create_ticket"))
                 .otherwise(F.lit(True)))
    confidence = F.regexp_replace(F.format_number(F.col("confidence"), 2), ",", "")
    downgrade = F.when(
        F.col("downgraded"),
        F.concat(F.lit("Downgraded from "), F.col("raw_classification"), F.lit(" to "), final,
                 F.lit(" by the "), F.regexp_replace(F.coalesce(F.col("rule_fired"), F.lit("decision")), "_", " "),
                 F.lit(" rule.\n"))).otherwise(F.lit(""))
    title = F.concat(F.lit("["), F.col("environment"), F.lit("] "), final,
                     F.lit(": reconciliation run "), F.col("run_id"))
    body = F.concat(
        F.lit("Environment: "), F.col("environment"), F.lit("\n"),
        F.lit("Final classification: "), final, F.lit("\n"),
        F.lit("Confidence: "), confidence, F.lit("\n"),
        downgrade,
        F.lit("Reasoning:\n"), sanitize(F.col("reasoning")))
    return d.select("run_id", "action", permitted.alias("permitted"), title.alias("title"), body.alias("body"))


def release_gate(facts: DataFrame, decisions: DataFrame) -> DataFrame:
    """Whether each code-change run's release is blocked, and whether any check flagged.

    A run needs a decision when a check exceeded its tolerance; its decision
    is the stored class, else the new triage decision, else NULL (missing or
    rejected verdict), which blocks.
    """
    code = facts.where(F.col("has_code_change"))
    d = decisions.select("run_id", F.col("final_classification").alias("__decided"))
    j = code.join(d, "run_id", "left")
    decision = F.when(~F.col("exceeded"), F.lit("none")).otherwise(
        F.coalesce(F.col("stored_classification"), F.col("__decided")))
    blocking = F.col("exceeded") & (decision.isNull() | decision.isin("needs_review", "anomaly"))
    return j.select("run_id", "environment", decision.alias("decision"),
                    F.coalesce(blocking, F.lit(True)).alias("blocking"),
                    F.col("any_flag").alias("fail_on_flag"))


def _fmt(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("NULL"))


def evidence_bundle(nested: DataFrame, touched: DataFrame, changes: DataFrame) -> DataFrame:
    """One evidence text per run awaiting triage.

    Holds the environment, one line per result, the touched tables, the diff
    and the change description, with placeholders for missing parts.
    """
    lines = F.array_join(F.transform(F.col("results"), lambda r: F.concat(
        F.lit("- "), F.when(r["status"] == "flag", F.lit("[FLAG] ")).otherwise(F.lit("[pass] ")),
        r["check_type"], F.lit(" | "), r["table"], F.lit(" | "), r["metric"],
        F.lit(" | source="), _fmt(r["source_value"]), F.lit(" target="), _fmt(r["target_value"]),
        F.lit(" diff_pct="), _fmt(r["diff_pct"]), F.lit(" threshold="), _fmt(r["threshold"]))), "\n")
    ch = distinct_changes(changes).select("run_id", "sql_diff", "pr_description", F.lit(True).alias("__has_change"))
    j = nested.join(touched, "run_id", "left").join(ch, "run_id", "left")
    touched_text = F.when(F.coalesce(F.size("touched"), F.lit(0)) > 0,
                          F.array_join(F.col("touched"), ", ")).otherwise(F.lit("(no flagged table is named in the diff)"))
    diff_text = F.when(F.col("__has_change").isNotNull(), F.col("sql_diff")).otherwise(
        F.lit("(no code change was recorded for this run)"))
    desc = F.when(F.coalesce(F.col("pr_description"), F.lit("")) != "", F.col("pr_description")).otherwise(
        F.lit("(no description)"))
    text = F.concat(
        F.lit("Run "), F.col("run_id"), F.lit(" in environment "), F.col("environment"),
        F.lit(" ("), F.col("trigger_type"), F.lit(", "), F.col("run_timestamp").cast("string"), F.lit(")\n"),
        F.lit("Checks:\n"), lines, F.lit("\n"),
        F.lit("Touched tables: "), touched_text, F.lit("\n"),
        F.lit("SQL diff:\n"), diff_text, F.lit("\n"),
        F.lit("Change description:\n"), desc)
    return j.select("run_id", text.alias("evidence"))


def merge_verdicts(results: DataFrame, decisions: DataFrame) -> DataFrame:
    """History rows with the decided verdict fields written onto their runs.

    Rows of runs that already carry a final class are never changed.
    """
    d = decisions.select("run_id",
                         F.col("final_classification").alias("__final"),
                         F.col("confidence").alias("__conf"),
                         F.col("pr_claims_no_impact").alias("__claim"),
                         F.col("downgraded").alias("__down"))
    j = results.join(d, "run_id", "left")
    take = F.col("__final").isNotNull() & F.col("final_classification").isNull()
    return j.select(
        *[c for c in schemas.RESULT_COLUMNS[:12]],
        F.when(take, F.col("__final")).otherwise(F.col("final_classification")).alias("final_classification"),
        F.when(take, F.col("__conf")).otherwise(F.col("confidence")).alias("confidence"),
        F.when(take, F.col("__claim")).otherwise(F.col("pr_claims_no_impact")).alias("pr_claims_no_impact"),
        F.when(take, F.col("__down")).otherwise(F.col("downgraded")).alias("downgraded"))
