"""Declared schemas of every table the engine reads or writes.

Tables are always read with an explicit schema, never an inferred one, so a
file whose columns drift fails loudly instead of flowing on.
"""

from pyspark.sql import types as T

ERP_HEADERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("status", T.StringType()),
])

ERP_ITEMS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("item_id", T.IntegerType()),
    T.StructField("material_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("net_value", T.DecimalType(15, 2)),
])

WH_HEADERS = T.StructType(ERP_HEADERS.fields + [T.StructField("loaded_at", T.TimestampNTZType())])
WH_ITEMS = T.StructType(ERP_ITEMS.fields + [T.StructField("loaded_at", T.TimestampNTZType())])

ENV_POLICY = T.StructType([
    T.StructField("environment", T.StringType()),
    T.StructField("row_count_diff_pct", T.DoubleType()),
    T.StructField("sum_diff_pct", T.DoubleType()),
    T.StructField("sample_mismatch_pct", T.DoubleType()),
    T.StructField("confidence_threshold", T.DoubleType()),
    T.StructField("can_publish_docs", T.BooleanType()),
    T.StructField("can_create_ticket", T.BooleanType()),
    T.StructField("can_auto_resolve", T.BooleanType()),
    T.StructField("requires_human_approval", T.BooleanType()),
])

# One check result, as produced by a reconciliation run.
CHECK_RESULT = T.StructType([
    T.StructField("check_type", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("source_value", T.DoubleType()),
    T.StructField("target_value", T.DoubleType()),
    T.StructField("diff_pct", T.DoubleType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("environment", T.StringType()),
])

RUN_FIELDS = ["run_id", "environment", "trigger_type", "run_timestamp"]
VERDICT_FIELDS = ["final_classification", "confidence", "pr_claims_no_impact", "downgraded"]

# The first twelve history columns, written before verdict fields existed.
LEGACY_RESULTS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("environment", T.StringType()),
    T.StructField("trigger_type", T.StringType()),
    T.StructField("run_timestamp", T.TimestampNTZType()),
    T.StructField("check_type", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("source_value", T.DoubleType()),
    T.StructField("target_value", T.DoubleType()),
    T.StructField("diff_pct", T.DoubleType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("status", T.StringType()),
])

# The append-only results history: twelve run/check columns plus four
# nullable verdict columns repeated on every row of a triaged run.
RESULTS = T.StructType(LEGACY_RESULTS.fields + [
    T.StructField("final_classification", T.StringType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("pr_claims_no_impact", T.BooleanType()),
    T.StructField("downgraded", T.BooleanType()),
])
RESULT_COLUMNS = RESULTS.fieldNames()

CHANGE_REQUESTS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("project_id", T.LongType()),
    T.StructField("opened_at", T.TimestampNTZType()),
    T.StructField("sql_diff", T.StringType()),
    T.StructField("pr_description", T.StringType()),
])

VERDICT_PAYLOADS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("payload", T.StringType()),
])

PROJECT_ARTIFACTS = T.StructType([
    T.StructField("project_id", T.LongType()),
    T.StructField("captured_at", T.TimestampNTZType()),
    T.StructField("manifest_json", T.StringType()),
    T.StructField("catalog_json", T.StringType()),
])

IMPACT_STATEMENTS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("states_no_impact", T.BooleanType()),
    T.StructField("expected_diff_pct", T.DoubleType()),
])

TABLES = {
    "erp_headers": ERP_HEADERS,
    "erp_items": ERP_ITEMS,
    "wh_headers": WH_HEADERS,
    "wh_items": WH_ITEMS,
    "env_policy": ENV_POLICY,
    "check_results": RESULTS,
    "legacy_results": LEGACY_RESULTS,
    "change_requests": CHANGE_REQUESTS,
    "impact_statements": IMPACT_STATEMENTS,
    "verdict_payloads": VERDICT_PAYLOADS,
    "project_artifacts": PROJECT_ARTIFACTS,
}

# Classes a triage verdict may take.
CLASSIFICATIONS = ("expected", "needs_review", "anomaly")
