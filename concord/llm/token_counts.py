"""Token totals by source, language and tokenizer, kept up to date by signed changes.

A store in a shared folder has two tables, both partitioned by batch:

* ``entries``: what each batch said about a document: its source, language and
  number of tokens, or that it was deleted.
* ``deltas``: what the batch adds to or takes from each total.

A batch looks up the latest earlier entry of every document that it changes, takes
that away and adds the new one, so a delete, a revised text, a move to another
source and a repeated insert all come out right. Only changed documents are
tokenised. A batch writes its own partitions and reads only earlier ones: one
that is sent again, or fails half way and is run again, replaces what it wrote.
Batches are committed in the order of their numbers.

Defined results: a null text has no tokens; null sources and languages have totals
of their own; of repeated changes to one document in a batch, a deletion wins,
then the longest text. Totals without documents are left out.
"""

from __future__ import annotations

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.llm.bpe import encoded

ENTRY = "doc_id long, tokenizer string, deleted boolean, source string, lang string, tokens long, batch long"
DELTA = "source string, lang string, tokenizer string, documents long, tokens long, batch long"
KEYS = ["source", "lang", "tokenizer"]


def _read(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """A table of the store; without rows before its first batch."""
    if before == 0:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(path)
    return rows if before is None else rows.where(F.col("batch") < before)


def _write(rows: DataFrame, path: str, batch: int) -> None:
    rows.withColumn("batch", F.lit(batch).cast("long")).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path)


def commit_batch(store: str, batch: int, changes: DataFrame, definition: Broadcast, tokenizer: str) -> None:
    """Applies changes (doc_id, deleted, source, lang, text) as batch number ``batch``, from 0 on."""
    spark = changes.sparkSession
    text = F.when(~F.col("deleted"), F.col("text"))
    tokens = (F.octet_length(encoded(text, definition)) / 4).cast("long")
    entry = F.struct("deleted", F.col("tokens"), "source", "lang")
    last = changes.select("doc_id", F.coalesce("deleted", F.lit(False)).alias("deleted"), "source", "lang",
                          F.col("text")).withColumn("tokens", tokens) \
        .groupBy("doc_id").agg(F.max(entry).alias("e")).select("doc_id", F.lit(tokenizer).alias("tokenizer"), "e.*")
    _write(last.select("doc_id", "tokenizer", "deleted", "source", "lang", "tokens"), f"{store}/entries", batch)

    entries = _read(spark, f"{store}/entries", ENTRY)
    new = entries.where((F.col("batch") == batch) & (F.col("tokenizer") == tokenizer))
    known = _read(spark, f"{store}/entries", ENTRY, batch).where(F.col("tokenizer") == tokenizer)
    old = known.join(new.select("doc_id"), "doc_id", "left_semi").groupBy("doc_id") \
        .agg(F.max_by(F.struct("deleted", *KEYS, "tokens"), "batch").alias("e")).select("doc_id", "e.*")
    signed = new.select(*KEYS, "deleted", "tokens", F.lit(1).alias("sign")) \
        .unionByName(old.select(*KEYS, "deleted", "tokens", F.lit(-1).alias("sign"))).where("not deleted")
    _write(signed.groupBy(KEYS).agg(
        F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens")),
        f"{store}/deltas", batch)


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer after all batches."""
    return _read(spark, f"{store}/deltas", DELTA).groupBy(KEYS) \
        .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0")
