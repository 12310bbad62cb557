"""Token ids of documents and the texts they decode to, as digests for comparing tokenizer versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.llm.bpe import decoded, encoded, tokenizer_definition
from concord.sources.tables import read_table


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its number of tokens and digests of its packed ids and of the decoded text."""
    definition = tokenizer_definition(spark)
    docs = read_table(spark, folder, "documents")
    ids = docs.select("doc_id", encoded(F.col("text"), definition).alias("ids"))
    return ids.withColumn("decoded", decoded(F.col("ids"), definition)).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
