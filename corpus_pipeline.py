"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder), where docs
is what the step before it kept, and returns a DataFrame; all but the last keep
the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from concord.llm.bpe import tokenizer_definition
from concord.llm.classifier import keep_good
from concord.llm.packing import pack_table
from concord.llm.perplexity import keep_fluent
from concord.llm.personal_data import mask_documents
from concord.llm.similar_texts import keep_one_of_each
from concord.session import run_folder
from concord.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that are too short, repeat themselves, or read unlike their language."""
    return keep_fluent(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that look like those labelled as poor."""
    return keep_good(docs, read_table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one of each class of similar documents."""
    return keep_one_of_each(docs)


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    return mask_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the tokens of all documents into sequences."""
    return pack_table(spark, docs, tokenizer_definition(spark))


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near duplicates", near_duplicates),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the table documents; each stage's rows are stored before the next reads them."""
    work = run_folder(spark, "pipeline")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
