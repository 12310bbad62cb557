"""Near-duplicate documents by a chosen-path join on the Jaccard similarity of word shingles.

A document is the set of its runs of five words, in lower case, where white space
and ASCII punctuation lie between words. Similar sets share most of their shingles, so the join splits all
sets again and again by sampled shingles: in each run, a set goes to one bucket
for each of its shingles that a hash selects, 1 / (similarity * size of the set)
of them on average. Buckets of one set end there. Buckets of up to BUCKET sets are
compared by brute force, larger ones are split by the next sample. A pair at the
threshold shares 1 to 2 / (1 + similarity) samples on average: least if one text is
the other with a part cut off, most if both have one size. It thus stays together
in one split with a chance of at least 1 - exp(-1), and runs are repeated until the chance of finding it reaches the target recall
even after the last split. Buckets that are still large then are compared in
blocks, so that nothing is left out.

Buckets compare short sketches, which only tells which documents may belong
together. The shingles of those are then compared exactly, every pair once, in
blocks of bounded size. Documents with equal sets are copies and stand behind one
of them all the way; groups of copies are never expanded into pairs.

Defined results: a text of one to four words is one shingle. A null text or one
without words is alone in its class. Repeated rows are copies.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.llm.components import component_roots
from concord.llm.texts import PUNCTUATION, run_hashes, small_batches, word_hashes
from concord.session import run_folder
from concord.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.99
SPLITS = 3
BUCKET = 512
SKETCH = 64
SKETCH_MATCHES = 0.6  # four standard deviations below the threshold

_RANDOM = np.random.default_rng(11)
_KEY_FACTORS = _RANDOM.integers(1, 2**63, 2, np.uint64) * np.uint64(2) + np.uint64(1)
_SKETCH_FACTORS = _RANDOM.integers(1, 2**31, SKETCH, np.uint32) * np.uint32(2) + np.uint32(1)


def runs_needed(recall: float, splits: int) -> int:
    """Runs after which a pair at the threshold has met in a last bucket with the wanted chance, whatever its sizes."""
    together = (1 - math.exp(-1)) ** splits
    return math.ceil(math.log(1 - recall) / math.log(1 - together))


def shingles(text: str | None) -> np.ndarray:
    """Distinct 64-bit hashes of a text's shingles, in order."""
    words = word_hashes((text or "").lower(), PUNCTUATION)
    if 0 < len(words) < SHINGLE:
        words = np.pad(words, (0, SHINGLE - len(words)))
    return np.unique(run_hashes(words, SHINGLE))


def signature(sample_factors: np.ndarray, similarity: float):
    """A column function: a set's key, the samples for each run and split, and its sketch."""
    small_batches()

    @F.pandas_udf("struct<set_key: long, samples: array<array<long>>, sketch: binary>")
    def sign(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            items = shingles(text)
            if not len(items):
                rows.append((None, None, None))
                continue
            limit = np.uint64(min(2**64 - 1, int(2**64 / (similarity * len(items)))))
            samples = [items[items * f < limit].view(np.int64) for f in sample_factors]
            short = (items >> np.uint64(32)).astype(np.uint32)
            least = np.full(SKETCH, 2**32 - 1, np.uint32)
            for part in range(0, len(short), 4096):
                np.minimum(least, (short[part:part + 4096, None] * _SKETCH_FACTORS).min(0), out=least)
            sketch = (least * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8)
            rows.append((int(_key(items)), samples, sketch.tobytes()))
        keys, samples, sketches = zip(*rows) if rows else ((), (), ())
        return pd.DataFrame({"set_key": pd.array(keys, "Int64"), "samples": samples, "sketch": sketches})

    return sign


def _key(items: np.ndarray) -> np.int64:
    """A hash of a whole set, from its sorted items."""
    places = np.arange(1, len(items) + 1, dtype=np.uint64) * _KEY_FACTORS[0]
    return ((items ^ places) * _KEY_FACTORS[1] ^ (items >> np.uint64(17))).sum(dtype=np.uint64).view(np.int64)


def _in_blocks(rows: DataFrame, node: str, size: str) -> DataFrame:
    """Copies of rows such that any two of one group meet in exactly one pair of blocks.

    Adds ``block`` and the pair ``low`` and ``high``; groups of up to BUCKET rows are one block.
    """
    blocks = F.ceil(F.col(size) / BUCKET).cast("int")
    return rows.withColumn("block", F.pmod(F.xxhash64(node), blocks).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))) \
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("other")


def _spanning(near: np.ndarray, ids: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect the same items as a symmetric matrix of near pairs does."""
    labels = np.arange(len(ids))
    while True:
        least = np.minimum(labels, np.where(near, labels, len(ids)).min(1))
        least = least[least]
        if (least == labels).all():
            return [(int(ids[a]), int(ids[b])) for a, b in zip(labels, range(len(ids))) if a != b]
        labels = least


def _likely_links(ids: pd.Series, blocks: pd.Series, sketches: pd.Series) -> pd.Series:
    """Links between the sets of each bucket whose sketches agree well enough."""
    found = []
    for nodes, block, sketch in zip(ids, blocks, sketches):
        values = np.frombuffer(b"".join(sketch), np.uint8).reshape(len(nodes), SKETCH)
        near = np.empty((len(nodes), len(nodes)), bool)
        for i in range(0, len(nodes), 64):
            near[i:i + 64] = (values[i:i + 64, None] == values).sum(2) >= SKETCH_MATCHES * SKETCH
        if block.min() != block.max():
            near &= block[:, None] != block
        found.append([{"a": a, "b": b} for a, b in _spanning(near, nodes)])
    return pd.Series(found)


def _likely_groups(sets: DataFrame, runs: int, splits: int) -> DataFrame:
    """Groups of sets that may be similar: columns node and root."""
    path = F.xxhash64("run", "item")
    rows = sets.select("node", F.posexplode(F.slice("samples", 1, runs)).alias("run", "items")) \
        .select("node", "run", F.explode("items").alias("item")).select("node", "run", path.alias("path"))
    likely = F.pandas_udf(_likely_links, "array<struct<a: long, b: long>>")
    links = None
    for split in range(1, splits + 1):
        sizes = rows.groupBy("path").agg(F.count("*").alias("size")).where("size > 1")
        sized = rows.join(sizes, "path")
        ready = sized if split == splits else sized.where(F.col("size") <= BUCKET)
        found = _in_blocks(ready.join(sets.select("node", "sketch"), "node"), "node", "size") \
            .groupBy("path", "low", "high").agg(*(F.collect_list(c).alias(c) for c in ("node", "block", "sketch"))) \
            .where(F.size("node") > 1).select(F.explode(likely("node", "block", "sketch")).alias("link")) \
            .select("link.*")
        links = found if links is None else links.unionByName(found)
        if split < splits:
            item = F.explode(F.get("samples", F.col("run") + split * runs))
            rows = sized.where(F.col("size") > BUCKET).join(sets.select("node", "samples"), "node") \
                .select("node", "run", "path", item.alias("item")) \
                .select("node", "run", F.xxhash64("path", "item").alias("path"))
    return component_roots(links)


def _similar_pairs(similarity: float):
    """A group function: links between documents at or over the threshold, exactly."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        ids, block = rows["node"].to_numpy(np.int64), rows["block"].to_numpy()
        sets = [shingles(text) for text in rows["text"]]
        sizes = np.array([len(s) for s in sets])
        _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(sets)), sizes)
        shared = times[column] > 1  # the others are in no intersection
        row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
        common = np.zeros((len(sets), len(sets)), np.float32)
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            at = slice(*np.searchsorted(column, [first, first + 4096]))
            present = np.zeros((len(sets), 4096), np.float32)
            present[row[at], column[at] - first] = 1
            common += present @ present.T
        near = common >= similarity * (sizes[:, None] + sizes - common) - 1e-3
        np.fill_diagonal(near, False)
        if block.min() != block.max():
            near &= block[:, None] != block
        links = _spanning(near, ids)
        counted = near.sum(1)
        return pd.concat([
            pd.DataFrame(links, columns=["a", "b"], dtype="int64").assign(n=0),
            pd.DataFrame({"a": ids, "b": ids, "n": counted})[counted > 0]])

    return compare


def similar_documents(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL,
                      splits: int = SPLITS) -> DataFrame:
    """Per document its class, the other texts it is similar to, and the documents with the same text.

    Columns: doc_id, class_id (the smallest id in the class), n_links and n_copies.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "similar")
    runs = runs_needed(recall, splits)
    factors = np.random.default_rng(5).integers(1, 2**63, runs * splits, np.uint64) * np.uint64(2) + np.uint64(1)
    docs = docs.select("doc_id", "text")
    docs.select("doc_id", signature(factors, similarity)("text").alias("s")).select("doc_id", "s.*") \
        .write.parquet(f"{folder}/signatures")
    signatures = spark.read.parquet(f"{folder}/signatures")

    copies = signatures.where("set_key is not null").groupBy("set_key") \
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("n_copies"))
    copies.write.parquet(f"{folder}/copies")
    copies = spark.read.parquet(f"{folder}/copies")
    sets = signatures.withColumnRenamed("doc_id", "node") \
        .join(copies.select("node", "set_key"), ["node", "set_key"]).dropDuplicates(["node"])
    sets.write.parquet(f"{folder}/sets")

    groups = _likely_groups(spark.read.parquet(f"{folder}/sets"), runs, splits)
    sized = groups.join(groups.groupBy("root").agg(F.count("*").alias("size")), "root")
    texts = docs.withColumnRenamed("doc_id", "node").join(sized, "node").dropDuplicates(["node"])
    _in_blocks(texts, "node", "size").groupBy("root", "low", "high") \
        .applyInPandas(_similar_pairs(similarity), "a long, b long, n long").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    counts = links.where("a = b").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n_links"))
    roots = component_roots(links)
    least = roots.groupBy("root").agg(F.min("node").alias("class_id"))
    classes = copies.join(roots.join(least, "root").select("node", "class_id"), "node", "left") \
        .join(counts, "node", "left")
    none = F.lit(0).cast("long")
    return signatures.select("doc_id", "set_key").join(classes, "set_key", "left").select(
        "doc_id", F.coalesce("class_id", "node", "doc_id").alias("class_id"),
        F.coalesce("n_links", none).alias("n_links"), F.coalesce("n_copies", F.lit(1).cast("long")).alias("n_copies"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each class of similar ones, with its columns unchanged."""
    first = similar_documents(docs).where("doc_id = class_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of similar texts over all documents."""
    return similar_documents(read_table(spark, folder, "documents"))
