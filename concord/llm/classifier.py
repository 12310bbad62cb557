"""A quality classifier of supervised subword embeddings.

Words, pairs of neighbouring words, and runs of three and four characters within a
word have a learned vector each, in one of BUCKETS places by their hash; so has each
distance at which a word comes again, whatever the word, which tells phrases that go
round in circles from prose. A document is the average of the vectors of all its
features, and a softmax layer turns it into the chance of each label. Vectors and
layer are learned together, by stochastic gradient descent in numpy.

The model learns from SAMPLE documents of each label at most, chosen by a hash of
their id from those that are there; more would change it little, and the bound
keeps the fit in memory. Since each label has its own share, a rare one isn't
crowded out.
It then scores every document. Since averaging and the last layer are linear, each
place's share of the outcome is worked out once.

Defined results: a null or empty text has no features and gets the score of the
layer's bias alone. Without labelled documents every score is 0.5. Repeated labels
of one document count once, the higher one.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.llm.texts import WordTable, run_hashes, text_function, word_hashes
from concord.sources.tables import read_table

BUCKETS = 1 << 16
DIMENSIONS = 16
RUNS = (3, 4)
DISTANCES = range(1, 9)
SAMPLE = 2000
EPOCHS = 3
RATE = 0.5
THRESHOLD = 0.3
FOLDS = 5


def text_buckets(text: str | None) -> np.ndarray:
    """The buckets of all features of a text, as often as they occur."""
    text = text or ""
    words = word_hashes(text)
    found = [words, run_hashes(words, 2)]
    for distance in DISTANCES:
        again = np.count_nonzero(words[distance:] == words[:-distance])
        found.append(np.repeat(run_hashes(np.array([distance], np.uint64), 1), again))
    codes = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    space = (codes == 32) | (codes - np.uint64(9) < np.uint64(5))
    codes[space] = 32
    for n in RUNS:
        # A run may begin or end with the border of a word, but doesn't cross one.
        count = max(0, len(codes) - n + 1)
        inside = ~np.logical_or.reduce([space[k:count + k] for k in range(1, n - 1)])
        found.append(run_hashes(codes, n)[inside])
    return (np.concatenate(found) >> np.uint64(20)).astype(np.int64) % BUCKETS


def bucket_shares(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text, each once, and the share that each has in the average."""
    counts = np.bincount(text_buckets(text), minlength=BUCKETS)
    found = counts.nonzero()[0]
    return found.astype(np.int32), (counts[found] / max(counts.sum(), 1)).astype(np.float32)


class Classifier:
    """What every bucket adds to the difference between the two outputs, and their bias."""

    def __init__(self, texts: list[str | None], labels: list[int], seed: int = 7):
        random = np.random.default_rng(seed)
        vectors = random.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
        layer = np.zeros((DIMENSIONS, 2), np.float32)
        bias = np.zeros(2, np.float32)
        features = [bucket_shares(text) for text in texts]
        steps, step = EPOCHS * len(texts), 0
        for _ in range(EPOCHS):
            for i in random.permutation(len(texts)):
                rate = RATE * (1 - step / steps)
                step += 1
                buckets, shares = features[i]
                average = shares @ vectors[buckets]
                output = average @ layer + bias
                chance = np.exp(output - output.max())
                error = chance / chance.sum()
                error[labels[i]] -= 1
                back = layer @ error
                layer -= rate * np.outer(average, error)
                bias -= rate * 0.1 * error
                # Vectors move in proportion to their share; scaled up, since shares are small.
                vectors[buckets] -= (rate * 100 * shares)[:, None] * back
        self.weights = vectors @ (layer[:, 1] - layer[:, 0])
        self.bias = float(bias[1] - bias[0])

    def score(self, text: str | None) -> float:
        """The chance that a text's label is 1."""
        weights = self.weights[text_buckets(text)]
        return float(1 / (1 + np.exp(-weights.sum() / max(len(weights), 1) - self.bias)))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for tests: one in five, by the checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0


def fitted_classifier(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Classifier:
    """Learns ``quality`` from labelled documents that are not held out."""
    known = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isin(0, 1)) \
        .groupBy("doc_id").agg(F.max("quality").alias("quality")) \
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    poor, good = (known.where(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
                  for label in (0, 1))
    chosen = poor.unionByName(good)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]) \
        .orderBy("doc_id").collect()  # at most ``sample`` rows of each label
    return Classifier([r["text"] for r in rows], [r["quality"] for r in rows])


def quality_score(docs: DataFrame, labels: DataFrame) -> Column:
    """The chance that a document's label is 1, from its ``text`` alone; fits the model first."""
    shared = docs.sparkSession.sparkContext.broadcast(fitted_classifier(docs, labels))

    def scorer() -> Callable[[str | None], float]:
        WordTable.release()
        return shared.value.score

    return text_function(scorer, "double")("text")


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score at least ``threshold``, unchanged."""
    return docs.where(quality_score(docs, labels) >= threshold)


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score and predicted label of every document."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         quality_score(docs, labels).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
