"""A toxicity score by logistic regression, learned online with per-coordinate rates.

A document is the set of its words, their beginnings (which inflected forms share),
runs of two and three words, and pairs of words with one or two others between them,
in lower case and without punctuation. Each
stands for one of 2**22 places by its hash. The FTRL-proximal method goes through
labelled documents one by one: a place that has seen many of them moves slowly, a
rare one fast, and places that don't pay for their L1 penalty have a weight of exactly
zero. So of the millions of places only a few thousand weights remain, which are sent
to all tasks as two sorted arrays.

Features count once, however often they occur and however long the text is: one
insult in a long document weighs as much as in a short one.

The model learns from SAMPLE documents of each label at most, chosen by a hash of
their id; more would change it little, and the bound keeps the fit in memory. Each
stands for as many as there are of its label, so scores follow the labels' true
shares. It then scores every document.

Defined results: a null or empty text has no features and gets the score of the bias
alone. Without labelled documents every score is 0.5. Repeated labels of one document
count once, the higher one; labels other than 0 and 1 don't count.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.llm.texts import PUNCTUATION, cut_word_hashes, run_hashes, text_function
from concord.sources.tables import read_table

PLACES = 1 << 22
RUNS = (2, 3)
STEMS = (4, 6, 8)  # bytes that a word is cut to
GAPS = (2, 3)  # distance between the two words of a pair
SAMPLE = 6000
EPOCHS = 4
RATE = 0.3  # alpha
START = 1.0  # beta
SPARSITY = 6.0  # lambda 1
DECAY = 1.0  # lambda 2
THRESHOLD = 0.3
FOLDS = 4
HELD_OUT = 2


def text_places(text: str | None) -> np.ndarray:
    """The places of a text's features, with repeats."""
    words, *stems = cut_word_hashes((text or "").lower(), PUNCTUATION, [None, *STEMS])
    found = [words, *stems, *(run_hashes(words, n) for n in RUNS)]
    for gap in GAPS:
        # The first word of a pair is marked with the gap, so pairs of neighbours are other features.
        found.append(run_hashes(words[:-gap] ^ np.uint64(gap), 1) + words[gap:])
    return (np.concatenate(found) & np.uint64(PLACES - 1)).astype(np.int32)


class ToxicityModel:
    """Places whose weight isn't zero, in order, their weights and the bias."""

    def __init__(self, documents: list[np.ndarray], labels: list[int], shares: list[float], seed: int = 5):
        # One more place, which every document has, for the bias; it pays no penalty.
        total, squares = np.zeros(PLACES + 1), np.zeros(PLACES + 1)
        random = np.random.default_rng(seed)
        for _ in range(EPOCHS):
            for i in random.permutation(len(documents)):
                places = np.append(documents[i], PLACES)
                z, n = total[places], squares[places]
                weights = self._weights(z, n)
                error = (self.chance(weights.sum()) - labels[i]) * shares[i]
                grown = np.sqrt(n + error * error)
                total[places] += error - (grown - np.sqrt(n)) / RATE * weights
                squares[places] += error * error
        found = np.append((np.abs(total[:-1]) > SPARSITY).nonzero()[0], PLACES)
        *weights, self.bias = self._weights(total[found], squares[found]).tolist()
        self.places, self.weights = found[:-1].astype(np.int32), np.array(weights)

    @staticmethod
    def _weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """What the sums so far amount to; the last place is the bias."""
        over = np.maximum(np.abs(z) - SPARSITY, 0)
        over[-1] = abs(z[-1])
        return -np.sign(z) * over / ((START + np.sqrt(n)) / RATE + DECAY)

    @staticmethod
    def chance(output: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(output, -30, 30))))


class ToxicityScorer:
    """Scores texts; marks the places that have a weight in a table, since few of a text's places do."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.weighty = np.zeros(PLACES, bool)
        self.weighty[model.places] = True

    def score(self, text: str | None) -> float:
        """The chance that a text is toxic."""
        places = text_places(text)
        found = np.unique(places[self.weighty[places]])
        weights = self.model.weights[np.searchsorted(self.model.places, found)]
        return self.model.chance(self.model.bias + weights.sum())


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for tests: one in four, by the checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT


def fitted_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learns ``toxic`` from labelled documents that are not held out."""
    known = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)) \
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
              for label in (0, 1)]
    places = text_function(lambda: lambda text: np.unique(text_places(text)).tobytes(), "binary")
    rows = docs.select("doc_id", "text") \
        .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").dropDuplicates(["doc_id"]) \
        .select("doc_id", "toxic", places("text").alias("places")) \
        .orderBy("doc_id").collect()  # at most ``sample`` rows of each label
    stands_for = {label: count / min(count, sample) for label, count in counts.items()}
    mean = sum(stands_for[r["toxic"]] for r in rows) / max(len(rows), 1)
    return ToxicityModel([np.frombuffer(r["places"], np.int32) for r in rows], [r["toxic"] for r in rows],
                         [stands_for[r["toxic"]] / mean for r in rows])


def toxicity_score(docs: DataFrame, labels: DataFrame) -> Column:
    """The chance that a document is toxic, from its ``text`` alone; fits the model first."""
    shared = docs.sparkSession.sparkContext.broadcast(fitted_toxicity(docs, labels))
    return text_function(lambda: ToxicityScorer(shared.value).score, "double")("text")


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and predicted label of every document."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         toxicity_score(docs, labels).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
