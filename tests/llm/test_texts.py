"""Quality, personal data and similar texts against plain versions of their definitions."""

from __future__ import annotations

import math
import pickle
import random
import re

import numpy as np
from pyspark.sql import functions as F

from concord.llm.classifier import RUNS, Classifier, fitted_classifier, quality_score, text_buckets
from concord.llm.personal_data import KINDS, find_spans, mask_documents, valid_check_digit
from concord.llm.similar_texts import keep_one_of_each, runs_needed, shingles, similar_documents
from concord.llm.texts import word_hashes

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
COMMON = "the of and to in is that for it was on are as with be by at this from or".split()


def made_up_text(pick: random.Random, words: int) -> str:
    """Invented words with common ones between them, as in prose."""
    return " ".join(pick.choice(COMMON) if pick.random() < 0.5 else "".join(pick.choices("aeioubdklmnrst", k=7))
                    for _ in range(words))


def test_word_hashes_tell_words_apart():
    pick = random.Random(4)
    for _ in range(300):
        text = "".join(pick.choices([" ", "\n", "\t", "a", "b", "é", "\xa0", "\x1f", "🙂"], k=pick.randint(0, 40)))
        words = re.findall("[^\x20\x09-\x0d]+", text)
        assert len(set(zip(words, word_hashes(text).tolist()))) == len(set(words))
        assert len(word_hashes(text)) == len(words)


def test_classifier_learns_from_labels(spark):
    pick = random.Random(7)
    rows = [(i, made_up_text(pick, 60) if i % 3 else " ".join(f"{w}##" for w in made_up_text(pick, 60).split()),
             "en", "s", 0) for i in range(600)]
    docs = spark.createDataFrame(rows + [(900, None, None, None, None), (901, "", None, None, None)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] * 2 + [(None, None)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in docs.select("doc_id", quality_score(docs, labels).alias("score")).collect()}
    right = [(scores[i] >= 0.5) == (i % 3 > 0) for i in range(600)]
    assert np.mean(right) > 0.98
    assert scores[900] == scores[901] and 0 < scores[900] < 1
    unlabelled = docs.select(quality_score(docs, labels.limit(0)).alias("score")).distinct().collect()
    assert [r["score"] for r in unlabelled] == [0.5]


def test_classifier_tells_repeated_phrases_from_prose():
    pick = random.Random(11)
    good = [made_up_text(pick, 80) for _ in range(600)]
    poor = [" ".join(" ".join(phrase) for phrase in zip(*[made_up_text(pick, 10).split()] * n) for _ in range(9))
            for n in pick.choices([1, 2, 3], k=300)]
    model = Classifier(good[:400] + poor[:200], [1] * 400 + [0] * 200)
    assert np.mean([model.score(text) >= 0.5 for text in good[400:]]) > 0.97
    assert np.mean([model.score(text) < 0.5 for text in poor[200:]]) > 0.97  # phrases of new words


def test_text_buckets_are_those_of_plain_runs():
    text = "Réd  boat, \tréd"
    words = text.split()
    runs = {word[i:i + n] for word in (f" {w} " for w in words) for n in RUNS for i in range(len(word) - n + 1)}
    assert len(text_buckets(text)) == len(words) + len(words) - 1 + sum(
        len(w) + 2 - n + 1 for w in words for n in RUNS) and len(runs) > 10
    assert sorted(text_buckets(text)) == sorted(text_buckets(" Réd boat,\nréd"))
    assert len(text_buckets(None)) == len(text_buckets("")) == 0


def test_classifier_learns_a_rare_label_from_few_documents(spark):
    pick = random.Random(10)
    # Of 3,000 labelled documents 120 are left, 20 of them poor.
    texts = {i: made_up_text(pick, 60) if i % 150 else " ".join(f"{w}##" for w in made_up_text(pick, 60).split())
             for i in range(0, 3000, 25)}
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in texts.items()], DOCS)
    labels = spark.createDataFrame([(i, int(i % 150 > 0)) for i in range(3000)], "doc_id long, quality int")
    small, whole = (fitted_classifier(docs, labels, sample) for sample in (100, 3000))
    assert small.bias == whole.bias and np.array_equal(small.weights, whole.weights)


def test_spans_equal_plain_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind: str, item: str) -> bool:
        digits = re.sub("[^0-9]", "", item)
        return {"email": lambda: True, "ip": lambda: all(int(x) < 256 for x in item.split(".")),
                "card": lambda: 12 <= len(digits) <= 19 and valid_check_digit(digits),
                "phone": lambda: 9 <= len(digits) <= 15}[kind]()

    pick = random.Random(8)
    # Made-up numbers and addresses.
    parts = ["1", "25", "4111111111111111", ".", " ", "-", "@", "a", "b.c", "+", "(", ")", "é", "x@y.z", "1.2.3.4", "+1 (22) 3333"]
    for _ in range(20000):
        text = "".join(pick.choices(parts, k=pick.randint(1, 14)))
        plain = [(k, m.start(), m.end()) for k, p in patterns.items() for m in re.finditer(p, text) if valid(k, m[0])]
        assert [s for s in find_spans(text) if s[0] in patterns] == sorted(plain, key=lambda s: (s[1], KINDS.index(s[0])))


def test_account_numbers_as_printed():
    # Made-up account numbers; the IBANs are the usual examples.
    for text, account in {
            "IBAN: DE89 3704 0044 0532 0130 00.": "DE89 3704 0044 0532 0130 00",
            "IBAN DE89370400440532013000": "DE89370400440532013000",
            "iban=DE893704 0044 0532 0130 00": "DE893704 0044 0532 0130 00",
            "pay GB82 WEST 1234 5698 7654 32 NOW": "GB82 WEST 1234 5698 7654 32",
            "IBAN: DE88 3704 0044 0532 0130 00": "DE88 3704 0044 0532 0130 00",  # mistyped, but after a cue
            "pay DE88 3704 0044 0532 0130 00": None, "pay DE89 3704 0044 0532 0130": None,
            "Account number: 12345678": "12345678", "account no. 12-345-678": "12-345-678", "Account 12345678": "12345678",
            "account 2024": None, "on account of 12345678": None}.items():
        assert [text[start:end] for kind, start, end in find_spans(text) if kind == "account"] == [account] * bool(account), text


def test_masking(spark):
    # Made-up personal data.
    text = "Write to a.b@mail.example, password=ab12cd34ef or +1 (555) 010-9999."
    docs = spark.createDataFrame([(1, text, "en", "s", 5), (2, None, None, None, None), (3, "", "en", "s", 0)], DOCS)
    texts = {r["doc_id"]: (r["text"], r["n_chars"]) for r in mask_documents(docs).collect()}
    masked = "Write to [email], password=[account] or [phone]."
    assert texts == {1: (masked, len(masked)), 2: (None, None), 3: ("", 0)}


def test_runs_find_texts_with_a_part_cut_off():
    pick = np.random.default_rng(12)
    # Samples that a set of 1,000 shares with 800 of its own items, for each pair, run and split.
    shared = pick.binomial(800, 1 / (0.8 * 1000), (100_000, runs_needed(0.99, 3), 3))
    assert (shared > 0).all(2).any(1).mean() > 0.989
    assert math.isclose(1 - (1 - (1 - math.exp(-1)) ** 3) ** runs_needed(0.99, 3), 0.99, abs_tol=0.005)


def test_similar_documents_equal_brute_force(spark):
    pick = random.Random(9)
    texts: list[str | None] = [None, None, "", "one", "One!", "one two"]
    for size in (30, 80, 300):
        for _ in range(12):
            words = made_up_text(pick, size).split()
            for changes in range(pick.choice([1, 2, 6])):
                for _ in range(changes):
                    words[pick.randrange(size)] = "changed"
                texts.append(" ".join(words))
    texts += texts[10:20]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate(texts)], DOCS)
    sets = [frozenset(shingles(t).tolist()) for t in texts]
    near = [[j for j, b in enumerate(sets) if a and b and 5 * len(a & b) >= 4 * len(a | b)] for a in sets]
    classes = list(range(len(texts)))
    for _ in texts:
        classes = [min([classes[i], *(classes[j] for j in near[i])]) for i in range(len(texts))]
    found = {r["doc_id"]: r for r in similar_documents(docs).collect()}
    assert [found[i]["class_id"] for i in range(len(texts))] == classes
    assert [found[i]["n_links"] for i in range(len(texts))] == [len({sets[j] for j in n} - {s}) for n, s in zip(near, sets)]
    assert {r["doc_id"] for r in keep_one_of_each(docs).collect()} == set(classes)
    assert similar_documents(docs.limit(0)).count() == 0
