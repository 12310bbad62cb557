"""Encoding against the tokenizers library, packing against its own rules, and token totals."""

from __future__ import annotations

import os
import random
from binascii import crc32
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from concord.llm.bpe import OffsetDecoder, WordEncoder, tokenizer_definition, unpack_ids
from concord.llm.packing import pack_table, plan_sequences
from concord.llm.token_counts import commit_batch, token_totals
from concord.session import run_folder


@pytest.fixture(scope="module")
def definition() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def test_encoding_equals_the_library(definition):
    own, decoder, library = WordEncoder(definition), OffsetDecoder(definition), Tokenizer.from_str(definition)
    pick = random.Random(1)
    parts = ["a", "the", "ing", " ", "\n", "'s", "É", "ß", "İ", "Σ", "1", "½", "_", "<|endoftext|>", "\x1f", "​",
             "漢", "é", "🙂", "\xa0", "…", "!!", "don't"]
    texts = ["", "aaaa" * 500, *("".join(pick.choices(parts, k=pick.randint(1, 25))) for _ in range(3000)),
             *map(chr, range(0x600))]
    for text in texts:
        expected = library.encode(text, add_special_tokens=False).ids
        ids = own.encode(text)
        assert unpack_ids(ids) == expected, repr(text)
        assert decoder.decode(ids) == library.decode(expected, skip_special_tokens=False)
    assert own.encode(None) == b"" and decoder.decode(None) == ""


def test_new_words_are_cut_together(definition):
    pick, library = random.Random(3), Tokenizer.from_str(definition)
    parts = ["th", "an", "ing", "er", "qz", "x", "é", "ß", "漢", "🙂", "tion", "a", "!", "ÿ"]
    texts = [None, "", "aaaa" * 500, *(  # made-up words, most of them new
        " ".join("".join(pick.choices(parts, k=pick.randint(1, 9))) for _ in range(40)) for _ in range(500))]
    own, single = WordEncoder(definition), []
    segment = own.segment
    own.segment = lambda *args: single.append(args) or segment(*args)
    found = [unpack_ids(ids) for ids in own.encode_all(texts)]
    assert found == [library.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert len(single) <= 100
    assert [unpack_ids(ids) for ids in own.encode_all(texts)] == found  # now from the table
    assert len(single) <= 100


def test_plan_places_every_piece_once():
    pick = random.Random(2)
    for _ in range(60):
        pieces = Counter(pick.choice([pick.randint(1, 40), pick.randint(1, 100), 100]) for _ in range(pick.randint(0, 300)))
        filled, placed = Counter(), Counter()
        for length, first, last, each, sequence, _ in plan_sequences(pieces.items(), 100):
            placed[length] += last - first + 1
            for number in range(first, last + 1):
                filled[sequence + (number - first) // each] += length
        assert placed == pieces
        assert all(size <= 100 for size in filled.values())
        assert sorted(filled) == list(range(len(filled)))


def test_two_pieces_replace_the_smallest():
    # 60 + 25 leaves 15; 20 + 20 in place of 25 fills the sequence.
    sequences = defaultdict(list)
    for length, first, last, each, sequence, _ in plan_sequences({60: 1, 25: 1, 20: 2}.items(), 100):
        sequences[sequence] += [length] * (last - first + 1)
    assert sorted(sequences[0]) == [20, 20, 60]


def test_packed_documents(spark, definition):
    texts = [None, "", "one two three", "word " * 5000, *(f"text {i} " * (i % 90) for i in range(200)), "same", "same"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, length string")
    rows = pack_table(spark, docs.repartition(5)).collect()
    ids = {i: WordEncoder.encode(encoder, t) + bytes(4) for encoder in [WordEncoder(definition)] for i, t in enumerate(texts)}
    sequences = defaultdict(list)
    for r in rows:
        part = ids[r["doc_id"]][4 * r["start"]:4 * (r["start"] + r["length"])]
        assert crc32(part) == r["ids_crc32"] and len(part) == 4 * r["length"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    total = sum(map(len, ids.values())) // 4
    assert sum(r["length"] for r in rows) == total and len(sequences) <= -(-total // 2048) + 1
    assert pack_table(spark, docs.limit(0)).count() == 0


def test_token_totals_follow_changes(spark):
    store, definition = run_folder(spark, "test-totals"), tokenizer_definition(spark)
    schema = "doc_id long, deleted boolean, source string, lang string, text string"

    def commit(batch: int, *rows: tuple) -> dict:
        commit_batch(store, batch, spark.createDataFrame(rows, schema), definition, "v1")
        return {(r["source"], r["lang"]): (r["documents"], r["tokens"]) for r in token_totals(spark, store).collect()}

    first = [(1, False, "a", "en", "one two"), (2, False, "a", "en", None), (3, False, None, None, "one"),
             (3, False, None, None, "one")]
    assert commit(0, *first) == {("a", "en"): (2, 2), (None, None): (1, 1)}
    change = [(1, False, "b", "en", "one two three"), (3, True, None, None, None), (4, False, "a", "en", "one")]
    after = {("a", "en"): (2, 1), ("b", "en"): (1, 3)}
    assert commit(1, *change) == after
    assert commit(1, *change) == after  # sent again
    assert commit(2, (1, True, None, None, None), (9, True, None, None, None)) == {("a", "en"): (2, 1)}
