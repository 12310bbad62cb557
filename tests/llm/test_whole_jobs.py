"""Token totals and call order against plain replays, and what the pipeline keeps of a small corpus."""

from __future__ import annotations

import random
from binascii import crc32
from collections import Counter

import corpus_pipeline
from concord.llm.bpe import WordEncoder, tokenizer_definition
from concord.llm.token_counts import commit_batch, token_totals
from concord.llm.tool_calls import chat_lines
from concord.session import run_folder
from tests.llm.test_texts import DOCS, made_up_text


def test_token_totals_equal_counting_anew(spark):
    store, definition = run_folder(spark, "test-totals"), tokenizer_definition(spark)
    encoder, pick = WordEncoder(definition.value), random.Random(21)
    documents: dict[int, tuple] = {}
    for batch in range(4):
        rows = []
        for doc_id in pick.sample(range(60), 35):
            deleted = pick.random() < 0.3
            entry = (pick.choice(["a", "b", None]), pick.choice(["en", None]), pick.choice([None, "", made_up_text(pick, 9)]))
            rows.append((doc_id, deleted, *entry))
            documents.pop(doc_id, None)
            if not deleted:
                documents[doc_id] = entry
        changes = spark.createDataFrame(rows, "doc_id long, deleted boolean, source string, lang string, text string")
        commit_batch(store, batch, changes, definition, "v1")
        counts, tokens = Counter(), Counter()
        for source, lang, text in documents.values():
            counts[source, lang] += 1
            tokens[source, lang] += len(encoder.encode(text)) // 4
        found = {(r["source"], r["lang"]): (r["documents"], r["tokens"]) for r in token_totals(spark, store).collect()}
        assert found == {key: (n, tokens[key]) for key, n in counts.items()}


def test_calls_follow_all_that_they_need(spark):
    # Made-up calls; some need each other in a circle, or a call that isn't there.
    pick = random.Random(22)
    needs = {(conv, call): pick.sample(range(8 if call else 9), pick.choice([0, 0, 1, 2])) for conv in range(25) for call in range(8)}
    levels: dict[tuple, int] = {}
    for _ in needs:
        for (conv, call), others in needs.items():
            if all((conv, other) in levels for other in others):
                levels[conv, call] = max((levels[conv, other] + 1 for other in others), default=0)
    messages = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    calls = spark.createDataFrame(
        [(conv, 1, str(call), "f", "{}", [*map(str, others)]) for (conv, call), others in needs.items()],
        "conv_id long, turn long, call_id string, name string, arguments string, needs array<string>")
    results = calls.selectExpr("conv_id", "call_id", "'done' AS content")
    schemas = spark.createDataFrame([("f", [])], "name string, fields array<struct<name: string, type: string, required: boolean>>")
    rows = chat_lines(messages, calls, results, schemas).where("part = 1").collect()
    assert len(rows) == len(needs) > len(levels)
    assert {(r["conv_id"], int(r["call_id"])): r["level"] for r in rows if not r["problem"]} == levels


def test_pipeline_keeps_one_of_each_good_document(spark, tmp_path):
    pick = random.Random(23)
    good = {i: made_up_text(pick, 80 + i % 200) for i in range(400)}
    good[7] += " write to someone@mail.example"  # a made-up address
    noise = {1000 + i: " ".join(f"{w}##" for w in made_up_text(pick, 100).split()) for i in range(40)}
    repeated = {2000: "the same five words again " * 40, 2001: "", 2002: None, 2003: "too short"}
    copies = {3000 + i: good[i] for i in range(20)} | {4000 + i: good[i] + " end" for i in range(20, 40)}
    texts = good | noise | repeated | copies
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts.items()], DOCS) \
        .write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i not in noise)) for i in texts if i not in repeated], "doc_id long, quality int") \
        .write.parquet(str(tmp_path / "labels.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = Counter(3000 <= r["doc_id"] and r["doc_id"] % 1000 or r["doc_id"] for r in pieces)
    assert set(kept) == set(good) and set(kept.values()) == {1}
    masked = WordEncoder(tokenizer_definition(spark).value).encode(good[7].replace("someone@mail.example", "[email]"))
    assert [r["ids_crc32"] for r in pieces if r["doc_id"] == 7 or r["doc_id"] == 3007] == [crc32(masked + bytes(4))]
