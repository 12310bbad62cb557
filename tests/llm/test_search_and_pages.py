"""Exact search by brute force, page texts on labelled pages, and chat lines."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import functions as F

from concord.llm.main_text import TreeModel
from concord.llm.page_samples import labelled_pages
from concord.llm.tool_calls import chat_lines
from concord.llm.top_products import longest_block, top_products


def test_top_products_equal_brute_force(spark):
    random = np.random.default_rng(1)
    vectors = random.normal(size=(700, 6)) * random.exponential(size=(700, 1))
    vectors[300:420] = vectors[3]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (950, [1.0, None, 2.0]), (1000, [float("nan")] * 6), (1050, [float("inf")] * 6), rows[3]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = {}
    for r in top_products(table, F.col("vec_id") % 50 == 0).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    whole = np.floor(256 * vectors.astype(np.float32).astype(float)).astype(np.int64)
    for query in range(0, 700, 50):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != query][:5]
        assert found.pop(query) == {rank + 1: (i, scores[i]) for rank, i in enumerate(best)}
    assert not found
    assert top_products(table.limit(0), F.lit(True)).count() == 0


def test_only_the_longest_block_is_fetched(spark, tmp_path):
    spark.range(8).select(F.col("id").cast("int").alias("range"), (9.5 - F.col("id")).alias("longest")) \
        .write.parquet(f"{tmp_path}/blocks")
    # Reading the matrix of any other block fails.
    matrix = F.when(F.col("range") == 0, F.lit("first")).otherwise(F.raise_error(F.lit("fetched")).cast("string"))
    assert longest_block(spark.read.parquet(f"{tmp_path}/blocks").withColumn("matrix", matrix))["matrix"] == "first"


def test_blocks_are_not_sent_through_the_driver(spark):
    table = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(60)], "vec_id long, embedding array<float>")
    plan = top_products(table, F.col("vec_id") % 50 == 0)._jdf.queryExecution().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_main_text_on_pages_not_learned_from():
    model, right, total = TreeModel(300), 0, 0
    for parts in list(labelled_pages(400))[300:]:
        lines = model.main_text("".join(source for source, _ in parts)).split("\n")
        wanted = [line for source, label in parts if label for line in model_lines(source)]
        right += len(set(lines) & set(wanted))
        total += len(set(lines) | set(wanted))
    assert right / total > 0.9


def model_lines(source: str) -> list[str]:
    from concord.llm.main_text import Page
    return Page().read(source).lines


def test_main_text_details():
    model = TreeModel()
    page = ("<html><head><title>No</title><style>p{}</style></head><body><nav><a href='/'>Home</a></nav><article>"
            "<h1>A &amp; B</h1><p>One   sentence\nwith <b>bold</b> text &lt;here&gt;.<!-- no --><script>no</script>"
            "<p>Another one, that is a little longer than the first.</article><footer>&copy; us</footer><p cut")
    assert model.main_text(page) == ("A & B\nOne sentence with bold text <here>.\n"
                                     "Another one, that is a little longer than the first.")
    assert model.main_text(None) == model.main_text("") == model.main_text("<br>") == ""
    assert model.main_text("<div>" * 5000) == ""


def test_main_text_of_plain_pages():
    """Pages written by hand, unlike those that the model learns from."""
    model = TreeModel()
    first = "The ferry was late again on Monday, and nobody at the pier could say why."
    second = "By noon a second boat had been found, though it took another hour to fuel it."
    for page in (f"<html><head><title>x</title></head><body><p>{first}</p><p>{second}</p></body></html>",
                 f"<h1>Late ferry</h1><p>{first}<p>{second}", f"<body>{first}<br><br>{second}</body>"):
        text = model.main_text(page)
        assert first in text and second in text, page
    sources = "<ul><li><a href='https://a.example/1'>Harbour log</a></li><li><a href='/2'>Timetable</a></li></ul>"
    text = model.main_text(f"<main><h1>Late ferry</h1><p>{first}</p><p>{second}</p><h2>Sources</h2>{sources}</main>")
    assert text == f"Late ferry\n{first}\n{second}\nSources\nHarbour log\nTimetable"
    adverts = "<span class='ad'>Buy <span>boats</span>!</span> <a class=\"promo box\" href='/b'>Cheap trips</a>"
    text = model.main_text(f"<article><h1>Late ferry</h1><p>{first} {adverts}</p><p><span class='ad'>{second}</p></article>")
    assert text == f"Late ferry\n{first}\n{second}"  # an advert without an end is passed over
    menu = "<ul class='menu'><li><a href='/a'>Home</a></li><li><a href='/b'>News</a></li><li><a href='/c'>About</a></li></ul>"
    text = model.main_text(f"<body>{menu}<p>{first}</p><p>{second}</p><footer>All rights reserved</footer></body>")
    assert text == f"{first}\n{second}"


def test_main_text_after_missing_end_tags():
    model = TreeModel()
    article = ("<article><h1>A title</h1><p>One sentence that is long enough, and ends well.</p>"
               "<p>Another one, that is a little longer than the first.</p></article>")
    text = model.main_text(f"<body>{article}")
    assert text.startswith("A title\nOne sentence") and text.endswith("the first.")
    for start in ("<head><title>No</title><meta charset=utf-8>", "<head><title>No</title><body>", "<button>", "<select>",
                  "<object>", "<svg>", "<svg><svg>no</svg>no</svg>", "<button>no</button>"):
        assert model.main_text(f"<html>{start}{article}<button>no</button><svg>no</svg>") == text, start
    assert model.main_text(f"<script>{article}") == model.main_text(f"<!--{article}") == ""


def test_chat_lines(spark):
    # Made-up conversations and calls.
    messages = spark.createDataFrame(
        [(1, 0, "user", "Hi"), (1, 0, "user", "Hi"), (1, 1, "assistant", None), (2, None, None, None)],
        "conv_id long, turn long, role string, text string")
    calls = spark.createDataFrame([
        (1, 1, "c", "add", '{"b": 2, "a": 1}', ["b"]), (1, 1, "b", "add", '{"a": 1.5}', ["a"]),
        (1, 1, "a", "add", '{"a": 0}', []), (1, 1, "type", "add", '{"a": "x"}', []), (1, 1, "json", "add", "{", []),
        (1, 1, "more", "add", '{"a": 1, "z": 1}', []), (1, 1, "less", "add", '{"b": 1}', []),
        (1, 1, "tool", "sub", "{}", []), (1, 1, "x", "add", '{"a": 1}', ["y"]), (1, 1, "y", "add", '{"a": 1}', ["x"]),
        (1, 1, "alone", "add", '{"a": 1}', None)],
        "conv_id long, turn long, call_id string, name string, arguments string, needs array<string>")
    results = spark.createDataFrame(
        [(1, c, f"got {c}") for c in "a b c type json more less tool x y lost".split()],
        "conv_id long, call_id string, content string")
    schemas = spark.sql("SELECT 'add' AS name, array(named_struct('name', 'a', 'type', 'number', 'required', true),"
                        "named_struct('name', 'b', 'type', 'integer', 'required', false)) AS fields")
    rows = chat_lines(messages, calls, results, schemas).collect()
    assert {r["call_id"]: r["problem"] for r in rows if r["problem"]} == {
        "type": "wrong type", "json": "arguments are not an object", "more": "unexpected argument",
        "less": "missing argument", "tool": "unknown tool", "x": "needs can't be met", "y": "needs can't be met",
        "alone": "call without a result", "lost": "result without a call"}
    good = sorted((r for r in rows if r["conv_id"] == 1 and not r["problem"]),
                  key=lambda r: (r["turn"], r["level"], r["call_id"] or "", r["part"]))
    assert [r["line"] for r in good] == [
        '{"content":"Hi","role":"user"}', '{"role":"assistant"}',
        '{"arguments":{"a":0},"id":"a","name":"add","role":"call"}', '{"content":"got a","id":"a","role":"tool"}',
        '{"arguments":{"a":1.5},"id":"b","name":"add","role":"call"}', '{"content":"got b","id":"b","role":"tool"}',
        '{"arguments":{"a":1,"b":2},"id":"c","name":"add","role":"call"}', '{"content":"got c","id":"c","role":"tool"}']
    assert all(json.loads(r["line"]) for r in good)


def test_calls_with_one_identifier(spark):
    # Made-up conversations and calls.
    messages = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    calls = spark.createDataFrame([
        (1, 1, "1", "add", '{"a": 1}', []), (1, 1, "1", "add", '{"a": 1}', []), (1, 1, "2", "add", '{"a": 2}', ["1"]),
        (1, 2, "1", "add", '{"a": 3}', []), (1, 3, "2", "add", '{"a": 4}', ["1"]),
        (1, 4, "1", "add", '{"a": 5}', []), (1, 4, "1", "add", '{"a": 6}', []), (1, 4, "3", "add", '{"a": 7}', ["1"])],
        "conv_id long, turn long, call_id string, name string, arguments string, needs array<string>")
    results = spark.createDataFrame(
        [(1, 1, "1", "x"), (1, 1, "1", "x"), (1, 1, "2", "x"), (1, 2, "1", "y"), (1, 3, "2", "y"), (1, 4, "1", "z"), (1, 4, "3", "z")],
        "conv_id long, turn long, call_id string, content string")
    schemas = spark.sql("SELECT 'add' AS name, array(named_struct('name', 'a', 'type', 'number', 'required', true)) AS fields")
    shared = "identifier of different calls or results"

    def rows(results):
        return sorted((r["turn"] or 0, r["call_id"], r["part"], r["level"], r["problem"])
                      for r in chat_lines(messages, calls, results, schemas).collect())

    # By turn, only turn 4 has different calls with one identifier.
    assert rows(results) == [
        (1, "1", 1, 0, None), (1, "1", 2, 0, None), (1, "2", 1, 1, None), (1, "2", 2, 1, None),
        (2, "1", 1, 0, None), (2, "1", 2, 0, None), (3, "2", 1, 1, None), (3, "2", 2, 1, None),
        (4, "1", 1, None, shared), (4, "1", 1, None, shared), (4, "1", 2, None, shared), (4, "3", 1, None, "needs can't be met")]
    # Without turns, no different call or result goes missing.
    assert rows(results.drop("turn")) == [
        (0, "1", 2, None, shared), (0, "1", 2, None, shared), (0, "1", 2, None, shared), (0, "2", 2, None, shared),
        (0, "2", 2, None, shared), (1, "1", 1, None, shared), (1, "2", 1, None, shared), (2, "1", 1, None, shared),
        (3, "2", 1, None, shared), (4, "1", 1, None, shared), (4, "1", 1, None, shared), (4, "3", 1, None, "needs can't be met")]
