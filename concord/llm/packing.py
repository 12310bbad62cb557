"""Best-two-fit packing of tokenised documents into sequences of a fixed capacity.

A sequence is filled greedily with the longest piece that still fits. When
nothing fits any more, its smallest piece is swapped for two unpacked pieces if
they fill the gap more tightly. How that goes depends only on how many pieces of
each length are left, so the plan is made from the histogram of lengths, which
has at most as many rows as the capacity: while no length runs out, the next
sequence looks like the last one, and all such sequences are planned in one step.
Spark then numbers the pieces of each length and looks up each piece's place in
the plan. No task and no driver holds the pieces of one group, and the result is
the same as packing all pieces in one place.

Defined results: a null or empty document is one piece that holds only the end
token; repeated rows are packed each for itself; an empty table packs into no
sequences. Columns named like those added are replaced.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import partial

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from concord.llm.bpe import WordEncoder, tokenizer_definition
from concord.llm.texts import texts_function
from concord.session import run_folder
from concord.sources.tables import read_table

CAPACITY = 2048
END_TOKEN = (0).to_bytes(4, "little")


def token_pieces(docs: DataFrame, definition: Broadcast, capacity: int = CAPACITY) -> DataFrame:
    """One row for each piece of each document: doc_id, piece, start, length and its packed ids."""
    step = 4 * capacity

    def cut(encoder: WordEncoder, texts: Iterable[str | None]) -> Iterator[list[bytes]]:
        for ids in encoder.encode_all(texts):
            ids += END_TOKEN
            yield [ids[i:i + step] for i in range(0, len(ids), step)]

    cuts = texts_function(lambda: partial(cut, WordEncoder.made_from(definition.value)), "array<binary>")
    pieces = docs.select("doc_id", F.posexplode(cuts("text")).alias("piece", "ids"))
    return pieces.select(
        "doc_id", "piece", (F.col("piece").cast("long") * capacity).alias("start"),
        (F.octet_length("ids") / 4).cast("long").alias("length"), "ids")


def plan_sequences(histogram: Iterable[tuple[int, int]], capacity: int = CAPACITY) -> list[tuple[int, ...]]:
    """Places for all pieces, given how many there are of each length.

    Each row (length, first, last, each, sequence, offset) places the pieces
    numbered first to last of that length: ``each`` of them side by side from
    ``offset`` in every sequence from ``sequence`` on.
    """
    left = {length: count for length, count in histogram if count}
    if any(not 0 < length <= capacity for length in left):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    used = dict.fromkeys(left, 0)
    lengths = sorted(left)
    places, sequence = [], 0
    while lengths:
        content: dict[int, int] = {}
        gap = capacity
        at = len(lengths)
        while at := bisect_right(lengths, gap, 0, at):
            length = lengths[at - 1]
            content[length] = min(left[length], gap // length)
            gap -= length * content[length]
            at -= 1
        smallest = min(content)
        if gap and sum(content.values()) > 1:
            pair = _tighter_pair(lengths, left, content, smallest, gap)
            if pair:
                content[smallest] -= 1
                for length in pair:
                    content[length] = content.get(length, 0) + 1
        content = {length: each for length, each in content.items() if each}
        times = min(left[length] // each for length, each in content.items())
        offset = 0
        for length, each in content.items():
            places.append((length, used[length], used[length] + each * times - 1, each, sequence, offset))
            offset += length * each
            used[length] += each * times
            left[length] -= each * times
            if not left[length]:
                lengths.remove(length)
        sequence += times
    return places


def _tighter_pair(lengths: list[int], left: dict[int, int], content: dict[int, int],
                  smallest: int, gap: int) -> tuple[int, int] | None:
    """Two unpacked pieces that fill the gap better than the smallest piece does, if there are any."""
    room, best, pair = gap + smallest, smallest, None
    free = [length for length in lengths[:bisect_right(lengths, room)] if left[length] > content.get(length, 0)]
    low, high = 0, len(free) - 1
    while low <= high:
        total = free[low] + free[high]
        if total > room or (low == high and left[free[low]] - content.get(free[low], 0) < 2):
            high -= 1
        else:
            if total > best:
                best, pair = total, (free[low], free[high])
            low += 1
    return pair


def packed(spark: SparkSession, pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The rows of ``pieces`` with the sequence and the offset that each is packed at.

    ``pieces`` needs a column ``length``. It is stored once in the shared folder,
    since the numbering of its rows must stay the same in every later read.
    """
    added = ["sequence_id", "offset"]
    path = run_folder(spark, "packing")
    pieces.drop(*added).select(F.struct("*").alias("piece"), F.col("length").cast("int").alias("length")) \
        .withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    part = F.shiftright("row", 33).alias("part")
    rows = spark.read.parquet(path).select("piece", "length", "row", part)

    counts = rows.groupBy("part", "length").agg(F.count("*").alias("count"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("part", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    numbered = rows.withColumn(
        "within", F.row_number().over(Window.partitionBy("part", "length").orderBy("row")) - 1
    ).join(earlier, ["part", "length"]).withColumn("number", F.col("earlier") + F.col("within"))

    histogram = [tuple(x) for x in rows.groupBy("length").count().collect()]  # at most one row for each length
    plan = spark.createDataFrame(
        plan_sequences(histogram, capacity),
        "length int, first long, last long, each long, sequence long, place long")
    step = F.col("number") - F.col("first")
    return numbered.join(
        F.broadcast(plan),  # its size depends on the capacity alone
        (numbered["length"] == plan["length"]) & F.col("number").between(F.col("first"), F.col("last")),
    ).select(
        "piece.*",
        (F.col("sequence") + F.floor(step / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("place") + step % F.col("each") * numbered["length"]).cast("long").alias("offset"))


def pack_table(spark: SparkSession, docs: DataFrame, definition: Broadcast | None = None) -> DataFrame:
    """Documents cut into pieces and packed, each piece with a checksum of its ids."""
    pieces = token_pieces(docs, definition or tokenizer_definition(spark))
    return packed(spark, pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row for each piece."""
    return pack_table(spark, read_table(spark, folder, "documents"))
