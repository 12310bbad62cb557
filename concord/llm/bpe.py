"""Exact byte-pair encoding by backtracking, and decoding by an offset table.

A tree of the beginnings of all vocabulary tokens finds the longest token at any
place of a word. The encoder takes that token and goes on only if it is
compatible with the one before it: two tokens are compatible when merging their
characters in rank order would give exactly those two tokens. At most one valid
segmentation ends at any place of a word, so a place that led nowhere is never
tried again and the work is linear in the word's length, whatever its length.

Words repeat, so each worker keeps the ids of words it has met in a table that
is emptied when it is full. New words of many texts are cut side by side: each
step places one token in every word, tries a shorter one or takes one back. Ids
travel as little-endian unsigned 32-bit integers in a binary column;
``unpack_ids`` turns them into an array.

Defined results: a null or empty text has no ids and decodes to an empty text;
repeated rows are encoded alike.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from concord.llm.texts import WordTable, text_function, texts_function

END = "\uffff"
NEVER = 1 << 40  # later than any merge
PAIR_TABLE_SIZE = 200_000
PAIR_SLOTS = 1 << 17
NEW_WORDS = 15_000  # so many are cut side by side
FEW_WORDS = 100  # fewer are cut one by one

# Latin text and common punctuation, where Python's and the tokenizer file's
# character classes agree. Texts with other characters take the library's own
# normaliser and splitter.
_UNCOMMON = re.compile("[\x1c-\x1f\u0250-\u200f\u2028-\u202f\u205f-\u20ab\u20ad-\U0010ffff]")
_COMMON = sorted(set("".join(c for c in map(chr, range(0x20AE)) if not _UNCOMMON.match(c)).lower()))
_DIGIT = r"[\d²³¹¼½¾]"


def _spelled_out(kind: str) -> str:
    """A class of the common characters of one kind; tested faster than the kind itself."""
    return "[" + re.escape("".join(c for c in _COMMON if re.match(kind, c) and not re.match(_DIGIT, c))) + "]"


_WORDS = re.compile(
    rf"{_spelled_out(r'[^\W_]')}+|'(?:[stmd]|re|ve|ll)|{_spelled_out(r'[^\w\s]|_')}+|{_DIGIT}")


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in set(printable))
    table = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
    return [table[b] for b in range(256)]


class WordEncoder(WordTable):
    """Ids of words, as packed bytes; a word that is not yet known is encoded on first use."""

    def __init__(self, definition: str):
        super().__init__()
        spec = json.loads(definition)
        model = spec["model"]
        vocabulary: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"] or ""
        self.characters = dict(enumerate(_byte_characters()))
        count = max(vocabulary.values()) + 1
        self.merged: dict[int, int] = {}  # rank of a merge, by left << 32 | right
        self.formed, self.first, self.second = [-1] * count, [-1] * count, [-1] * count
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            token, left, right = vocabulary[left + right], vocabulary[left], vocabulary[right]
            self.merged[left << 32 | right] = rank
            self.formed[token], self.first[token], self.second[token] = rank, left, right
        self.pairs: dict[int, bool] = {}  # by left << 32 | right
        self._index(vocabulary)
        self._arrange()
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.special_pattern = re.compile(
            "(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.definition = definition

    def _index(self, vocabulary: dict[str, int]) -> None:
        """The tree, and for each token its length and the longest token that it starts with.

        The tree numbers all beginnings of tokens, shorter ones first: ``branches`` has each
        one's parent and last character, ``longest_token`` the longest token that it starts with.
        """
        usable = {}
        for text, token in vocabulary.items():
            if self._reachable(token):
                ended = self.suffix and text.endswith(self.suffix) and text != self.suffix
                usable[text[: -len(self.suffix)] + END if ended else text] = token
        self.lengths, self.shorter = [0] * len(self.formed), [-1] * len(self.formed)
        for text, token in usable.items():
            self.lengths[token] = len(text)
        beginnings = sorted({text[:size] for text in usable for size in range(1, len(text) + 1)})
        beginnings.sort(key=len)
        numbers, branches, longest_token = {"": 0}, [], [-1]
        for number, text in enumerate(beginnings, 1):
            parent = numbers[text[:-1]]
            numbers[text] = number
            branches.append(parent << 16 | ord(text[-1]))
            token = usable.get(text, -1)
            if token >= 0:
                self.shorter[token] = longest_token[parent]
            longest_token.append(token if token >= 0 else longest_token[parent])
        self.branches, self.longest_token = np.array([*branches, NEVER]), np.array(longest_token)

    def _arrange(self) -> None:
        """What is known of tokens and merges, as arrays for cutting many words."""
        self.codes = np.array([*map(ord, _byte_characters()[:255]), ord(END)])  # no text has the byte 255
        self.token_arrays = tuple(map(np.array, (self.lengths, self.shorter, self.formed, self.first, self.second)))
        merges = sorted(self.merged.items())
        self.merge_pairs = np.array([*(pair for pair, _ in merges), np.iinfo(np.int64).max])
        self.merge_ranks = np.array([*(rank for _, rank in merges), NEVER])
        self.kept_pairs, self.kept_fits = np.full(PAIR_SLOTS, -1), np.zeros(PAIR_SLOTS, bool)

    def _undisturbed(self, left: int, right: int, before: float) -> bool:
        """Whether no merge crosses the border of two tokens earlier than rank ``before``.

        Goes back in time: while two tokens face each other at the border, their
        merge would come first if its rank is below those that absorb them. Then
        the one that was formed last is split again.
        """
        merged, formed = self.merged, self.formed
        left_absorbed = right_absorbed = before
        left_formed, right_formed = formed[left], formed[right]
        while True:
            rank = merged.get(left << 32 | right)
            if rank is not None and rank < left_absorbed and rank <= right_absorbed and rank != before:
                return False
            if left_formed > right_formed:
                left_absorbed, left = left_formed, self.second[left]
                left_formed = formed[left]
            elif right_formed >= 0:
                right_absorbed, right = right_formed, self.first[right]
                right_formed = formed[right]
            else:
                return True

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging in rank order leaves these neighbours as they are; kept for next time."""
        if len(self.pairs) >= PAIR_TABLE_SIZE:
            self.pairs.clear()
        self.pairs[left << 32 | right] = fits = self._undisturbed(left, right, float("inf"))
        return fits

    def _reachable(self, token: int) -> bool:
        """Whether merging the token's own characters gives the token; its parts come before it."""
        rank = self.formed[token]
        return rank < 0 or self._undisturbed(self.first[token], self.second[token], rank)

    def segment(self, word: str, longest: list[int]) -> list[int]:
        """Token ids of one word, given the longest token at each of its places."""
        lengths, shorter, pairs = self.lengths, self.shorter, self.pairs
        reached = bytearray(len(longest) + 1)
        path: list[int] = []
        place, before = 0, -1
        while place < len(longest):
            token = longest[place]
            while True:
                while token >= 0:
                    end = place + lengths[token]
                    if not reached[end]:
                        fits = before < 0 or pairs.get(before << 32 | token)
                        if self.compatible(before, token) if fits is None else fits:
                            break
                    token = shorter[token]
                if token >= 0:
                    break
                if not path:
                    raise ValueError(f"the vocabulary cannot spell {word!r}")
                token = path.pop()
                place -= lengths[token]
                token = shorter[token]
                before = path[-1] if path else -1
            path.append(token)
            place, before = end, token
            reached[end] = 1
        return path

    def _longest_tokens(self, data: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The longest token at each place, or -1."""
        tokens, nodes, rows = np.full(len(places), -1), np.zeros(len(places), np.int64), np.arange(len(places))
        while len(rows):
            branches = nodes << 16 | data[places]
            found = self.branches.searchsorted(branches)
            known = (self.branches[found] == branches).nonzero()[0]
            rows, nodes, places = rows[known], found[known] + 1, places[known] + 1
            tokens[rows] = self.longest_token[nodes]
        return tokens

    def _all_undisturbed(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``_undisturbed`` for many pairs of tokens that nothing absorbs."""
        _, _, formed, first, second = self.token_arrays
        fits, rows = np.ones(len(left), bool), np.arange(len(left))
        left_absorbed = right_absorbed = np.full(len(left), NEVER)
        while len(rows):
            pairs = left << 32 | right
            found = self.merge_pairs.searchsorted(pairs)
            ranks = np.where(self.merge_pairs[found] == pairs, self.merge_ranks[found], NEVER)
            crossed = (ranks < left_absorbed) & (ranks <= right_absorbed)
            fits[rows[crossed]] = False
            left_formed, right_formed = formed[left], formed[right]
            later = left_formed > right_formed
            left_absorbed, right_absorbed = (
                np.where(later, left_formed, left_absorbed), np.where(later, right_absorbed, right_formed))
            left, right = np.where(later, second[left], left), np.where(later, right, first[right])
            more = (~crossed & (later | (right_formed >= 0))).nonzero()[0]
            rows, left, right, left_absorbed, right_absorbed = (
                x[more] for x in (rows, left, right, left_absorbed, right_absorbed))
        return fits

    def _all_compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``compatible`` for many pairs; each is kept in a slot of its own until another one needs it."""
        pairs = left << 32 | right
        slots = (left * 40_503 + right * 9_973) % PAIR_SLOTS
        fits = self.kept_fits[slots]
        new = (self.kept_pairs[slots] != pairs).nonzero()[0]
        if len(new):
            _, once = np.unique(slots[new], return_index=True)
            fits[new] = found = self._all_undisturbed(left[new], right[new])
            self.kept_pairs[slots[new[once]]], self.kept_fits[slots[new[once]]] = pairs[new[once]], found[once]
        return fits

    def values_of(self, words: list[str]) -> list[bytes]:
        """Packed ids of each word: ``segment`` for all words side by side, the last few one by one."""
        lengths, shorter, *_ = self.token_arrays
        data = self.codes[np.frombuffer(b"\xff".join([*map(str.encode, words), b"\xff"]), np.uint8)]
        ends = (data[:-1] == ord(END)).nonzero()[0]
        starts = np.concatenate([[0], ends + 1])
        ends += bool(self.suffix)
        path, reached = np.full(len(data), -1), np.zeros(len(data), bool)  # by the last character of a token
        rows, places, before = np.arange(len(words)), starts[:-1], np.full(len(words), -1)
        tokens = self._longest_tokens(data, places) if len(words) > FEW_WORDS else before
        while len(rows) > FEW_WORDS:
            stuck = (tokens < 0).nonzero()[0]
            while len(stuck):
                back = before[stuck]
                if back.min() < 0:
                    raise ValueError(f"the vocabulary cannot spell {words[rows[stuck[back.argmin()]]]!r}")
                path[places[stuck] - 1] = -1
                places[stuck] -= lengths[back]
                tokens[stuck] = shorter[back]
                before[stuck] = np.where(places[stuck] > starts[rows[stuck]], path[places[stuck] - 1], -1)
                stuck = stuck[tokens[stuck] < 0]
            stops = places + lengths[tokens]
            fits = ~reached[stops - 1]
            second = (fits & (before >= 0)).nonzero()[0]
            fits[second] = self._all_compatible(before[second], tokens[second])
            placed = stops[fits] - 1
            path[placed], reached[placed] = tokens[fits], True
            places, before, tokens = (
                np.where(fits, stops, places), np.where(fits, tokens, before), np.where(fits, -1, shorter[tokens]))
            more = (places < ends[rows]).nonzero()[0]
            rows, places, before, tokens, fits = (x[more] for x in (rows, places, before, tokens, fits))
            tokens[fits] = self._longest_tokens(data, places[fits])
        used = path >= 0
        packed = path[used].astype("<u4").tobytes()
        borders = (4 * np.concatenate([[0], used.cumsum()])[starts]).tolist()
        values = [packed[start:end] for start, end in pairwise(borders)]
        left = np.concatenate([np.arange(0), *map(np.arange, starts[rows], ends[rows])])
        longest = np.split(self._longest_tokens(data, left), (ends - starts[:-1])[rows].cumsum())
        for row, tokens in zip(rows.tolist(), longest):
            ids = self.segment(words[row], tokens.tolist())
            values[row] = struct.pack(f"<{len(ids)}I", *ids)
        return values

    @cached_property
    def library(self) -> Tokenizer:
        """The library's tokenizer; only uncommon texts need it."""
        return Tokenizer.from_str(self.definition)

    def _words(self, text: str) -> list[str]:
        if not _UNCOMMON.search(text):
            return _WORDS.findall(text.lower())
        split = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
        byte = {c: b for b, c in self.characters.items()}
        return [bytes(map(byte.__getitem__, piece)).decode() for piece, _ in split]

    def _parts(self, text: str | None) -> list[bytes | bytearray]:
        """Packed ids of a text's words and special tokens; those of new words are still to be settled."""
        if not text:
            return []
        if "<" not in text or not self.special:
            return list(map(self.__getitem__, self._words(text)))
        parts = []
        for part in self.special_pattern.split(text):
            if part in self.special:
                parts.append(np.uint32(self.special[part]).tobytes())
            elif part:
                parts += map(self.__getitem__, self._words(part))
        return parts

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Packed ids of each whole text; special tokens in it count as themselves."""
        waiting = []
        for text in texts:
            waiting.append(self._parts(text))
            if len(self.new) >= NEW_WORDS:
                self.settle()
                yield from map(b"".join, waiting)
                waiting = []
        self.settle()
        yield from map(b"".join, waiting)

    def encode(self, text: str | None) -> bytes:
        """Packed ids of one text."""
        return next(self.encode_all([text]))


class OffsetDecoder:
    """All token texts in one byte string, found by a table of offsets."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        texts = {i: t for t, i in spec["model"]["vocab"].items()}
        texts |= {x["id"]: x["content"] for x in spec["added_tokens"]}
        spelled = [(texts.get(i, "") + " ").encode() for i in range(max(texts) + 1)]
        self.offsets = np.cumsum([0, *map(len, spelled)])
        self.bytes = np.frombuffer(b"".join(spelled), np.uint8)

    def decode(self, packed: bytes | None) -> str:
        """Token texts joined by spaces, as a tokenizer without a decoder joins them."""
        ids = np.frombuffer(packed or b"", "<u4")
        if not len(ids):
            return ""
        starts = self.offsets[ids]
        lengths = self.offsets[ids + 1] - starts
        ends = np.cumsum(lengths)
        places = np.arange(ends[-1] - 1) + np.repeat(starts - ends + lengths, lengths)[:-1]
        return self.bytes[places].tobytes().decode()


def tokenizer_definition(spark: SparkSession, file: str = "word_bpe_49k.json", folder: str | None = None) -> Broadcast:
    """The text of a tokenizer file, sent to every executor; its size doesn't depend on the data."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encoded(text: Column, definition: Broadcast) -> Column:
    """Packed token ids of a text column."""
    return texts_function(lambda: WordEncoder.made_from(definition.value).encode_all, "binary")(text)


def decoded(ids: Column, definition: Broadcast) -> Column:
    """The text that packed token ids stand for."""
    return text_function(lambda: OffsetDecoder(definition.value).decode, "string")(ids)


def unpack_ids(packed: bytes) -> list[int]:
    """Packed ids as a list of integers."""
    return np.frombuffer(packed, "<u4").tolist()
