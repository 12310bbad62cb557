"""Personal data found by expanding anchors.

An Aho-Corasick automaton finds the places where personal data may be: at-signs,
plus signs, digits, URL schemes and cues such as "password=". From each place a
small parser reads as far as the item can go and checks it.

Kinds: ``email``, ``ip``, ``card`` (12 to 19 digits with a valid check digit) and
``phone`` (9 to 15 digits after a plus sign); ``url`` (addresses that carry a user
name, as in ``https://name:word@host``) and ``account`` (the value after a cue for
a password, token or account number, access keys with a known start, and IBANs,
with or without a cue, whose length and check digits are right). Account numbers
may be printed in groups. One that follows a cue counts even if it is no valid
IBAN, since a mistyped number is still personal. Items
of one kind never overlap: the leftmost wins, and one that fails its check is
dropped whole.

Positions are in characters, from 0, with the end excluded. Defined results: a
null or empty text has no items; repeated rows give the same items.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.llm.texts import text_function
from concord.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone", "url", "account"]
SPANS = "array<struct<kind: string, start: int, end: int>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])+")
_DIGITS = re.compile(r"[0-9]+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"://[^\s/@:]+:[^\s/@]+@[^\s/\"'<>]+")
_VALUE = re.compile(r"""\s*[=:]\s*(["']?)([^\s"',;]{8,})\1""")
_LABEL = re.compile(
    r"(?=[\s=:#])(?:\s+(?:number|num\b\.?|no\b\.?|nr\b\.?))?(?:\s+is\b)?\s*[=:#]?\s*[\"']?", re.I)
_ACCOUNT = re.compile(r"[0-9](?:[ \xa0-]?[0-9])+(?![A-Za-z0-9])")
_KEY = re.compile(r"[A-Z0-9]{16}(?![A-Za-z0-9])")
CUES = ["password", "passwd", "token", "secret", "api_key", "apikey", "iban", "account"]
ACCOUNT_CUES = ("iban", "account")
KEY_STARTS = ["AKIA", "ASIA"]
# Characters of an IBAN in each country.
IBAN_SIZES = {country: int(size) for size, countries in {
    "15": "NO", "16": "BE", "18": "DK FI FK FO GL NL SD", "19": "MK SI", "20": "AT BA EE KZ LT LU MN XK",
    "21": "CH HR LI LV", "22": "BG BH CR DE GB GE IE ME RS VA", "23": "AE GI IL IQ OM SO TL",
    "24": "AD CZ ES MD PK RO SA SE SK TN VG", "25": "LY PT ST", "26": "IS TR", "27": "BI DJ FR GR IT MC MR SM",
    "28": "AL AZ BY CY DO GT HN HU LB NI PL SV", "29": "BR EG PS QA UA", "30": "JO KW MU YE", "31": "MT SC",
    "32": "LC", "33": "RU"}.items() for country in countries.split()}
_IBANS = {size: re.compile(rf"[A-Z]{{2}}[0-9]{{2}}(?:[ \xa0-]?[A-Z0-9]){{{size - 4}}}(?![A-Za-z0-9])")
          for size in set(IBAN_SIZES.values())}


def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, texts in {"email": "@", "phone": "+", "digit": "0123456789", "url": ["://"],
                        "cue": [c for cue in CUES for c in (cue, cue.upper(), cue.capitalize())],
                        "key": KEY_STARTS}.items():
        for text in texts:
            automaton.add_word(text, (kind, len(text)))
    automaton.make_automaton()
    return automaton


_ANCHORS = _anchors()


def valid_check_digit(digits: str) -> bool:
    """Luhn's test: the sum of all digits, every second from the right doubled, ends in 0."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def iban_end(text: str, start: int, checked: bool = True) -> int:
    """Where the IBAN that starts here ends, or 0 if there is none with the right length and, if ``checked``, digits."""
    size = IBAN_SIZES.get(text[start:start + 2])
    found = _IBANS[size].match(text, start) if size else None
    if not found or not checked:
        return found.end() if found else 0
    signs = [c for c in found[0] if c.isalnum()]
    return found.end() if int("".join(str(int(c, 36)) for c in signs[4:] + signs[:4])) % 97 == 1 else 0


def account_span(text: str, at: int) -> tuple[int, int]:
    """The account number that a cue ending here announces, or an empty span.

    Six digits are enough after a word or sign that says so, eight after a mere space.
    """
    label = _LABEL.match(text, at)
    if not label:
        return 0, 0
    start = label.end()
    if number := _ACCOUNT.match(text, start):
        return number.span() if sum(map(str.isdigit, number[0])) >= (6 if label[0].strip() else 8) else (0, 0)
    end = iban_end(text, start, checked=False)
    return (start, end) if end else (0, 0)


def _is_byte(digits: str) -> bool:
    value = digits.lstrip("0")
    return len(value) <= 3 and int(value or 0) <= 255


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """All items of a text as (kind, start, end), by start and then by kind."""
    if not text:
        return []
    found: list[tuple[str, int, int]] = []
    done = dict.fromkeys(KINDS, 0)  # where the next item of each kind may start

    def take(kind: str, start: int, end: int, valid: bool = True) -> None:
        done[kind] = end
        if valid:
            found.append((kind, start, end))

    for last, (anchor, size) in _ANCHORS.iter(text):
        at = last + 1 - size
        if anchor == "digit":
            # An IBAN has its first digit after two letters.
            if at - 2 >= done["account"] and text[at - 2:at] in IBAN_SIZES and not text[max(at - 3, 0):at - 2].isalnum() \
                    and (end := iban_end(text, at - 2)):
                take("account", at - 2, end)
            # A number starts where no digit stands before it, or where the last item ended.
            if at >= done["card"] and (number := _NUMBER.match(text, at)):
                digits = number[0].replace(" ", "").replace("-", "")
                take("card", at, number.end(), 12 <= len(digits) <= 19 and valid_check_digit(digits))
            if at >= done["ip"]:
                if address := _IP.match(text, at):
                    take("ip", at, address.end(), all(map(_is_byte, address.groups())))
                else:
                    done["ip"] = _DIGITS.match(text, at).end()
        elif anchor == "email":
            start = at
            while start > done["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (domain := _DOMAIN.match(text, last + 1)):
                take("email", start, domain.end())
        elif anchor == "phone":
            if phone := _PHONE.match(text, at):
                take("phone", at, phone.end(), 9 <= sum(map(phone[0].count, "0123456789")) <= 15)
        elif anchor == "url":
            if at >= done["url"] and (login := _LOGIN.match(text, at)):
                start = at
                while start > done["url"] and text[start - 1].isalnum():
                    start -= 1
                take("url", start, login.end())
        elif anchor == "cue":
            value = _VALUE.match(text, last + 1)
            start, end = value.span(2) if value and any(map(str.isdigit, value[2])) else (0, 0)
            if text[at:last + 1].lower() in ACCOUNT_CUES:
                start, end = max((start, end), account_span(text, last + 1), key=lambda span: span[1])
            if end and start >= done["account"]:
                take("account", start, end)
        elif at >= done["account"] and not text[at - 1:at].isalnum() and (key := _KEY.match(text, last + 1)):
            take("account", at, key.end())
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def personal_data(text: Column) -> Column:
    """The items of a text column, as an array of kind, start and end."""
    def find(value: str | None) -> list[dict]:
        return [dict(zip(("kind", "start", "end"), span)) for span in find_spans(value)]

    return text_function(lambda: find, SPANS)(text)


def masked(text: Column) -> Column:
    """The text with every item replaced by its kind in brackets; overlapping items become one."""
    return text_function(lambda: _mask, "string")(text)


def _mask(text: str | None) -> str | None:
    return None if text is None else "".join(_masked_parts(text))


def _masked_parts(text: str) -> Iterator[str]:
    at = 0
    for kind, start, end in find_spans(text):
        if start >= at:
            yield text[at:start]
            yield f"[{kind}]"
        at = max(at, end)
    yield text[at:]


def mask_documents(docs: DataFrame) -> DataFrame:
    """Documents with masked texts; ``n_chars`` follows the new text."""
    return docs.withColumn("text", masked(F.col("text"))).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def _of_kinds(spans: Column, kinds: list[str]) -> Column:
    return F.filter(spans, lambda x: x["kind"].isin(kinds))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = F.col("found")
    base = KINDS[:4]
    return read_table(spark, folder, "documents").select("doc_id", personal_data(F.col("text")).alias("found")).select(
        "doc_id", *(F.size(_of_kinds(found, [kind])).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(_joined(_of_kinds(found, base)).cast("binary"), 256).alias("base_sha256"),
        _joined(found).alias("spans"))
