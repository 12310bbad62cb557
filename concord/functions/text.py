"""Text rules as Java regular expressions evaluated by Spark.

Patterns use ``(?U)`` so that ``\\w``, ``\\s`` and ``\\b`` follow Unicode, as the
rules require for non-ASCII letters and white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A tag-like token: '<', optional '/', a letter or '_', then letters, digits,
# '_', ':', '.', '-'; optionally one white-space character and anything but
# angle brackets; an optional '/'; then '>'.
TAG_LIKE = r"(?U)</?[\p{L}_][\p{L}\p{N}_:.\-]*(?:\s[^<>]*)?/?>"

# A model SQL path in a diff: dbt_project, separator, models, separator, then
# the shortest run of word characters, separators, '.' and '-' ending in
# '.sql' at a word boundary.
MODEL_SQL_PATH = r"(?U)dbt_project[\\/]models[\\/]([\w\\/.\-]+?\.sql)\b"

# The leading identifier of one side of a pair label such as
# 'vbap (excl. cancelled)': ASCII letters, digits and '_' after white space.
LEADING_NAME = r"^\s*([A-Za-z0-9_]+)"

# The separator between source and target in a pair label.
PAIR_SEPARATOR = " -> "


def strip_unicode(text: Column) -> Column:
    """Remove leading and trailing Unicode white space (newlines included)."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def sanitize(text: Column) -> Column:
    """Drop tag-like tokens, collapse 3+ newlines to 2, strip the ends."""
    no_tags = F.regexp_replace(text, TAG_LIKE, "")
    collapsed = F.regexp_replace(no_tags, r"\n{3,}", "\n\n")
    return strip_unicode(collapsed)


def pair_sides(label: Column) -> Column:
    """Array of the leading table names on both sides of a pair label."""
    parts = F.split(label, PAIR_SEPARATOR)
    return F.filter(
        F.transform(parts, lambda p: F.regexp_extract(p, LEADING_NAME, 1)),
        lambda name: name != F.lit(""),
    )


def changed_model_names(diff: Column) -> Column:
    """Model names of the .sql files a diff mentions, first-seen order, no repeats."""
    paths = F.regexp_extract_all(diff, F.lit(MODEL_SQL_PATH), 1)
    names = F.transform(
        paths,
        lambda p: F.regexp_extract(F.element_at(F.split(p, r"[\\/]"), -1), r"^(.*)\.sql$", 1),
    )
    return F.array_distinct(F.filter(names, lambda n: n != F.lit("")))


def sanitize_list(items: Column) -> Column:
    """``sanitize`` applied to every item of an array, dropping items left empty."""
    return F.filter(F.transform(items, sanitize), lambda s: s != F.lit(""))
