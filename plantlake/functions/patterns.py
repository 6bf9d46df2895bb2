"""LIKE-style matching with no escape character: ``%`` matches any string and ``_`` any single character.

Automation paths contain many backslashes, which Spark's ``LIKE`` would treat as escapes, and many
underscores, which make it run a backtracking regex on every row.
"""

import re
from collections.abc import Sequence
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql.functions import lit

from plantlake.functions import ColumnOrName, as_column


def _regex_parts(pattern: str) -> list[str]:
    body = [
        {"%": ".*", "_": "."}.get(char) or re.escape(char)
        for char in pattern.strip("%")
    ]
    return [
        "" if pattern.startswith("%") else r"\A",
        *body,
        "" if pattern.endswith("%") else r"\z",
    ]


def _build_regex(patterns: Sequence[str]) -> str:
    """Combine the patterns into one regex, factoring out their common prefix so the engine can search for it."""
    alternatives = [_regex_parts(pattern) for pattern in patterns]
    prefix = commonprefix(alternatives)
    suffixes = "|".join("".join(parts[len(prefix) :]) for parts in alternatives)
    return f"(?s){''.join(prefix)}(?:{suffixes})"


def common_literal_prefix(patterns: Sequence[str]) -> str:
    """Return the literal prefix shared by all patterns, which may be empty."""
    return re.split("[%_]", commonprefix(list(patterns)))[0]


def common_literal_words(patterns: Sequence[str]) -> list[str]:
    """Return the literal segments of at least three characters that are shared by all patterns."""
    words = [re.split("[%_]", pattern) for pattern in patterns]
    return [
        word
        for first in words[:1]
        for word in first
        if len(word) > 2 and all(word in other for other in words)
    ]


def matches_any(text: ColumnOrName, patterns: Sequence[str]) -> Column:
    """Check whether the entire text matches any of the given constant patterns.

    Checks on the common literal prefix and the last common word filter out most rows before the regex runs.
    """
    if not patterns:
        return lit(False)
    text = as_column(text)
    condition = text.rlike(_build_regex(patterns))
    if words := common_literal_words(patterns):
        condition = text.contains(words[-1]) & condition
    if len(patterns) == 1 and re.fullmatch("[^%]+%", patterns[0]):
        # Fast path: an underscore wildcard almost always matches a literal underscore.
        condition = text.startswith(patterns[0][:-1]) | condition
    if prefix := common_literal_prefix(patterns):
        condition = text.startswith(prefix) & condition
    return condition


def starts_with_like(text: ColumnOrName, prefixes: Sequence[str]) -> Column:
    """Check whether the text starts with any of the prefixes, which may contain wildcards."""
    return matches_any(text, [f"{prefix}%" for prefix in prefixes])


def contains_like(text: ColumnOrName, substrings: Sequence[str]) -> Column:
    """Check whether the text contains any of the substrings, which may contain wildcards."""
    return matches_any(text, [f"%{substring}%" for substring in substrings])
