"""Column expressions that translate LIKE patterns stored as data, with support for character classes.

``%`` matches any string and ``_`` any single character, including line breaks. ``[...]`` matches one of the listed
characters or code point ranges, and ``[^...]`` negates the class. Inside brackets, ``%``, ``_`` and a leading or
trailing hyphen are literal. There is no escape character, and an unclosed bracket is literal.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    size,
    split,
    transform,
    when,
)

from plantlake.functions import ColumnOrName

_CHAR_CLASS_REGEX = r"\[[^\]]*\]"


def escape_char_classes(pattern: ColumnOrName) -> Column:
    """Escape the brackets in a pattern so that they match literally."""
    return replace(pattern, lit("["), lit("[[]"))


def literal_parts(pattern: ColumnOrName) -> Column:
    """Split a pattern on wildcards and character classes. The first element is the literal prefix and may be empty."""
    return split(pattern, f"{_CHAR_CLASS_REGEX}|[%_]")


def _extract_all(text: Column, regex: str) -> Column:
    return regexp_extract_all(text, lit(f"(?s){regex}"), 0)


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"\p{Punct}", r"\\$0")


def _char_class_to_regex(char_class: Column) -> Column:
    one = lit(1)
    is_negated = char_class.startswith("[^")
    items = _extract_all(
        regexp_replace(char_class, r"\A\[\^?|\]\z", ""), r"\A-|.-(?!-\z).|."
    )
    valid_items = F.filter(items, lambda item: left(item, one) <= right(item, one))
    bound_fns = (left, right)
    ranges = transform(
        valid_items,
        lambda item: concat_ws("-", *(_escape_regex(f(item, one)) for f in bound_fns)),
    )
    class_regex = concat(
        when(is_negated, "[^").otherwise("["), array_join(ranges, ""), lit("]")
    )
    return (
        when(size(valid_items) > 0, class_regex).when(is_negated, ".").otherwise("(?!)")
    )


def like_to_regex(pattern: ColumnOrName) -> Column:
    """Convert a pattern to an equivalent anchored regex. Returns null for a null pattern.

    Each ``%`` starts an atomic group with a lazy quantifier, which prevents catastrophic backtracking and bounds
    matching time at O(text length * pattern length).
    """

    def translate_token(token: Column) -> Column:
        wildcard = when(token.startswith("%"), ")(?>.*?").when(token == "_", ".")
        return wildcard.when(length(token) > 1, _char_class_to_regex(token)).otherwise(
            _escape_regex(token)
        )

    body = array_join(
        transform(_extract_all(pattern, f"{_CHAR_CLASS_REGEX}|%+|."), translate_token),
        "",
    )
    return replace(concat(lit(r"(?s)\A(?>"), body, lit(r"\z)")), lit(r"(?>.*?\z)"))
