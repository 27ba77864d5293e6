"""Pattern matching on user input. The input is always treated as data, never as code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    translate,
    when,
)

REGEX_METACHARACTERS = r"[\\.^$|?*+()\[\]{}]"


def prepare_pattern(search_text: Column) -> Column:
    """Convert search text to a pattern for :func:`contains`, preserving nulls.

    ``%`` matches any sequence of characters and ``_`` any single one. Everything else is literal.
    """
    first_literal = regexp_extract(search_text, "[^%_]+", 0)
    regex = when(first_literal != search_text, _like_to_regex(search_text))
    return when(
        search_text.isNotNull(),
        struct(first_literal.alias("piece"), regex.alias("regex")),
    )


def contains(text: Column, pattern: Column) -> Column:
    """Check whether ``text`` contains a ``pattern`` built by :func:`prepare_pattern`.

    A regex that varies by row is recompiled for every row, so a substring search for the pattern's
    first literal segment runs first and short-circuits the regex for nearly all rows.
    """
    return text.contains(pattern["piece"]) & (
        pattern["regex"].isNull() | regexp_like(text, pattern["regex"])
    )


def _like_to_regex(pattern: Column) -> Column:
    """Convert a LIKE pattern to a regex.

    Each ``%``-delimited segment is an atomic group, which prevents catastrophic backtracking.
    """
    escaped = regexp_replace(pattern, REGEX_METACHARACTERS, r"\\$0")
    regex_body = replace(translate(escaped, "_", "."), lit("%"), lit(")(?>.*?"))
    return concat(lit(r"(?s)\A(?>.*?"), regex_body, lit(")"))
