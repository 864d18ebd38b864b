"""Text cleaning and tokenizing as built-in Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A markup tag: '<', the fewest characters that are not a line break, then '>'.
TAG_PATTERN = r"<.*?>"

# Han characters, then ASCII letters or digits, then Han characters, adjacent.
HAN_ALNUM_HAN_PATTERN = r"\p{IsHan}+[A-Za-z0-9]+\p{IsHan}+"

# One white-space character: space, tab, line feed, vertical tab, form feed,
# carriage return.  The ideographic space U+3000 is not one.
WHITESPACE = r"\s"


def strip_tags(text: Column | str) -> Column:
    """Delete every tag; entities, script bodies and line breaks stay."""
    return F.regexp_replace(F.col(text) if isinstance(text, str) else text, TAG_PATTERN, "")


def first_tag(text: Column | str) -> Column:
    """The leftmost tag with its brackets, or null when there is none."""
    return F.regexp_substr(F.col(text) if isinstance(text, str) else text, F.lit(TAG_PATTERN))


def first_han_alnum_span(text: Column | str) -> Column:
    """The leftmost Han-alphanumeric-Han span, each part maximal; null if none."""
    column = F.col(text) if isinstance(text, str) else text
    return F.regexp_substr(column, F.lit(HAN_ALNUM_HAN_PATTERN))


def tokenize(text: Column | str) -> Column:
    """Lower-case and split at every single white-space character.

    Empty tokens from a leading separator or from adjacent separators are
    kept; trailing empty tokens are dropped, and a text of separators only
    gives an empty array.
    """
    column = F.col(text) if isinstance(text, str) else text
    trimmed = F.regexp_replace(F.lower(column), WHITESPACE + r"+\z", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, WHITESPACE, -1)
    )


def non_empty(tokens: Column | str) -> Column:
    """The tokens without empty strings, in order."""
    column = F.col(tokens) if isinstance(tokens, str) else tokens
    return F.filter(column, lambda t: t != "")
