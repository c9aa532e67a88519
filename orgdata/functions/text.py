"""Helpers for comparing and concatenating manually entered text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    nullif,
    nullifzero,
    rtrim,
    when,
)


def column(name: Column | str) -> Column:
    """Reference a column by its literal name, which may contain dots, spaces or backticks."""
    if isinstance(name, Column):
        return name
    return col("`" + name.replace("`", "``") + "`")


def normalize_text(text: Column | str) -> Column:
    """Lowercase a title or path and strip trailing spaces for comparison."""
    return lower(rtrim(text))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only spaces. Never returns null."""
    return coalesce(rtrim(text) == "", lit(True))


def null_if_empty(text: Column | str) -> Column:
    return nullif(text, lit(""))


def empty_if_null(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def is_one_of(text: Column | str, titles: Iterable[str]) -> Column:
    """Check whether the text is in ``titles``, ignoring case and trailing spaces; null if null."""
    return normalize_text(text).isin([title.rstrip(" ").lower() for title in titles])


def starts_with(path: Column | str, prefix: str) -> Column:
    """Check whether the path starts with the prefix, ignoring case. The prefix may end mid-word."""
    return lower(path).startswith(prefix.lower())


def rank_in_list(text: Column | str, titles: Iterable[str]) -> Column:
    """Return the 1-based position of the text in ``titles`` as a string, or null if not found."""
    normalized_titles = array(*[lit(title.rstrip(" ").lower()) for title in titles])
    return nullifzero(array_position(normalized_titles, normalize_text(text))).cast(
        "string"
    )


def preferred_name(preferred: Column | str, legal: Column | str) -> Column:
    """Return the preferred name, falling back to the legal name if it is blank."""
    return when(is_blank(preferred), column(legal)).otherwise(column(preferred))


def full_name(first: Column | str, last: Column | str) -> Column:
    """Join first and last name with a space. Nulls are treated as empty and the space is kept."""
    return concat_ws("", first, lit(" "), last)
