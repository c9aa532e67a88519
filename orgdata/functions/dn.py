"""Helpers for distinguished names and the organisation paths they are built from.

A distinguished name (DN) lists its components leaf first, separated by commas, and a backslash
escapes the next character. A path lists unit names root first, separated by backslashes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_remove,
    concat,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    split,
    translate,
    when,
)

from orgdata.functions.text import column

# Replacements for letters not allowed in container names, also applied to their uppercase forms.
# The Danish æ, ø and å are preserved.
ACCENT_REPLACEMENTS = {
    "ß": "ss",
    "àáâãä": "a",
    "ç": "c",
    "èéêë": "e",
    "ìíîï": "i",
    "ð": "d",
    "ñ": "n",
    "òóôõö": "o",
    "ùúûü": "u",
    "ýÿ": "y",
    "þ": "p",
}

_NO_FOREIGN_ACCENTS = r"\A[\x00-\x7FæøåÆØÅ]*\z"
_COMPONENT = r"(?:[^,\\]++|\\.)*+"


def sanitize_name(text: Column | str) -> Column:
    """Sanitize a container name by replacing non-Danish accented letters and removing commas."""
    char_map = {
        group: letter
        for group, letter in ACCENT_REPLACEMENTS.items()
        if len(letter) == 1
    }
    accented = "".join(char_map)
    plain = "".join(letter * len(group) for group, letter in char_map.items())
    expanded = regexp_replace(text, "[ßẞ]", ACCENT_REPLACEMENTS["ß"])
    translated = translate(expanded, accented + accented.upper(), plain + plain)
    # Skip translate() where possible: it is several times more expensive than the regex check.
    without_accents = when(
        column(text).rlike(_NO_FOREIGN_ACCENTS), column(text)
    ).otherwise(translated)
    return replace(without_accents, lit(","))


def split_path(path: Column | str) -> Column:
    """Split a path on backslashes, keeping empty segments."""
    return split(path, r"\\")


def path_segments(path: Column | str) -> Column:
    """Split a path into sanitized container names, dropping empty segments."""
    return array_remove(split_path(sanitize_name(path)), "")


def display_segments(path: Column | str) -> Column:
    """Return the segments in their original spelling, aligned with ``path_segments``."""
    return F.filter(split_path(path), lambda segment: segment.rlike("[^,]"))


def segments_to_dn(segments: Column | str, root_dn: str) -> Column:
    """Build a DN under ``root_dn`` from path segments; null if there are no segments."""
    leaf_first = nullif(array_join(reverse(segments), ",OU="), lit(""))
    return concat(lit("OU="), leaf_first, lit("," + root_dn))


def path_to_dn(path: Column | str, root_dn: str) -> Column:
    """Convert an organisation path to its container DN; null if the path has no segments."""
    return segments_to_dn(path_segments(path), root_dn)


def first_component(dn: Column | str) -> Column:
    """Return the part of the DN before its first unescaped comma."""
    return regexp_extract(dn, rf"(?s)\A{_COMPONENT}", 0)


def parent_dn(dn: Column | str) -> Column:
    """Return the part of the DN after its first unescaped comma, or null if there is none."""
    return get(regexp_extract_all(dn, lit(rf"(?s)\A{_COMPONENT},(.*)")), 0)


def ancestor_dns(dn: Column | str) -> Column:
    """Return all ancestor DNs, nearest first."""
    return regexp_extract_all(dn, lit(rf"(?s)\G{_COMPONENT},(?=(.*))"))


def is_descendant_of(dn: Column | str, base_dn: str) -> Column:
    """Check whether the DN ends with an unescaped comma and ``base_dn``, ignoring case."""
    suffix = "," + base_dn.lower()
    dn_tail = lower(right(dn, lit(len(suffix) + 1)))
    # Only parse the full DN when a backslash precedes the suffix and may escape its comma.
    has_ancestor = array_contains(ancestor_dns(lower(dn)), base_dn.lower())
    return when(dn_tail == "\\" + suffix, has_ancestor).otherwise(
        dn_tail.endswith(suffix)
    )


def depth_below(dn: Column | str, base_dn: str) -> Column:
    """Return the number of components in ``dn`` minus the number in ``base_dn``."""
    return size(ancestor_dns(dn)) - size(ancestor_dns(lit(base_dn)))
