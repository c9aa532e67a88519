"""HTML and XML escaping, and link builders for reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    when,
)

from orgdata.functions.text import column

# Replace the ampersand first to avoid double-escaping the other entities.
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}
# Escape line breaks so that they survive parsing and each record stays on one line.
_XML_TEXT_ENTITIES = {**_HTML_ENTITIES, "\n": "&#10;", "\r": "&#13;"}
_XML_ATTRIBUTE_ENTITIES = {**_XML_TEXT_ENTITIES, "\t": "&#9;", '"': "&quot;"}
_FORBIDDEN_IN_XML = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"
# Fast path: most text has no control characters or & < > ", which a single scan can confirm.
_NEEDS_NO_ESCAPES = r"\A[?-\x{D7FF}'-; !#$%=]*\z"

_ANCHOR = r"(<a href=https://[^\s<>]*>)"
_PERSON_LINK = rf"(?s)\A<!--(.*)-->{_ANCHOR}\1</a>\z"
_UNIT_LINK = rf"(?s)\A{_ANCHOR}(.*)</a>\z"


def escape_html(text: Column | str) -> Column:
    return _replace_all(text, _HTML_ENTITIES)


def escape_xml(text: Column | str, *, attribute: bool = False) -> Column:
    """Remove characters invalid in XML 1.0 and escape the text to round-trip through a parser."""
    entities = _XML_ATTRIBUTE_ENTITIES if attribute else _XML_TEXT_ENTITIES
    escaped = _replace_all(regexp_replace(text, _FORBIDDEN_IN_XML, ""), entities)
    return when(column(text).rlike(_NEEDS_NO_ESCAPES), column(text)).otherwise(escaped)


def person_link(person_id: Column | str, name: Column | str, host: str) -> Column:
    """Build a link to a person's page. The leading HTML comment makes links sort by name."""
    link_prefix = lit(f"--><a href=https://{host}/medarbejder/")
    return concat(
        lit("<!--"), name, link_prefix, person_id, lit(">"), name, lit("</a>")
    )


def unit_link(
    unit_id: Column | str, name: Column | str, parent_name: Column | str, host: str
) -> Column:
    """Build a link to a unit's managers, labelled with its path suffix; null on any null input."""
    link_prefix = lit(f"<a href=https://{host}/organisation/")
    label = concat(lit("\\..\\"), parent_name, lit("\\"), name)
    return concat(link_prefix, unit_id, lit("#ledere>"), label, lit("</a>"))


def escape_link(link: Column | str) -> Column:
    """HTML-escape the names in a rendered person or unit link. Other text is escaped in full."""
    link = column(link)
    name = escape_html(regexp_extract(link, _PERSON_LINK, 1))
    person_prefix = concat(
        lit("<!--"), name, lit("-->"), regexp_extract(link, _PERSON_LINK, 2)
    )
    unit_prefix = regexp_extract(link, _UNIT_LINK, 1)
    label = escape_html(regexp_extract(link, _UNIT_LINK, 2))
    return (
        when(link.rlike(_PERSON_LINK), concat(person_prefix, name, lit("</a>")))
        .when(link.rlike(_UNIT_LINK), concat(unit_prefix, label, lit("</a>")))
        .otherwise(escape_html(link))
    )


def _replace_all(text: Column | str, replacements: Mapping[str, str]) -> Column:
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text
