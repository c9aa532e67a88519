"""How rows look as CSV, JSON and XML documents. Records are rendered by built-in functions."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    initcap,
    lit,
    ltrim,
    nullif,
    replace,
    rtrim,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType, BooleanType, MapType, StructField, StructType

from orgdata.functions.markup import escape_xml
from orgdata.functions.text import column, empty_if_null

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_NESTED_TYPES = (ArrayType, MapType, StructType)

# The characters that may start and continue a name in XML 1.0, less the colon of namespaces.
_XML_NAME_START = (
    "A-Z_a-z\xc0-\xd6\xd8-\xf6\xf8-\U000002ff\U00000370-\U0000037d\U0000037f-\U00001fff"
    "\U00002070-\U0000218f\U00002c00-\U00002fef\U00003001-\U0000d7ff"
)
_XML_NAME_REST = _XML_NAME_START + ".0-9\xb7\U00000300-\U0000036f-"
_ILLEGAL_IN_XML_NAME = re.compile(f"^[^{_XML_NAME_START}]|[^{_XML_NAME_REST}]")


@dataclass(frozen=True)
class Layout:
    """A document as lines: the header, one record per row, and the footer if there is one."""

    extension: str
    header: str
    record: Column
    footer: str | None = None
    separator: str = ""
    line_end: str = "\n"

    @property
    def opening(self) -> str:
        return self.header + self.line_end

    @property
    def closing(self) -> str:
        return "" if self.footer is None else self.footer + self.line_end


class Format(Protocol):
    def layout(self, schema: StructType) -> Layout:
        """The layout of documents that hold rows of this schema."""


@dataclass(frozen=True)
class Csv:
    """A header and fully quoted fields, with CRLF line ends. Null is an empty field.

    ``headers`` stand in the header in place of the column names.
    """

    bom: bool = False
    delimiter: str = ";"
    headers: tuple[str, ...] = ()

    def layout(self, schema: StructType) -> Layout:
        between = f'"{self.delimiter}"'
        quote, doubled = lit('"'), lit('""')
        names = self.headers or schema.names
        header = '"' + between.join(name.replace('"', '""') for name in names) + '"'
        fields = [replace(_as_text(field), quote, doubled) for field in schema]
        record = concat(quote, concat_ws(between, *fields), quote)
        return Layout(
            "csv", _with_optional_bom(header, self.bom), record, line_end="\r\n"
        )


@dataclass(frozen=True)
class Json:
    """An array with one object per line.

    Null members are written. Lists come last, and their entries leave out null fields.
    """

    bom: bool = False

    def layout(self, schema: StructType) -> Layout:
        nested = [
            field.name for field in schema if isinstance(field.dataType, _NESTED_TYPES)
        ]
        plain = [name for name in schema.names if name not in nested]
        record = _json_object(plain or nested, skip_nulls=not plain)
        if plain and nested:
            rest = nullif(
                ltrim(_json_object(nested, skip_nulls=True), lit("{")), lit("}")
            )
            ending = coalesce(concat(lit(","), rest), lit("}"))
            record = concat(rtrim(record, lit("}")), ending)
        return Layout(
            "json", _with_optional_bom("[", self.bom), record, "]", separator=","
        )


@dataclass(frozen=True)
class Xml:
    """One element per line under a root, with a child per column. Null is an empty child.

    With ``key_attribute`` the first column is an attribute of the row element instead.
    """

    bom: bool = False
    root_tag: str = "Data"
    row_tag: str = "Element"
    key_attribute: bool = False

    def layout(self, schema: StructType) -> Layout:
        root = sanitize_xml_name(self.root_tag)
        row = sanitize_xml_name(self.row_tag)
        children = list(zip(sanitize_xml_names(schema.names), schema, strict=True))
        parts = [lit(f"\t<{row}>")]
        if self.key_attribute:
            name, field = children.pop(0)
            value = escape_xml(_as_text(field), attribute=True)
            parts = [lit(f'\t<{row} {name}="'), value, lit('">')]
        for name, field in children:
            parts += [lit(f"<{name}>"), escape_xml(_as_text(field)), lit(f"</{name}>")]
        header = f'<?xml version="1.0" encoding="utf-8"?>\n<{root}>'
        record = concat(*parts, lit(f"</{row}>"))
        return Layout("xml", _with_optional_bom(header, self.bom), record, f"</{root}>")


def sanitize_xml_name(header: str) -> str:
    """The header with an underscore for each character that an XML name may not have there."""
    return _ILLEGAL_IN_XML_NAME.sub("_", header) or "_"


def sanitize_xml_names(headers: list[str]) -> list[str]:
    names = [sanitize_xml_name(header) for header in headers]
    if clashes := [name for name, uses in Counter(names).items() if uses > 1]:
        raise ValueError(f"several headers give the XML names {clashes}")
    return names


def _as_text(field: StructField) -> Column:
    text = column(field.name).cast("string")
    return empty_if_null(
        initcap(text) if isinstance(field.dataType, BooleanType) else text
    )


def _json_object(names: list[str], skip_nulls: bool) -> Column:
    options = {"ignoreNullFields": str(skip_nulls), "timeZone": "UTC"}
    return to_json(struct(*map(column, names)), options)


def _with_optional_bom(header: str, bom: bool) -> str:
    return BYTE_ORDER_MARK + header if bom else header
