"""Serialize a directory change plan as LDIF (RFC 2849) for import into a directory server."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    base64,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_replace,
    replace,
    when,
)

from orgdata.functions.dn import first_component, parent_dn
from orgdata.functions.text import column
from orgdata.plans.placement import CONTAINER_CLASS
from orgdata.sinks.formats import Layout

# Values that do not match this pattern are base64-encoded.
_SAFE_STRING_PATTERN = r"\A(?![ :<])[ -~]*+(?<! )\z"
_LINE_FOLD_WIDTH = 75


def change_file_layout() -> Layout:
    """Return the LDIF layout for ``Reconciliation.change_plan``.

    Each operation becomes one change record, preceded by a blank line.
    """
    add = _format_attributes(
        changetype=lit("add"),
        objectClass=lit(CONTAINER_CLASS),
        ou="name",
        name="name",
        displayName="display_name",
    )
    move = _format_attributes(
        changetype=lit("moddn"),
        newrdn=first_component("dn"),
        deleteoldrdn=lit("1"),
        newsuperior="destination_dn",
    )
    operation = col("operation")
    change = when(operation == "create", add).when(operation == "move", move)
    change = change.otherwise(_format_attributes(changetype=lit("delete")))
    return Layout(
        "ldif",
        "version: 1",
        concat_ws("\n", lit(""), _format_attributes(dn=_dn()), change),
    )


def change_file_order() -> list[Column]:
    """Return sort keys that put changes in a deterministic dependency order."""
    tiebreakers = [lower("dn"), first_component(_dn()), lower("destination_dn")]
    return [col("phase"), col("wave"), *tiebreakers]


def _dn() -> Column:
    """Return the entry's DN, using the exact spelling of ``name`` for a new container's RDN."""
    new_container_dn = concat(lit("OU="), "name", lit(","), parent_dn("dn"))
    return when(col("operation") == "create", new_container_dn).otherwise(col("dn"))


def _format_attributes(**attrs: Column | str) -> Column:
    return concat_ws(
        "\n", *[_format_attribute(name, column(value)) for name, value in attrs.items()]
    )


def _format_attribute(name: str, value: Column) -> Column:
    encoded = replace(base64(value.cast("binary")), lit("\r\n"))
    line = when(value.rlike(_SAFE_STRING_PATTERN), concat(lit(f"{name}: "), value))
    line = line.otherwise(concat(lit(f"{name}:: "), encoded))
    return regexp_replace(line, f".{{{_LINE_FOLD_WIDTH}}}(?=.)", "$0\n ")
