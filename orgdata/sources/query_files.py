"""Load Spark SQL queries and view definitions from files."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from importlib import resources

from pyspark.sql import SparkSession

from orgdata.storage.files import Location

_COMMENT = r"--[^\r\n]*+|/\*.*?\*/"
_WHITESPACE_OR_COMMENTS = rf"(?>\s|{_COMMENT})*+"
_QUOTED_OR_COMMENT = rf"""`[^`]*`|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|{_COMMENT}"""
_QUOTED_COMMENT_OR_TERMINATOR = re.compile(
    rf"({_QUOTED_OR_COMMENT})|;(?=(?>[\s;]|{_COMMENT})*+\Z)", re.DOTALL
)

_IDENTIFIER = r"(?:`[^`]+`|\[[^\]]+\]|\w++)"
_CREATE_VIEW_HEADER = re.compile(
    rf"{_WHITESPACE_OR_COMMENTS}CREATE\s+(?:OR\s+(?:REPLACE|ALTER)\s+)?(?:TEMP(?:ORARY)?\s+)?VIEW\b"
    rf"{_WHITESPACE_OR_COMMENTS}(?:{_IDENTIFIER}\.)*(?P<name>{_IDENTIFIER}){_WHITESPACE_OR_COMMENTS}"
    rf"(?:\(\s*(?P<columns>{_IDENTIFIER}(?:\s*,\s*{_IDENTIFIER})*)\s*\){_WHITESPACE_OR_COMMENTS})?AS\b",
    re.DOTALL | re.IGNORECASE,
)


@dataclass(frozen=True)
class ViewDefinition:
    """A view's query, plus the name and columns from its optional ``CREATE VIEW`` header.

    The header is parsed but never executed. Any schema qualifier on the name is ignored.
    """

    query: str
    name: str | None = None
    columns: tuple[str, ...] = ()

    @classmethod
    def of(cls, sql: str) -> ViewDefinition:
        header = _CREATE_VIEW_HEADER.match(sql)
        if not header:
            return cls(sql)
        columns = map(
            _unquote_identifier, re.findall(_IDENTIFIER, header["columns"] or "")
        )
        return cls(
            sql[header.end() :], _unquote_identifier(header["name"]), tuple(columns)
        )


def as_subquery(sql: str) -> str:
    """Strip trailing semicolons and wrap the SQL in parentheses.

    Only a query parses in parentheses, so a file cannot run CREATE, DROP or SET statements.
    """
    query = _QUOTED_COMMENT_OR_TERMINATOR.sub(r"\1", sql)
    return f"({query}\n)"


def find_view_files(spark: SparkSession, folders: Iterable[str]) -> dict[str, str]:
    """Map lowercase view names to the paths of the ``.sql`` files in ``folders``.

    A view's name comes from its header, falling back to the file name. Duplicates raise an error.
    """
    paths: dict[str, str] = {}
    for folder in folders:
        location = Location(spark, folder)
        if not location.is_folder():
            raise FileNotFoundError(f"there is no folder of views at {folder}")
        for file_name in location.names():
            if file_name.startswith(".") or not file_name.lower().endswith(".sql"):
                continue
            file = location / file_name
            name = (
                ViewDefinition.of(file.read_text()).name or file_name.rpartition(".")[0]
            ).lower()
            if name in paths:
                raise ValueError(
                    f"both {paths[name]} and {file.path} define the view {name}"
                )
            paths[name] = file.path
    return paths


def read_query(spark: SparkSession, path: str) -> str:
    """Read a UTF-8 query file, stripping any byte order mark."""
    return Location(spark, path).read_text()


def read_bundled_query(package: str, name: str) -> str:
    """Read a query file bundled with this library."""
    return resources.files(package).joinpath(name).read_text(encoding="utf-8-sig")


@contextmanager
def bundled_file_path(package: str, name: str) -> Iterator[str]:
    """Yield the path of a bundled file, valid for the duration of the ``with`` block."""
    with resources.as_file(resources.files(package).joinpath(name)) as path:
        yield f"file:{path.absolute()}"


def _unquote_identifier(name: str) -> str:
    return name[1:-1] if name.startswith(("`", "[")) else name
