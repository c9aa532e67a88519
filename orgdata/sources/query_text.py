"""Split a database SQL script into setup statements, CTEs, query body and ``ORDER BY`` clause."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

_QUOTED = r"""'[^']*'|"[^"]*"|`[^`]*`|\[[^\]]*\]"""
_COMMENT = r"--[^\r\n]*|/\*.*?\*/"

_QUOTED_OR_COMMENT = re.compile(f"({_QUOTED})|{_COMMENT}", re.DOTALL)
# Captures a named parameter, standalone or as an entire IN list, and skips the :: cast operator.
_NAMED_PARAMETER = re.compile(
    rf"{_QUOTED}|{_COMMENT}|::|\bIN\s*\(\s*:(?P<list>\w+)\s*\)|:(?P<value>[^\W\d]\w*)",
    re.DOTALL | re.IGNORECASE,
)
_QUERY_START = re.compile(r"\A\s*\(|\b(WITH|SELECT|VALUES)\b", re.IGNORECASE)
_MAIN_QUERY_START = re.compile(r"\b(SELECT|VALUES)\b|(?<=\))\s*\(", re.IGNORECASE)
_ORDER_BY_OR_END = re.compile(r"\bORDER\s+BY\b|\Z", re.IGNORECASE)


@dataclass(frozen=True)
class SqlScript:
    """A script's setup statements and its final query's ``WITH`` clause, body and ``ORDER BY``."""

    declarations: tuple[str, ...]
    named_subqueries: str
    body: str
    ordering: str

    @classmethod
    def of(cls, sql: str) -> SqlScript:
        """Parse a script that ends in a query. A preceding ``DECLARE`` needs no semicolon."""
        masked_sql = _mask_sql(sql)
        spans = [
            match.span()
            for match in re.finditer("[^;]+", masked_sql)
            if match[0].strip()
        ]
        query_match = spans and _QUERY_START.search(masked_sql[slice(*spans[-1])])
        if not query_match:
            raise ValueError("the last statement must be a query")
        statement_start, end = spans.pop()
        start = body_start = statement_start + query_match.start()
        if masked_sql[statement_start:start].strip():
            spans.append((statement_start, start))
        if query_match[0].upper() == "WITH":
            body_match = _MAIN_QUERY_START.search(masked_sql, start, end)
            body_start = body_match.start() if body_match else start
        body_end = _ORDER_BY_OR_END.search(masked_sql, body_start, end).start()
        declarations = tuple(sql[slice(*span)] for span in spans)
        return cls(
            declarations,
            sql[start:body_start],
            sql[body_start:body_end],
            sql[body_end:end],
        )

    @property
    def query(self) -> str:
        return f"{self.named_subqueries}{self.body}{self.ordering}\n"


def find_parameter_names(sql: str) -> list[str]:
    """Return the distinct ``:name`` parameters outside quotes and comments."""
    names = (
        match["list"] or match["value"] for match in _NAMED_PARAMETER.finditer(sql)
    )
    return list(dict.fromkeys(filter(None, names)))


def replace_parameters_with_subqueries(sql: str, subqueries: Mapping[str, str]) -> str:
    """Replace each ``:name`` parameter with its subquery."""

    def replace(match: re.Match) -> str:
        if match["list"]:
            return f"IN ({subqueries[match['list']]})"
        return f"({subqueries[match['value']]})" if match["value"] else match[0]

    return _NAMED_PARAMETER.sub(replace, sql)


def _mask_sql(sql: str) -> str:
    """Mask comments with spaces and quoted or parenthesized text with dots, preserving offsets."""
    masked = _QUOTED_OR_COMMENT.sub(
        lambda match: ("." if match[1] else " ") * len(match[0]), sql
    )
    depths = accumulate((char == "(") - (char == ")") for char in masked)
    return "".join(
        "." if depth > (char == "(") else char
        for char, depth in zip(masked, depths, strict=True)
    )
