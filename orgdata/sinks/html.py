"""Render the audit report as HTML pages."""

from __future__ import annotations

import html
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, concat_ws, lit, when
from pyspark.sql.types import StructType

from orgdata.functions.markup import escape_html
from orgdata.functions.text import empty_if_null
from orgdata.settings import Settings
from orgdata.sinks.formats import Layout

# Opening and closing tags that highlight names not in the previous report.
NEW_HIGHLIGHT_TAGS = ("<span style='background-color: #FFFF00'>", "</span>")

_STYLE = (
    "body { font-family: sans-serif } table { border-collapse: collapse } "
    "th, td { border: thin solid gray; padding: 0.3em 0.6em; text-align: left }"
)


def render_report_row() -> Column:
    """Render a finding with ``person_html``, ``unit_html`` and ``is_new`` as an HTML table row."""
    name = empty_if_null("person_html")
    highlighted_name = concat(
        lit(NEW_HIGHLIGHT_TAGS[0]), name, lit(NEW_HIGHLIGHT_TAGS[1])
    )
    cells = [
        when(col("is_new"), highlighted_name).otherwise(name),
        empty_if_null("unit_html"),
        *[
            escape_html(empty_if_null(col_name))
            for col_name in ("job_number", "end_date", "reason")
        ],
    ]
    return concat(lit("<tr><td>"), concat_ws("</td><td>", *cells), lit("</td></tr>"))


@dataclass(frozen=True)
class HtmlReport:
    """HTML report format with a title, a table of findings and a legend of the nine audit rules."""

    settings: Settings
    title: str = "Lederregistreringer til gennemsyn"

    def layout(self, schema: StructType) -> Layout:
        title = html.escape(f"{self.title} {self.settings.run_date}")
        headings = "".join(
            f"<th>{html.escape(text)}</th>" for text in self.settings.report_headers
        )
        legend = "\n".join(f"<li>{html.escape(rule)}</li>" for rule in self._legend())
        header = (
            '<!DOCTYPE html>\n<html lang="da">\n'
            f'<head><meta charset="utf-8"><title>{title}</title><style>{_STYLE}</style></head>\n'
            f"<body>\n<h1>{title}</h1>\n<table>\n<thead><tr>{headings}</tr></thead>\n<tbody>"
        )
        footer = (
            "</tbody>\n</table>\n"
            f"<p>{NEW_HIGHLIGHT_TAGS[0]}Gule navne{NEW_HIGHLIGHT_TAGS[1]} stod ikke i den forrige rapport.</p>\n"
            f"<h2>Regler</h2>\n<ol>\n{legend}\n</ol>\n</body>\n</html>"
        )
        return Layout("html", header, render_report_row(), footer)

    def _legend(self) -> list[str]:
        settings = self.settings
        return [
            "Lederen har ingen primær ansættelse med tjenestenummer.",
            f"Lederens primære ansættelse har en anden type end {settings.monthly_type}.",
            f"Lederens primære ansættelse slutter inden for {settings.horizon_days} dage.",
            "Rollen ligger på en nedlagt enhed.",
            "Lederen har også en rolle på enheden ovenover, og den er ikke rodenheden.",
            "Rollens ledertype mangler eller afviger.",
            "Rollens lederniveau mangler.",
            f"En ansat med titlen {' / '.join(settings.managerial_titles)} har ingen lederrolle.",
            "Enheden har mere end én leder med personaleansvar.",
        ]
