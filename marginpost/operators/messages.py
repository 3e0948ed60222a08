"""Compose personalized emails using column expressions."""

from __future__ import annotations

import html
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginpost.functions.display import period_label
from marginpost.functions.html import html_document
from marginpost.functions.text import (
    escape_markup,
    first_name,
    concat_text,
    safe_file_name,
)
from marginpost.operators.directory import Role
from marginpost.settings import RunSettings

_PLACEHOLDERS = re.compile(r"(\{first_name\}|\{period\})")


def subject(title: str) -> Column:
    """Build the email subject from ``recipient_name`` and ``period_label``."""
    return concat_text(F.col("recipient_name"), f": {title} ", F.col("period_label"))


def attachment_name(role: Role) -> Column:
    """Build the workbook file name from ``recipient_name`` and, for managers, ``period_label``."""
    suffix_parts = (
        ("_Manager_Report_", F.col("period_label")) if role.leads_team else ("_Report",)
    )
    return safe_file_name(concat_text(F.col("recipient_name"), *suffix_parts, ".xlsx"))


def compose_messages(
    briefings: DataFrame,
    role: Role,
    settings: RunSettings,
    sheets_path: str = "sheets/",
) -> DataFrame:
    """Add the addresses, subject, attachment name and HTML body to each recipient's briefing.

    ``to_email`` differs from ``recipient_email`` only when a test address is configured. If a
    report is ``too_large`` for a workbook, the body points to its tables at ``sheets_path``.
    """
    enriched = briefings.withColumns(
        {
            "first_name": first_name("recipient_name"),
            "period_label": period_label(F.lit(settings.run_date)),
            "too_large": F.greatest("basement_lines", "attic_lines")
            > settings.max_sheet_rows,
        }
    )
    return enriched.withColumns(
        {
            "recipient_type": F.lit(role.recipient_type),
            "from_email": F.lit(settings.sender),
            "to_email": F.coalesce(F.lit(settings.test_address), "recipient_email"),
            "subject": subject(settings.wording.title),
            "attachment_name": attachment_name(role),
            "body_html": _render_body(settings, sheets_path),
        }
    )


def _render_body(settings: RunSettings, sheets_path: str) -> Column:
    template = settings.wording
    url = html.escape(settings.dashboard_url)
    not_attached_notice = concat_text(
        "<p>",
        _render_template(template.not_attached),
        f" {html.escape(sheets_path)}</p>",
    )
    return html_document(
        *(
            concat_text("<p>", _render_template(text), "</p>")
            for text in (template.greeting, *template.paragraphs)
        ),
        F.when(F.col("too_large"), not_attached_notice).otherwise(""),
        F.col("html"),
        concat_text(
            f'<p><a href="{url}">', _render_template(template.link_text), "</a></p>"
        ),
        *(
            concat_text("<p><small>", _render_template(text), "</small></p>")
            for text in template.footer
        ),
    )


def _render_template(template: str) -> Column:
    substitutions = {
        "{first_name}": escape_markup("first_name"),
        "{period}": F.col("period_label"),
    }
    parts = _PLACEHOLDERS.split(html.escape(template, quote=False))
    return concat_text(*(substitutions.get(part, part) for part in parts))
