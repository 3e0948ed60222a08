"""Build complete email messages (RFC 5322 with MIME) using column expressions."""

from __future__ import annotations

from datetime import UTC, date, datetime, time
from email.utils import format_datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from marginpost.functions.text import concat_text, single_line
from marginpost.sinks.xlsx_parts import XLSX_CONTENT_TYPE

_NEWLINE = "\r\n"
# Both parts are encoded in base64, which has no underscore, so neither can contain the boundary.
_BOUNDARY = "=_report_part"


def build_mime_document(send_date: date) -> Column:
    """Build a multipart message from a ``compose_messages`` row with an added ``workbook`` column.

    The attachment is omitted if the workbook is null. Values are sanitized to prevent header
    injection, and the Message-ID is deterministic so that mail relays can detect duplicates.
    """
    sender = single_line("from_email")
    message_key = F.concat_ws(
        "\n", "recipient_type", "recipient_email", "to_email", "body_html"
    )
    domain = F.regexp_extract(sender, r"([\w.-]+)\W*\z", 1)
    attachment = _build_mime_part(
        F.col("workbook"),
        f"Content-Type: {XLSX_CONTENT_TYPE}",
        concat_text(
            "Content-Disposition: attachment",
            _file_name_parameter(F.col("attachment_name")),
        ),
    )
    return _join_lines(
        concat_text("From: ", sender),
        concat_text("To: ", single_line("to_email")),
        concat_text("Subject: ", _encoded_words(single_line("subject"))),
        f"Date: {format_datetime(datetime.combine(send_date, time(), UTC))}",
        concat_text("Message-ID: <", F.md5(message_key), "@", domain, ">"),
        "MIME-Version: 1.0",
        f'Content-Type: multipart/mixed; boundary="{_BOUNDARY}"',
        "",
        _build_mime_part(
            F.col("body_html").cast("binary"), "Content-Type: text/html; charset=utf-8"
        ),
        F.when(F.col("workbook").isNotNull(), attachment),
        f"--{_BOUNDARY}--",
        "",
    )


def _join_lines(*lines: Column | str) -> Column:
    return F.concat_ws(_NEWLINE, *map(F.lit, lines))


def _build_mime_part(content: Column, *headers: Column | str) -> Column:
    """Build one body part. Spark wraps base64 output at 76 characters, as MIME requires."""
    encoding = "Content-Transfer-Encoding: base64"
    return _join_lines(f"--{_BOUNDARY}", *headers, encoding, "", F.base64(content))


def _split_into_chunks(text: Column, max_chars: int) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{max_chars}}}"), 0)


def _encoded_words(text: Column) -> Column:
    """Encode text as RFC 2047 words, one per line. Nine characters fit even at four bytes each."""
    words = F.transform(
        _split_into_chunks(text, 9),
        lambda chunk: concat_text("=?utf-8?b?", F.base64(chunk.cast("binary")), "?="),
    )
    return F.array_join(words, f"{_NEWLINE} ")


def _file_name_parameter(name: Column) -> Column:
    """Encode a file name as an RFC 2231 parameter, with continuation lines as needed."""

    def encode_section(chunk: Column, index: Column) -> Column:
        encoded = F.replace(F.url_encode(chunk), F.lit("+"), F.lit("%20"))
        charset = F.when(index == 0, "utf-8''").otherwise("")
        return concat_text(
            f";{_NEWLINE} filename*", index.cast("string"), "*=", charset, encoded
        )

    return F.array_join(
        F.transform(_split_into_chunks(single_line(name), 30), encode_section), ""
    )
