"""String expressions to normalize item ids, parse person names and sanitize path components."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marginpost.schema import column


def item_id(item_no: Column | str = "item_no") -> Column:
    """Normalize an item number: '00123', ' 123 ' and '123.0' all become '123'.

    The id is never cast to a numeric type, so long ids keep every digit and ids such as 'SP-7.0'
    are only trimmed.
    """
    return F.regexp_replace(F.trim(item_no), r"\A0*(\d++)(?:\.\d*+)?\z", "$1")


def first_name(full_name: Column | str) -> Column:
    """Return 'Jane' for 'Doe, Jane Q', '' for 'Doe,', or the trimmed name if it has no comma."""
    return F.when(
        column(full_name).contains(","),
        F.regexp_extract(full_name, r"(?U),\s*([^\s,]*)", 1),
    ).otherwise(F.regexp_replace(full_name, r"(?U)\A\s+|\s+\z", ""))


def single_line(text: Column | str) -> Column:
    """Replace control characters with spaces so that the text cannot break an email header."""
    return F.regexp_replace(text, r"\p{Cc}", " ")


def safe_file_name(name: Column | str) -> Column:
    """Replace reserved file system characters with underscores."""
    return F.regexp_replace(name, r'[/\\:*?"<>|]', "_")


def folder_name(text: Column | str) -> Column:
    """Build a short ASCII folder name from a readable slug and a hash suffix to avoid collisions."""
    slug = F.regexp_replace(F.lower(text), r"[^a-z0-9@.]+", "-")
    prefix = F.regexp_extract(slug, r"[a-z0-9].{0,63}", 0)
    return F.concat(prefix, F.lit("-"), F.substring(F.sha2(text, 256), 1, 16))


def escape_markup(text: Column | str) -> Column:
    """Escape text for use as HTML or XML element content."""
    escaped = column(text)
    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        escaped = F.replace(escaped, F.lit(character), F.lit(entity))
    return escaped


def concat_text(*parts: Column | str) -> Column:
    """Concatenate expressions and literal strings."""
    return F.concat(*(F.lit(part) if isinstance(part, str) else part for part in parts))
