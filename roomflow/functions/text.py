"""Byte and text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_or_null(binary: Column) -> Column:
    """Decode bytes as UTF-8 text; NULL when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(binary.cast("string"))


def strip_trailing_line_feeds(text: Column) -> Column:
    r"""Remove every line feed at the very end of the text (``\n+\z``)."""
    return F.regexp_replace(text, r"\n+\z", "")


def split_lines(text: Column) -> Column:
    """Split at each line feed, keeping empty fields (an empty text is one empty field)."""
    return F.split(text, "\n", -1)


def utf8_bytes(text: Column) -> Column:
    return F.encode(text, "UTF-8")
