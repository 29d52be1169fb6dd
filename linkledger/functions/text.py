"""Byte and text expressions for wide-column cells.

Cell values are stored as raw bytes. Decoding follows Java's lenient UTF-8
decoder: each invalid byte sequence becomes U+FFFD, an empty value becomes
the empty string, and null stays null. ``make_valid_utf8`` does exactly this
without throwing, unlike ``decode`` which fails on bad bytes under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c: str | Column) -> Column:
    """Bytes to text, invalid sequences replaced by U+FFFD."""
    return F.make_valid_utf8(_col(c).cast("string"))


def encode_utf8(c: str | Column) -> Column:
    """Text to UTF-8 bytes (the inverse of ``decode_utf8`` on valid text)."""
    return F.encode(_col(c), "UTF-8")


def is_valid_utf8(c: str | Column) -> Column:
    """True when the bytes form a valid UTF-8 sequence."""
    return F.is_valid_utf8(_col(c).cast("string"))


def hex_lower(c: str | Column) -> Column:
    """Bytes as lower-case hexadecimal text."""
    return F.lower(F.hex(_col(c)))


def sketched(text: str) -> Column:
    """A text column as input of an HLL sketch, which ignores empty strings: never empty, null stays null."""
    return F.concat(F.lit("="), F.col(text))
