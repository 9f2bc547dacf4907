"""Binary record encodings: UTF-8 text and 8-byte big-endian longs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def encode_utf8(col: Column | str) -> Column:
    return F.encode(_c(col), "UTF-8")


def decode_utf8(col: Column | str) -> Column:
    return F.decode(_c(col), "UTF-8")


def encode_long(col: Column | str) -> Column:
    """A long as 8 bytes, most significant first (two's complement)."""
    return F.unhex(F.lpad(F.hex(_c(col).cast("long")), 16, "0"))


def decode_long(col: Column | str) -> Column:
    """The long held in 8 big-endian bytes."""
    return F.conv(F.hex(_c(col)), 16, -10).cast("long")
