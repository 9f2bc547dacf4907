"""Delimited ``field:field`` values such as ``user:colour``."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def has_two_fields(col: Column | str, sep: str = ":") -> Column:
    """True when splitting on ``sep`` and dropping trailing empty fields leaves two or more.

    That holds exactly when some separator is followed by a non-separator
    character: ``a:`` and ``::`` fail, ``:b`` and ``a::b`` pass.
    """
    s = re.escape(sep)
    return _c(col).rlike(f"{s}[^{s}]")


def field(col: Column | str, index: int, sep: str = ":") -> Column:
    """The zero-based ``index``-th field of the value split on ``sep`` (null when absent)."""
    return F.get(F.split(_c(col), re.escape(sep)), index)
