"""Case folding and tokenising of text columns.

Both run as built-in column expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_lower(col: Column | str) -> Column:
    """Lower-case with full Unicode mapping, independent of the JVM locale."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(c)


def fold_upper(col: Column | str) -> Column:
    """Upper-case with full Unicode mapping (for example sharp s becomes SS)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(c)


def split_spaces(col: Column | str) -> Column:
    """Split on the space character only, dropping trailing empty tokens.

    Leading and inner empty tokens are kept, an all-space text gives no token
    and the empty text gives one empty token.  Tabs and newlines never split.
    """
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.rtrim(c)
    return (F.when(c == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ")))
