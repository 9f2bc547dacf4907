"""Fixed-width integer arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_31 = 2_147_483_648
_TWO_32 = 4_294_967_296


def wrap_int32(col: Column | str) -> Column:
    """Reduce an exact 64-bit sum to 32-bit two's complement, as a Java ``int`` wraps."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.pmod(c.cast("long") + F.lit(_TWO_31), F.lit(_TWO_32)) - F.lit(_TWO_31)).cast("int")
