"""ISO-8601 instants and epoch milliseconds, computed without the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted instant text: date, 'T', time with seconds, an optional
# fraction of one to nine digits, and the 'Z' zone.
ISO_INSTANT_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z\z"

_MS_PER_DAY = 86_400_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def iso_to_millis(col: Column | str) -> Column:
    """Epoch milliseconds of an ISO-8601 UTC instant, digits past the millisecond cut.

    Null unless the text has the accepted shape and names a real date and time
    (month 13, February 30 or second 60 give null).  Cutting the fraction moves
    toward the past, also before 1970.
    """
    c = _c(col)
    whole = F.try_to_timestamp(F.concat(F.substring(c, 1, 19), F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
    frac = F.regexp_extract(c, r"\.(\d{1,9})Z$", 1)
    millis = F.when(frac == "", F.lit(0)).otherwise(F.rpad(F.substring(frac, 1, 3), 3, "0").cast("int"))
    return F.when(c.rlike(ISO_INSTANT_SHAPE), F.unix_seconds(whole) * 1000 + millis)


def _clock(day_ms: Column) -> Column:
    return F.concat(
        F.lpad((day_ms / 3_600_000).cast("long").cast("string"), 2, "0"), F.lit(":"),
        F.lpad(((day_ms / 60_000).cast("long") % 60).cast("string"), 2, "0"), F.lit(":"),
        F.lpad(((day_ms / 1000).cast("long") % 60).cast("string"), 2, "0"),
    )


def millis_to_iso(col: Column | str) -> Column:
    """ISO-8601 text of epoch milliseconds: three fraction digits, left out when zero.

    ``1577836803120`` gives ``2020-01-01T00:00:03.120Z``; a whole second prints
    no fraction.  Plain integer arithmetic, so the result never depends on the
    session time zone.
    """
    ms = _c(col).cast("long")
    day = F.floor(ms / _MS_PER_DAY)
    rest = ms - day * _MS_PER_DAY
    frac = rest % 1000
    return F.concat(
        F.date_from_unix_date(day.cast("int")).cast("string"), F.lit("T"), _clock(rest),
        F.when(frac == 0, F.lit("")).otherwise(F.concat(F.lit("."), F.lpad(frac.cast("string"), 3, "0"))),
        F.lit("Z"),
    )


def micros_to_iso(col: Column | str) -> Column:
    """ISO-8601 text of epoch microseconds, printing 0, 3 or 6 fraction digits.

    Three digits when the microseconds are a whole, non-zero number of
    milliseconds, six when they are not, none when zero.
    """
    us = _c(col).cast("long")
    rest_us = F.pmod(us, F.lit(_MS_PER_DAY * 1000))
    day = F.round((us - rest_us) / (_MS_PER_DAY * 1000))  # whole days, also where a double can't hold the microseconds
    frac_us = rest_us % 1_000_000
    frac = (
        F.when(frac_us == 0, F.lit(""))
        .when(frac_us % 1000 == 0, F.concat(F.lit("."), F.lpad((frac_us / 1000).cast("long").cast("string"), 3, "0")))
        .otherwise(F.concat(F.lit("."), F.lpad(frac_us.cast("string"), 6, "0")))
    )
    return F.concat(
        F.date_from_unix_date(day.cast("int")).cast("string"), F.lit("T"),
        _clock((rest_us / 1000).cast("long")), frac, F.lit("Z"),
    )


def epoch_floor(ms: Column | str) -> Column:
    """Times never fall below 1970-01-01T00:00:00Z."""
    return F.greatest(_c(ms), F.lit(0).cast("long"))
