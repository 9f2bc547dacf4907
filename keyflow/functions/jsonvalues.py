"""Reading typed fields from JSON text, leniently, as Jackson's tree model does.

Values are parsed once into Spark's VARIANT type, which keeps each field's JSON
type (number, string, boolean, null, array, object), so a lenient reading can
branch on it without any Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGRAL = ("BIGINT", "INT", "SMALLINT", "TINYINT")
# A number written as text: optional sign, digits with an optional fraction, optional exponent.
_NUMERIC_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

_END = "~end~"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def json_object(text: Column | str) -> Column:
    """The value parsed as VARIANT when it is exactly one JSON object, else null.

    The parser alone stops after the first object.  So the text is parsed as the
    first element of an array whose second one is a mark, which leaves no room
    for more.
    """
    t = _c(text)
    parsed = F.when(t.rlike(r"^[ \t\r\n]*\{"), F.try_parse_json(F.concat(F.lit("["), t, F.lit(f',"{_END}"]'))))
    alone = lambda v: (F.try_variant_get(v, "$[1]", "string") == _END) & F.try_variant_get(v, "$[2]", "variant").isNull()
    # A one-element array, so that the text is parsed once and not in each of the three places.
    return F.element_at(F.transform(F.array(parsed), lambda v: F.when(alone(v), F.try_variant_get(v, "$[0]", "variant"))), 1)


def member(obj: Column, name: str) -> Column:
    """A top-level member as VARIANT: SQL null when absent, a variant null for JSON null."""
    path = "$['" + name.replace("'", "\\'") + "']"
    return F.try_variant_get(obj, path, "variant")


def json_type(v: Column) -> Column:
    """The JSON type of a VARIANT as Spark names it (BIGINT, DECIMAL(p,s), STRING, ...)."""
    return F.schema_of_variant(v)


def string_member(v: Column, t: Column | None = None) -> Column:
    """The text of a JSON string, null for any other JSON type (``t``: its precomputed type)."""
    t = json_type(v) if t is None else t
    return F.when(t == "STRING", F.try_variant_get(v, "$", "string"))


def _whole_part(text: Column) -> Column:
    """The digits before the point, so that no fraction is ever rounded; 0 if there are none."""
    digits = F.substring_index(text, ".", 1)
    return F.when(digits.isin("", "+", "-"), F.lit(0).cast("long")).otherwise(digits.try_cast("decimal(38,0)").try_cast("long"))


def lenient_int(v: Column, t: Column | None = None) -> Column:
    """An integer read the lenient way: never null, never an error.

    Numbers are truncated toward zero; a string holding a number likewise;
    ``true`` is 1; ``false``, null, other strings, arrays and objects are 0.
    ``t`` is the member's precomputed JSON type, when the caller has it.
    """
    t = json_type(v) if t is None else t
    text = F.trim(F.try_variant_get(v, "$", "string"))
    from_text = F.when(text.rlike("[eE]"), text.try_cast("double").try_cast("long")).otherwise(_whole_part(text))
    value = (
        F.when(t.isin(*_INTEGRAL), F.try_variant_get(v, "$", "bigint"))
        .when(t.startswith("DECIMAL"), _whole_part(text))
        .when(t.isin("DOUBLE", "FLOAT"), F.try_variant_get(v, "$", "double").try_cast("long"))
        .when(t == "STRING", F.when(text.rlike(_NUMERIC_TEXT), from_text))
        .when(t == "BOOLEAN", F.when(F.try_variant_get(v, "$", "boolean"), F.lit(1)).otherwise(F.lit(0)))
    )
    return F.coalesce(value.cast("long"), F.lit(0).cast("long"))
