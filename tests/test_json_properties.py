"""Lenient amounts and ISO instants agree with the row-by-row rules on generated values."""

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from keyflow.functions import instants, jsonvalues

AMOUNTS = st.one_of(
    st.integers(min_value=-(2**53), max_value=2**53),
    st.floats(min_value=-1e12, max_value=1e12, allow_nan=False),
    st.booleans(),
    st.none(),
    st.integers(min_value=-10**6, max_value=10**6).map(str),
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False).map(lambda f: f"{f:.3f}"),
    st.text(alphabet="x7. -e", max_size=5),
    st.lists(st.integers(), max_size=2),
    st.dictionaries(st.just("a"), st.integers(), max_size=1),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(AMOUNTS, min_size=1, max_size=40))
def test_lenient_amounts_match(spark, amounts):
    values = [json.dumps({"amount": a}) for a in amounts]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = [r.a for r in df.select("i", jsonvalues.lenient_int(jsonvalues.member(jsonvalues.json_object(F.col("v")),
                                                                               "amount")).alias("a"))
           .orderBy("i").collect()]
    assert got == [brute.lenient(json.loads(v)["amount"]) for v in values]


INSTANTS = st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2100, 12, 31))


def _iso(d: dt.datetime, digits: int, variant: int) -> str:
    text = d.strftime("%Y-%m-%dT%H:%M:%S")
    frac = f"{d.microsecond:06d}{d.microsecond % 7:03d}"[:digits]
    text += ("." + frac if digits else "") + "Z"
    # Some variants are malformed on purpose: a space separator, an offset, no seconds.
    return [text, text.replace("T", " "), text[:-1] + "+01:00", text[:16] + "Z"][variant]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(INSTANTS, st.sampled_from([0, 1, 3, 6, 9]), st.sampled_from([0, 0, 0, 1, 2, 3])),
                min_size=1, max_size=40))
def test_instants_match(spark, cases):
    texts = [_iso(d, digits, variant) for d, digits, variant in cases]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.ms for r in df.select("i", instants.iso_to_millis("t").alias("ms")).orderBy("i").collect()]
    assert got == [brute.time_ms(t) for t in texts]
    back = [r.t for r in df.select("i", instants.millis_to_iso(instants.iso_to_millis("t")).alias("t"))
            .orderBy("i").collect()]
    assert back == [None if brute.time_ms(t) is None else brute.iso(brute.time_ms(t)) for t in texts]
