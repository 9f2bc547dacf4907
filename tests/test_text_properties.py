"""Tokenising and case folding agree with Python's Unicode rules on generated text."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from keyflow.functions import text

ALPHABET = list("aAzZ ΣσςΑΛΟΓΔ İıIißẞﬁ'’.:,-\t\n7·") + ["́", "­", "日", "🙂"]
WORDS = st.text(alphabet=st.sampled_from(ALPHABET), max_size=12)


@settings(max_examples=30, deadline=None)
@given(st.lists(WORDS, min_size=1, max_size=40))
def test_lower_then_split_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = [r.t for r in df.select("i", text.split_spaces(text.fold_lower("v")).alias("t")).orderBy("i").collect()]
    assert got == [brute.split_space(v.lower()) for v in values]


@settings(max_examples=20, deadline=None)
@given(st.lists(WORDS, min_size=1, max_size=40))
def test_upper_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = [r.u for r in df.select("i", text.fold_upper(F.col("v")).alias("u")).orderBy("i").collect()]
    assert got == [v.upper() for v in values]
