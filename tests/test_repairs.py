"""Records that are nearly right, logs that grow, and orders with gaps."""

import pytest
from pyspark.sql import functions as F

from keyflow.functions.instants import micros_to_iso
from keyflow.functions.text import fold_lower
from keyflow.operators.scans import running_aggregates
from keyflow.operators.segments import plan_segments
from keyflow.plans import balances, incremental
from keyflow.sources.store import VersionedStore

TIME = '"time":"2026-03-01T00:00:00Z"'


@pytest.mark.parametrize("value,amount,reason", [
    (f'{{"amount":5,{TIME}}}', 5, None),
    (f' {{"amount":5,{TIME}}}\n', 5, None),
    (f'{{"amount":5,{TIME}}} x', None, "bad_json"),
    (f'{{"amount":5,{TIME}}}{{"amount":6}}', None, "bad_json"),
    (f'{{"amount":5,{TIME}}},{{"amount":6}}', None, "bad_json"),
    (f'{{"amount":5,{TIME}}},"~end~"', None, "bad_json"),
    (f'{{"amount":7.9999999999,{TIME}}}', 7, None),
    (f'{{"amount":-0.99999999999,{TIME}}}', 0, None),
    (f'{{"amount":"-7.99999999999",{TIME}}}', -7, None),
    (f'{{"amount":".5",{TIME}}}', 0, None),
    ('{"amount":5,"time":"2026-03-01T00:00:00Z\\n"}', None, "bad_time"),
])
def test_one_object_whole_numbers_and_exact_times(spark, value, amount, reason):
    row = balances.parse_transactions(spark.createDataFrame([(1, "k", value)], "seq long, key string, value string")).first()
    assert (row.amount, row.reason) == (amount, reason)


def test_names_are_read_from_one_object_only(spark):
    rows = spark.createDataFrame([(1, '{"Name":"a"}'), (2, '{"Name":"a"} trailing')], "seq long, value string")
    assert {r.seq: r.name for r in balances.names_of(rows).collect()} == {1: "a", 2: ""}


def test_rejects_parse_each_record_once(spark, odd_dir):
    plan = balances.transaction_rejects(spark, odd_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count('~end~"]') == 1


def test_lower_case_of_rare_letters(spark):
    for text in ["Ⅷª‘ʰΣ", "ΑΣ", "ÀΣ.", "İSTANBUL"]:
        assert spark.range(1).select(fold_lower(F.lit(text))).first()[0] == text.lower()


def test_times_far_ahead(spark):
    at = 17_262_720_000_000_001  # in the year 2517, more than a double can count
    assert spark.range(1).select(micros_to_iso(F.lit(at))).first()[0] == "2517-01-13T00:00:00.000001Z"


def test_a_log_that_grows_or_is_cut_anew_counts_once(spark, work):
    log = spark.createDataFrame([(i, "a b" if i % 2 else "b") for i in range(1, 17)], "seq long, value string")
    store = VersionedStore(spark, work + "/s")
    for rows, slices in ((log.where("seq <= 8"), 2), (log.where("seq <= 8"), 4), (log, 3), (log, None)):
        incremental.merge_new_records(rows, incremental.merge_word_counts, store, slices)
    assert {r.word: r["count"] for r in store.read("counts").collect()} == {"a": 8, "b": 16}


def test_a_colour_left_within_a_slice_stays_with_no_user(spark, work):
    store = VersionedStore(spark, work + "/c")
    incremental.merge_colour_choices(store, "2", spark.createDataFrame([(1, "ann:green"), (2, "ann:blue")], "seq long, value string"))
    assert {r.colour: r["count"] for r in store.read("counts").collect()} == {"green": 0, "blue": 1}


def test_segments_hold_equal_shares_despite_gaps_and_a_busy_key(spark):
    rows = spark.createDataFrame([(i if i else -10**12, "hot" if i % 10 else "k") for i in range(1000)], "seq long, key string")
    out = running_aggregates(rows, ["key"], ["seq"], {"n": ("count", None)}, plan_segments(rows, count=5))
    got = {}
    for r in out.orderBy("seq").collect():
        got.setdefault(r.key, []).append(r.n)
    assert got == {"k": list(range(1, 101)), "hot": list(range(1, 901))}
