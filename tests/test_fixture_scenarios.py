"""The documented scenarios of each job on small rows built here."""

from pyspark.sql import functions as F

from keyflow.operators.segments import Segments
from keyflow.plans import balances, colours, purchases


# Made-up colour choices covering each parsing case.
COLOUR_ROWS = [(1, "Ann:Blue"), (2, "ben:green"), (3, "ANN:red"), (4, "cy:red"), (5, "ben:yellow"), (6, "nocolon"),
               (7, "cy:red:extra"), (8, "dee:"), (9, ":green"), (10, "eve::red")]


def test_favourite_colour_scenario(spark):
    recs = spark.createDataFrame(COLOUR_ROWS, "seq long, value string")
    counts = {r.colour: r["count"] for r in colours.counts_from_choices(colours.valid_choices(recs)).collect()}
    assert counts == {"blue": 0, "green": 2, "red": 2}
    log = colours.colour_changelog(colours.valid_choices(recs), Segments(1, 3, 4)).orderBy("seq", "step").collect()
    assert [(r.seq, r.step, r.colour, r["count"]) for r in log] == [
        (1, 1, "blue", 1), (2, 1, "green", 1), (3, 0, "blue", 0), (3, 1, "red", 1), (4, 1, "red", 2),
        (7, 0, "red", 1), (7, 1, "red", 2), (9, 1, "green", 2)]
    latest = {r.user: r.colour for r in colours.upper_choices(recs).groupBy("user")
              .agg(F.max_by("colour", "seq").alias("colour")).collect()}
    assert latest == {"ANN": "RED", "BEN": "YELLOW", "CY": "RED", "": "GREEN", "EVE": ""}
    assert {r.seq: r.reason for r in colours.input_rejects(recs).collect()} == {8: "missing_colour"}


def test_account_balance_scenario(spark):
    # Made-up transactions, including an older record, a pre-1970 time and a 32-bit overflow.
    rows = [(1, "a", '{"name":"a","amount":10,"time":"2020-01-01T00:00:02Z"}'),
            (2, "a", '{"name":"a","amount":5,"time":"2020-01-01T00:00:01.500Z"}'),
            (3, "A", '{"name":"A","amount":99,"time":"2020-01-01T00:00:00.123999Z"}'),
            (4, "a", '{"name":"a","amount":-20,"time":"2020-01-01T00:00:03.120Z"}'),
            (5, "old", '{"name":"old","amount":1,"time":"1969-12-31T23:59:59Z"}'),
            (6, "big", '{"name":"big","amount":2147483647,"time":"2020-01-01T00:00:00Z"}'),
            (7, "big", '{"name":"big","amount":1,"time":"2020-01-01T00:00:00Z"}'),
            (8, None, '{"amount":1,"time":"2020-01-01T00:00:00Z"}'),
            (9, "x", '{"amount":1}'), (10, "x", '{bad'), (11, "x", None), (12, "x", '{"time":"2020-01-01T00:00:00Z"}'),
            (13, "x", '{"amount":1,"time":"2020-01-01 00:00:00"}')]
    recs = spark.createDataFrame(rows, "seq long, key string, value string")
    table = {r.key: (r["count"], r.balance, r.time) for r in balances.balances(balances.parse_transactions(recs)).collect()}
    assert table == {"a": (3, -5, "2020-01-01T00:00:03.120Z"), "A": (1, 99, "2020-01-01T00:00:00.123Z"),
                     "old": (1, 1, "1970-01-01T00:00:00Z"), "big": (2, 2147483648, "2020-01-01T00:00:00Z")}
    reasons = {r.seq: r.reason for r in balances.parse_transactions(recs).where("reason is not null").collect()}
    assert reasons == {8: "null_key", 9: "missing_time", 10: "bad_json", 11: "null_value", 12: "missing_amount",
                       13: "bad_time"}
    log = balances.balance_changelog(balances.parse_transactions(recs), Segments(1, 2, 4)).orderBy("seq").collect()
    assert [(r.seq, r["count"], r.balance, r.time) for r in log if r.key == "a"] == [
        (1, 1, 10, "2020-01-01T00:00:02Z"), (2, 2, 15, "2020-01-01T00:00:02Z"), (4, 3, -5, "2020-01-01T00:00:03.120Z")]


# Made-up profile and purchase records: a new, unknown, updated, late and deleted user.
PROFILES = [(1, "u1", "First=A"), (4, "u1", "First=A2"), (7, "u3", "First=C"), (9, "u3", None), (10, "u4", "First=D"),
            (11, "u4", None)]
PURCHASES = [(2, "u1", "p1"), (3, "u2", "p2"), (5, "u1", "p3"), (6, "u3", "p4"), (8, "u3", "p5"), (12, "u4", "p6")]


def test_purchase_enrichment_scenario(spark):
    prof = spark.createDataFrame(PROFILES, "seq long, key string, value string")
    buys = spark.createDataFrame(PURCHASES, "seq long, key string, purchase string")
    for seg in (None, Segments(1, 3, 4), Segments(1, 1, 12)):
        left = {r.seq: r.value for r in purchases.render(purchases.match_as_of(buys, prof, "left", seg), True).collect()}
        assert left == {2: "Purchase = p1, UserInfo=[ First=A]", 3: "Purchase = p2, UserInfo=[NULL]",
                        5: "Purchase = p3, UserInfo=[ First=A2]", 6: "Purchase = p4, UserInfo=[NULL]",
                        8: "Purchase = p5, UserInfo=[ First=C]", 12: "Purchase = p6, UserInfo=[NULL]"}
        inner = {r.seq: r.value for r in purchases.render(purchases.match_as_of(buys, prof, "inner", seg), False).collect()}
        assert inner == {2: "Purchase = p1, UserInfo=[First=A]", 5: "Purchase = p3, UserInfo=[First=A2]",
                         8: "Purchase = p5, UserInfo=[First=C]"}


def test_profile_ties_put_the_update_first(spark):
    prof = spark.createDataFrame([(5, "k", "v1")], "seq long, key string, value string")
    buys = spark.createDataFrame([(5, "k", "p")], "seq long, key string, purchase string")
    row = purchases.match_as_of(buys, prof, "left", None).collect()[0]
    assert (row.profile, row.profile_seq) == ("v1", 5)
