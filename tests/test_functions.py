"""Column functions on small hand-made rows, odd cases included."""

from pyspark.sql import functions as F

from keyflow.functions import fields, instants, ints, jsonvalues, text, wire


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_split_spaces_follows_java_split(spark):
    values = ["Testing kafka streams", "Go go GO", "a  b ", " a", "", "  ", "x,\ny", "a\t ", "\t"]
    got = _one(spark, values, text.split_spaces(F.col("v")))
    assert got == [["Testing", "kafka", "streams"], ["Go", "go", "GO"], ["a", "", "b"], ["", "a"], [""], [],
                   ["x,\ny"], ["a\t"], ["\t"]]


def test_fold_lower_full_mapping(spark):
    values = ["ΛΟΓΟΣ trulinhe", "ΣΟΦΑΛ", "ΟΔΟΣ, x", "σ ς Σ", "İstanbul", "Go GO"]
    assert _one(spark, values, text.fold_lower(F.col("v"))) == [v.lower() for v in values]


def test_fold_upper_full_mapping(spark):
    values = ["straße", "ﬁne", "abc:Blue"]
    assert _one(spark, values, text.fold_upper(F.col("v"))) == [v.upper() for v in values]


def test_pair_fields(spark):
    values = ["Ann:Blue", "dee:", ":green", "eve::red", "cy:red:extra", "::", ":", "nocolon", "a:\n"]
    ok = _one(spark, values, fields.has_two_fields(F.col("v")))
    assert ok == [True, False, True, True, True, False, False, False, True]
    assert _one(spark, ["eve::red", ":green", "cy:red:extra"], fields.field(F.col("v"), 1)) == ["", "green", "red"]


def test_lenient_amounts(spark):
    # Made-up transaction payloads covering each JSON type of the amount field.
    values = ['{"amount":7.9}', '{"amount":"7"}', '{"amount":"7.9"}', '{"amount":-7.9}', '{"amount":true}',
              '{"amount":false}', '{"amount":null}', '{"amount":"x"}', '{"amount":[1]}', '{"amount":{"a":1}}',
              '{"amount":1e2}', '{"amount":12.0}', '{"amount":2147483647}', '{"amount":""}']
    obj = jsonvalues.json_object(F.col("v"))
    got = _one(spark, values, jsonvalues.lenient_int(jsonvalues.member(obj, "amount")))
    assert got == [7, 7, 7, -7, 1, 0, 0, 0, 0, 0, 100, 12, 2147483647, 0]


def test_json_object_rejects_non_objects(spark):
    values = ['{bad', '""', 'null', '[]', '42', '"text"', '{"amount":1', ' {"a":1}']
    got = _one(spark, values, jsonvalues.json_object(F.col("v")).isNotNull())
    assert got == [False, False, False, False, False, False, False, True]


def test_iso_instants(spark):
    values = ["2020-01-01T00:00:02Z", "2020-01-01T00:00:01.500Z", "2020-01-01T00:00:00.123999Z",
              "1969-12-31T23:59:59Z", "1969-12-31T23:59:59.5Z", "2026-13-01T00:00:00Z", "2026-02-30T00:00:00Z",
              "2026-03-05T10:00Z", "2026-03-05", "2026-03-05 10:00:00Z", "2026-03-05T10:00:00+02:00",
              "1772703600000", "2026-03-05T10:00:00.123"]
    got = _one(spark, values, instants.iso_to_millis(F.col("v")))
    assert got == [1577836802000, 1577836801500, 1577836800123, -1000, -500] + [None] * 8


def test_millis_to_iso(spark):
    got = _one(spark, [0, 1577836803120, 1577836802000, 1577836800123], instants.millis_to_iso(F.col("v")),
               "v long")
    assert got == ["1970-01-01T00:00:00Z", "2020-01-01T00:00:03.120Z", "2020-01-01T00:00:02Z",
                   "2020-01-01T00:00:00.123Z"]


def test_micros_to_iso(spark):
    got = _one(spark, [0, 1_577_836_803_120_000, 1_577_836_803_120_001], instants.micros_to_iso(F.col("v")),
               "v long")
    assert got == ["1970-01-01T00:00:00Z", "2020-01-01T00:00:03.120Z", "2020-01-01T00:00:03.120001Z"]


def test_wrap_int32(spark):
    got = _one(spark, [2147483648, -2147483649, 5, 4294967296], ints.wrap_int32(F.col("v")), "v long")
    assert got == [-2147483648, 2147483647, 5, 0]


def test_wire_roundtrip(spark):
    df = spark.createDataFrame([("", 1), ("größe", 129), ("x", 2**40)], "w string, n long")
    rows = df.select(wire.encode_utf8("w").alias("k"), wire.encode_long("n").alias("b")).select(
        wire.decode_utf8("k").alias("w"), wire.decode_long("b").alias("n"), F.length("b").alias("len")).collect()
    assert [(r.w, r.n, r.len) for r in rows] == [("", 1, 8), ("größe", 129, 8), ("x", 2**40, 8)]
