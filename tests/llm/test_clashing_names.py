"""Columns that happen to have the names of helper columns pass through untouched."""

from keyflow.llm import bytepairs, decontamination, languages


def test_helper_columns_never_replace_given_ones(spark):
    # Made-up texts in two invented languages.
    rows = [(i, " ".join(["lorem ipsum dolor", "wex quiv zrat"][i % 2].split() * 5), ["la", "xx"][i % 2], f"kept {i}", f"also {i}", i) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, `has letters` string, `found 0` string, token_ids int")
    known = languages.in_known_language(docs)
    assert sorted(map(tuple, known.collect())) == rows
    items = spark.createDataFrame([(i, f"wex quiv zrat wex {i}") for i in range(6)] + [(9, "lorem ipsum dolor lorem ipsum")], "item_id long, text string")
    found = decontamination.find_passages(docs, items, window=5, pass_bytes=60)
    got = {r.row.c0: (r.row.c4, list(r["items"])) for r in found.collect()}
    assert got == {i: (f"also {i}", [] if i % 2 else ["9"]) for i in range(30)}
    encoded = bytepairs.encode_texts(docs)
    assert encoded.columns == docs.columns and isinstance(encoded.first()["token_ids"], list)
