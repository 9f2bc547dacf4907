"""The stages together: what each drops is gone, what is clean arrives whole."""

import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_stages_drop_what_they_should(spark, tmp_path):
    """Made-up documents: English-like sentences, a near copy, a benchmark passage and a text without letters."""
    say = lambda i, n=40: " ".join(f"{w}{'' if k % 3 else chr(97 + (i * 7 + k) % 26)}" for k, w in enumerate(["the", "house", "and", "garden", f"number{chr(97 + i)}"] * (n // 5)))
    passage = say(20, 15)
    docs = [(i, say(i), "en", "src", None) for i in range(8)]
    docs += [(50, say(0) + " more", "en", "src", 1), (51, passage + " " + say(21, 10), "en", None, 2), (52, "12 34", None, "src", 3), (53, None, None, None, None)]
    folder = str(tmp_path)
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "token_ids"]
    rows = {r.doc_id: r for r in out.collect()}
    assert set(rows) == set(range(8)) and all(rows[i].text == docs[i][1] and rows[i].token_ids for i in rows)
