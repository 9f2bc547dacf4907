"""Template matches against a plain search, and the markup's regions."""

import re

from keyflow.llm.licences import Automaton, licence_report

KEY = hash


def match(template, text):
    words = [KEY(w) for w in text.split()]
    return Automaton(template, KEY).match(words, 0, len(words))


def test_optional_and_replaceable_regions():
    template = "by <<optional>> the <<any 2>> <<end>> authors"
    assert match(template, "by authors") == 2
    assert match(template, "by the authors x") == 3
    assert match(template, "by the many good authors") == 5
    assert match(template, "by the very many good authors") == 0
    assert match(template, "by many authors") == 0


def test_report_on_odd_texts(spark):
    texts = ["CC-BY and cc by, CC\nBY", None, "", "All Rights Reserved.", "Licensed under the Apache License, Version 2.0.", "all rights",
             "under the GNU General Public License, version 3. Released under the MIT License", "cc", "word " * 50_000 + "cc by", "all all rights reserved"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, places int")
    phrases = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}
    rows = licence_report(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[r.doc_id] or "").lower())
        places = [(i, label) for label, p in phrases.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r["labels"].split(",")) and 0 <= r.score < 1
    by = {r.doc_id: r["labels"] for r in rows}
    assert by[4] == "apache-2.0" and by[6] == "gpl,mit" and by[1] == ""
    assert licence_report(docs.limit(0)).count() == 0
