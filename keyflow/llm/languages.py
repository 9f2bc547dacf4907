"""The language of a text: known words first, shorter and shorter character runs for the rest.

A known word adds its log frequency in each language.  An unseen word adds the
mean log frequency of its character runs of five, or of four if no run of five
is known, and so on down to single characters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.texts import map_texts, restored, unused
from keyflow.llm.wordscan import fingerprints, scan

UNDETERMINED = "und"
#: Labelled texts that the model is fitted on, for each language (about as many: a hash of doc_id picks them).
SAMPLE = 3000
#: The commonest words, and character runs of each length, that the model keeps for each language.
WORDS, RUNS = 30_000, 15_000
LONGEST_RUN = 5
#: Least share of a text's words that its language is known to use.  Held-out texts have 0.5 to 1, most texts in an unlearned language 0.2 to 0.4.
FAMILIAR = 0.5


@dataclass
class Model:
    """Log frequencies by language of words (by fingerprint, sorted) and of character runs, and which words a language uses."""

    languages: list[str]
    prints: np.ndarray
    scores: np.ndarray
    used: np.ndarray
    words: dict[str, int]
    runs: list[dict[str, int]]
    run_scores: list[np.ndarray]

    def unseen(self, word: str) -> np.ndarray:
        """The evidence of a word whose spelling is not in the table as it stands."""
        word = word.lower()
        if word in self.words:
            return self.scores[self.words[word]]
        padded = f" {word} "
        for size in range(LONGEST_RUN, 0, -1):
            known = self.runs[size - 1]
            found = [known[g] for k in range(len(padded) - size + 1) if (g := padded[k : k + size]) in known]
            if found:
                return self.run_scores[size - 1][found].mean(axis=0)
        return np.zeros(len(self.languages))


def _count_words(texts: pa.Array) -> dict:
    """Each text's distinct words and how often they occur."""
    words = scan(texts)
    prints = fingerprints(words)
    out = []
    for a, b in zip(words.first[:-1], words.first[1:]):
        _, at, counts = np.unique(prints[a:b], return_index=True, return_counts=True)
        spelt = [words.data[i:j].tobytes().decode("utf-8", "replace").lower() for i, j in zip(words.starts[a + at], words.ends[a + at])]
        out.append(list(zip(spelt, counts.tolist())))
    return {"words": [[{"word": w, "n": n} for w, n in x] for x in out]}


def fit(labelled: DataFrame, *, sample: int = SAMPLE, words: int = WORDS, runs: int = RUNS) -> Model:
    """Learn from labelled(doc_id, text, lang), of which about `sample` texts a language are read."""
    labelled = labelled.where("lang is not null and text is not null")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, sample / n)]) if sizes else F.lit(None)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    chosen = labelled.where(draw < share[F.col("lang")]) if sizes else labelled
    counted = map_texts(chosen, lambda: _count_words, "words array<struct<word:string,n:long>>", keep=["lang"])
    words_of = counted.select(F.col("row.c0").alias("lang"), F.explode("result.words").alias("w")).groupBy(
        "lang", F.col("w.word").alias("gram")).agg(F.sum("w.n").alias("n")).withColumn("size", F.lit(0))
    padded = F.concat(F.lit(" "), F.substring("gram", 1, 40), F.lit(" "))
    cut = lambda size: F.when(F.length(padded) >= size, F.transform(
        F.sequence(F.lit(1), F.length(padded) - size + 1), lambda i: F.struct(F.lit(size).alias("size"), padded.substr(i, F.lit(size)).alias("gram"))))
    words_of = words_of.persist()
    pieces = words_of.select("lang", "n", F.explode(F.concat(*[F.coalesce(cut(s), F.array().cast("array<struct<size:int,gram:string>>")) for s in range(1, LONGEST_RUN + 1)])).alias("g"))
    grams = pieces.where("g.gram != ' '").groupBy("lang", "g.size", "g.gram").agg(F.sum("n").alias("n"))
    every = words_of.select("lang", "size", "gram", "n").unionByName(grams.select("lang", "size", "gram", "n"))
    best = F.row_number().over(Window.partitionBy("lang", "size").orderBy(F.desc("n"), "gram"))
    rows = every.withColumn("place", best).where(f"place <= if(size = 0, {words}, {runs})").select("lang", "size", "gram", "n").toArrow()
    words_of.unpersist()
    return _model(sorted(sizes), rows)


def _model(languages: list[str], rows: pa.Table) -> Model:
    number = pc.index_in(rows["lang"], pa.array(languages, rows["lang"].type))
    tables, counts = [], []
    for size in range(LONGEST_RUN + 1):
        own = pc.equal(rows["size"], size)
        grams = pc.unique(rows["gram"].filter(own))
        count = np.full((len(grams), len(languages)), 0.5)
        count[pc.index_in(rows["gram"].filter(own), grams).to_numpy(), number.filter(own).to_numpy()] += rows["n"].filter(own).to_numpy()
        tables.append({gram: i for i, gram in enumerate(grams.to_pylist())})
        counts.append(count)
    used = counts[0] > 0.5
    scores = [np.log(c / c.sum(axis=0)) if len(c) else c for c in counts]
    prints = fingerprints(scan(pa.array(list(tables[0]), pa.string())))
    by = np.argsort(prints)
    place = {word: int(i) for word, i in zip(tables[0], np.argsort(by))}
    return Model(languages, prints[by], scores[0][by], used[by], place, tables[1:], scores[1:])


def classify(texts: pa.Array, model: Model) -> dict:
    """The likeliest language of each text, its share of the likelihood, and the share of words that the language is known to use."""
    words = scan(texts)
    prints, of = fingerprints(words), words.texts()
    at = np.minimum(np.searchsorted(model.prints, prints), len(model.prints) - 1)
    new = np.flatnonzero(model.prints[at] != prints)
    _, first, which = np.unique(prints[new], return_index=True, return_inverse=True)
    spelt = [words.data[words.starts[i] : words.ends[i]].tobytes().decode("utf-8", "replace") for i in new[first]]
    at[new] = len(model.prints) + which
    scores = np.concatenate((model.scores, *[model.unseen(w)[None] for w in spelt]))
    known = [model.words.get(w.lower()) for w in spelt]
    used = np.concatenate((model.used, *[(np.zeros_like(model.used[0]) if i is None else model.used[i])[None] for i in known]))
    totals = np.stack([np.bincount(of, scores[at, k], len(texts)) for k in range(len(model.languages))], axis=1)
    best = totals.argmax(axis=1)
    share = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
    familiar = np.bincount(of, used[at, best[of]], len(texts)) / np.maximum(1, words.counts())
    return {"lang": [model.languages[i] for i in best], "score": share, "familiar": familiar}


def _classified(docs: DataFrame, model: Model, keep: list[str]) -> tuple[DataFrame, Column]:
    """The kept columns and ``result``, and whether a text can have a language at all."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    name = unused(docs, "has letters")
    mapped = map_texts(docs.withColumn(name, letters), lambda: lambda texts: classify(texts, sent.value),
                       "lang string, score double, familiar double", keep=[*keep, name])
    return mapped, F.col(f"row.c{len(keep)}")


def with_language(docs: DataFrame, model: Model, *, keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1); a text that is null or has no letter is `und` with 0."""
    keep = docs.columns if keep is None else keep
    if not model.languages:
        return docs.select(*keep, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    mapped, known = _classified(docs, model, keep)
    pick = lambda c, otherwise: F.when(known, F.col(f"result.{c}")).otherwise(otherwise)
    return restored(mapped, keep, also={"lang_pred": pick("lang", UNDETERMINED), "score": pick("score", 0.0)})


def held_out(folds: int = 3, fold: int = 1) -> Column:
    """The documents that the model never learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def language_report(docs: DataFrame) -> DataFrame:
    """Per document: whether it was held out of learning, its predicted language and the score."""
    model = fit(docs.where(~held_out()).select("doc_id", "text", "lang"))
    return with_language(docs.select("doc_id", "text"), model, keep=["doc_id"]).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def in_known_language(docs: DataFrame, least: float = 0.5, familiar: float = FAMILIAR) -> DataFrame:
    """The documents, all columns, that one learned language explains best by far and whose words it mostly knows."""
    model = fit(docs.select("doc_id", "text", "lang"))
    if not model.languages:
        return docs.limit(0)
    mapped, known = _classified(docs, model, docs.columns)
    return restored(mapped.where(known & (F.col("result.score") >= least) & (F.col("result.familiar") >= familiar)), docs.columns)
