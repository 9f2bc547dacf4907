"""Licence texts and notices, matched against templates with optional and replaceable regions.

A template is plain wording with markup: `<<optional>> ... <<end>>` may be left
out and `<<any N>>` stands for up to N words.  Each template becomes an
automaton over words; a place matches only if all other wording is there, word
by word.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.texts import map_texts
from keyflow.llm.wordscan import fingerprints, scan

#: Phrases that every report counts: label, wording.
PHRASES = [("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved")]

#: Licence notices and short licences: label, template.
TEMPLATES = [
    ("apache-2.0", """licensed under the apache license version 2 0 <<optional>> the license you may not use this file except in
        compliance with the license you may obtain a copy of the license at http www apache org licenses license 2 0 <<end>>"""),
    ("mit", "<<optional>> this <<any 4>> is <<end>> released under the <<optional>> terms of the <<end>> mit license"),
    ("mit", """permission is hereby granted free of charge to any person obtaining a copy of this software and associated
        documentation files the software to deal in the software without restriction including without limitation the rights to
        use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the
        software is furnished to do so subject to the following conditions the above copyright notice and this permission notice
        <<optional>> including the next paragraph <<end>> shall be included in all copies or substantial portions of the software"""),
    ("isc", """permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
        provided that the above copyright notice and this permission notice appear in all copies"""),
    ("bsd", """redistribution and use in source and binary forms with or without modification are permitted provided that the
        following conditions are met <<optional>> 1 <<end>> redistributions of source code must retain the above copyright notice
        this list of conditions and the following disclaimer"""),
    ("gpl-notice", """licensed under the <<optional>> terms of the <<end>> gnu <<optional>> lesser <<end>> <<optional>> affero <<end>>
        general public license <<optional>> version <<any 2>> <<end>>"""),
    ("gpl-notice", """you can redistribute it and or modify it under the terms of the gnu general public license as published by
        the free software foundation either version <<any 1>> of the license or at your option any later version"""),
    ("cc-by-nc", "<<optional>> licensed under <<end>> cc by nc <<optional>> <<any 2>> <<end>>"),
    ("cc-notice", "licensed under a creative commons attribution <<any 4>> <<optional>> international <<end>> license"),
]


class Automaton:
    """A template as states: each word leads on, and marked regions can be passed over."""

    def __init__(self, template: str, key=lambda word: word):
        self.next, self.any, self.free = [{}], [None], [set()]
        at, opened = 0, []
        for mark, count, word in re.findall(r"<<(optional|end|any (\d+))>>|([^\s<>]+)", template):
            if mark == "optional":
                opened.append(at)
            elif mark == "end":
                self.free[opened.pop()].add(at)
            elif mark:
                passed = [at]
                for _ in range(int(count)):
                    self.any[at] = at = self._state()
                    passed.append(at)
                for state in passed[:-1]:
                    self.free[state].add(at)
            else:
                after = self._state()
                self.next[at][key(word)] = after
                at = after
        self.last = at
        self.starts = self._reached({0})
        self.first_words = {w for s in self.starts for w in self.next[s]}

    def _state(self) -> int:
        for table, value in ((self.next, {}), (self.any, None), (self.free, set())):
            table.append(value)
        return len(self.next) - 1

    def _reached(self, states: set[int]) -> set[int]:
        out, new = set(), set(states)
        while new:
            out |= new
            new = {t for s in new for t in self.free[s]} - out
        return out

    def match(self, words, start: int, end: int) -> int:
        """The number of words of the longest match from start on, or 0."""
        states, longest = self.starts, 0
        for k in range(start, end):
            word = int(words[k])
            states = self._reached({t for s in states for t in (self.next[s].get(word), self.any[s]) if t is not None})
            if not states:
                break
            if self.last in states:
                longest = k + 1 - start
        return longest


def compile_templates(templates: list[tuple[str, str]]) -> list[tuple[str, Automaton]]:
    """Automata over word fingerprints."""
    key = lambda word: int(fingerprints(scan(pa.array([word], pa.string())))[0])
    return [(label, Automaton(template, key)) for label, template in templates]


def find_matches(texts: pa.Array, automata: list[tuple[str, Automaton]]) -> dict:
    """All places of each text where a template matches."""
    words = scan(texts)
    prints, counts = fingerprints(words), words.counts()
    by_word: dict[int, list[int]] = {}
    for i, (_, automaton) in enumerate(automata):
        for w in automaton.first_words:
            by_word.setdefault(w, []).append(i)
    found = [[] for _ in counts]
    at = np.concatenate([np.flatnonzero(prints == np.uint64(w)) for w in by_word]) if by_word else np.zeros(0, np.int64)
    at.sort()
    of = np.searchsorted(words.first, at, side="right") - 1
    for start, d in zip(at.tolist(), of.tolist()):
        for i in by_word[int(prints[start])]:
            if size := automata[i][1].match(prints, start, int(words.first[d + 1])):
                found[d].append({"template": i, "first": start - int(words.first[d]), "size": size})
    return {"n_words": counts, "places": found}


def find_licences(docs: DataFrame, templates: list[tuple[str, str]], *, keep: list[str] | None = None) -> DataFrame:
    """Every text's number of words and its ``places``: template number, first word and number of words."""
    automata = compile_templates(templates)
    return map_texts(docs, lambda: lambda texts: find_matches(texts, automata),
                     "n_words long, places array<struct<template:int,first:long,size:int>>", keep=keep)


def licence_report(docs: DataFrame) -> DataFrame:
    """Per document: base phrases (number, first and last place), labels of these and of all templates, and a score.

    The score is 0 without a match and nears 1 with the length of the longest.
    Null and wordless texts have no places; the first and last place are null then.
    """
    every = [*PHRASES, *TEMPLATES]
    names = F.array(*[F.lit(label) for label, _ in every])
    found = find_licences(docs, every, keep=["doc_id"]).select(F.col("row.c0").alias("doc_id"), "result.*")
    base = F.filter("places", lambda p: p["template"] < len(PHRASES))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: F.get(names, p["template"])))), ",")
    longest = F.coalesce(F.array_max(F.transform("places", lambda p: p["size"])), F.lit(0))
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(F.transform(base, lambda p: p["first"])).alias("first_word"),
        F.array_max(F.transform(base, lambda p: p["first"])).alias("last_word"), labels(base).alias("base_labels"),
        labels(F.col("places")).alias("labels"), (1 - 1 / (1 + longest)).cast("double").alias("score"))
