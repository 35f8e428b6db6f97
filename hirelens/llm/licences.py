"""Licence scan by a positional index of rare words.

Notices of known licences are kept as templates. Within each template the
words with the highest inverse document frequency over the scanned corpus are
its anchors, and the index holds each anchor with its position in the
template. A text is searched for anchors only; an anchor found at word i puts
the template's start at i minus its position, and the other anchors must stand
at their own places from there. What survives must hold the template's
mandatory key phrase, word for word, and scores the share of the template's
words, weighted by rarity, that stand in place.

Three plain phrases are always reported as well, wherever they stand.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.texts import BETWEEN_PLAIN_WORDS, whole_text

#: Phrases that name a licence by themselves, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


@dataclass(frozen=True)
class Notice:
    """A licence notice in lower-case words and the phrase it cannot do without."""

    label: str
    words: str
    key: str


#: Wording of public licence notices.
NOTICES = (
    Notice("mit", "released under the mit license", "mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                  "associated documentation files", "permission is hereby granted free of charge"),
    Notice("apache", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Notice("gpl", "licensed under the gnu general public license", "gnu general public license"),
    Notice("gpl", "it under the terms of the gnu general public license as published by the free software foundation",
           "gnu general public license"),
    Notice("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    Notice("agpl", "under the terms of the gnu affero general public license", "gnu affero general public license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "redistribution and use in source and binary forms"),
    Notice("mpl", "this source code form is subject to the terms of the mozilla public license", "mozilla public license"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is "
                  "hereby granted", "and or distribute this software for any purpose"),
    Notice("cc-by", "licensed under cc by 4 0", "cc by 4 0"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain",
           "free and unencumbered software"),
)

HIT = "struct<at:int,label:string,score:double>"


def _words(text: str) -> Column:
    """Words for comparison with ASCII words in lower case.

    Lower-casing beyond A-Z never moves a word's bounds; only the Kelvin sign
    would turn into an ASCII letter, so it is set apart first.
    """
    body = F.lower(F.replace(whole_text(text), F.lit("\u212a"), F.lit("\u0138")))
    return F.array_remove(F.split(body, BETWEEN_PLAIN_WORDS), "")


def notice_word_rarity(docs: DataFrame, notices=NOTICES, text: str = "text") -> dict[str, float]:
    """Inverse document frequency over all documents of every word in the notices (one number per word)."""
    vocabulary = sorted({w for n in notices for w in n.words.split()})
    held = docs.select(F.explode(F.array_distinct(F.filter(_words(text), lambda w: w.isin(vocabulary)))).alias("word"))
    counts = {r["word"]: r["n"] for r in held.groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = docs.count()
    return {w: math.log((total + 1) / (counts.get(w, 0) + 1)) + 1e-6 for w in vocabulary}


def scan_licences(docs: DataFrame, notices=NOTICES, anchors: int = 2, least_score: float = 0.6,
                  text: str = "text") -> DataFrame:
    """``docs`` plus ``n_words``, ``phrases`` and ``notices``, two arrays of ``struct<at, label, score>``.

    ``at`` is the word, from 0, at which the phrase or notice starts. A null
    text has no words. Added columns replace input columns of the same name,
    and every row gets its own result, repeated or not.
    """
    rarity = notice_word_rarity(docs, notices, text)
    index: dict[str, list[tuple[int, int]]] = {}
    chosen = []
    for n, notice in enumerate(notices):
        words = notice.words.split()
        rare = sorted(range(len(words)), key=lambda i: (-rarity[words[i]], i))[:anchors]
        chosen.append(rare)
        index.setdefault(words[rare[0]], []).append((n, rare[0]))
    last_words = {p.split()[-1] for p in PHRASES}
    sought = sorted({*index, *last_words})

    word = lambda at: F.get(F.col("_words"), at)
    in_place = lambda start, words: _all([word(start + i) == w for i, w in words])

    def phrase_at(hit) -> Column:
        found = F.lit(None).cast(HIT)
        for phrase, label in PHRASES.items():
            words = phrase.split()
            start = hit["i"] - (len(words) - 1)
            found = F.when((hit["w"] == words[-1]) & (start >= 0) & in_place(start, list(enumerate(words[:-1]))),
                           _hit(start, label, F.lit(1.0))).otherwise(found)
        return found

    def notices_at(hit) -> Column:
        options = []
        for rare_word, postings in index.items():
            for n, place in postings:
                words = notices[n].words.split()
                start = hit["i"] - place
                total = sum(rarity[w] for w in words)
                share = sum((F.when(word(start + i) == w, rarity[w] / total).otherwise(0.0)
                             for i, w in enumerate(words)), F.lit(0.0))
                key = notices[n].key.split()
                offset = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
                aligned = ((hit["w"] == rare_word) & in_place(start, [(i, words[i]) for i in chosen[n][1:]])
                           & in_place(start, [(offset + i, w) for i, w in enumerate(key)]))
                options.append(F.when(aligned, _hit(F.greatest(start, F.lit(0)), notices[n].label, share)))
        return F.filter(F.array(*options), lambda h: h.isNotNull() & (h["score"] >= least_score))

    numbered = F.transform("_words", lambda w, i: F.when(w.isin(sought), F.struct(w.alias("w"), i.alias("i"))))
    # Most texts hold none of the sought words, and only the others have their words numbered.
    spotted = F.when(F.exists("_words", lambda w: w.isin(sought)), F.filter(numbered, lambda h: h.isNotNull()))
    kept = [c for c in docs.columns if c not in ("n_words", "phrases", "notices")]
    return (docs.select(*kept, _words(text).alias("_words"))
                .withColumn("_spotted", spotted)
                .withColumns({"n_words": F.size("_words").cast("long"),
                              "phrases": _or_none(F.filter(F.transform("_spotted", phrase_at), lambda h: h.isNotNull())),
                              "notices": _or_none(F.flatten(F.transform("_spotted", notices_at)))})
                .drop("_words", "_spotted"))


def _or_none(hits: Column) -> Column:
    return F.coalesce(hits, F.array().cast(f"array<{HIT}>"))


def _hit(at: Column, label: str, score: Column) -> Column:
    return F.struct(at.cast("int").alias("at"), F.lit(label).alias("label"), F.least(score, F.lit(1.0)).alias("score"))


def _all(conditions) -> Column:
    out = F.lit(True)
    for c in conditions:
        out = out & F.coalesce(c, F.lit(False))
    return out
