"""Credential and licence scans against plain Python versions."""

import re
import time

import pytest
from pyspark.sql import functions as F

from hirelens.llm import credentials, licences

# All credentials below are made up for the tests.
KEY = "AKIA" + "ABCDEFGH12345678"
HEX = "0123456789abcdef0123456789abcdef"


def base_spans(text):
    found = []
    for m in re.finditer(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.I | re.A):
        if len(m[2]) >= 6:
            found.append((m.start(), 0, m.end()))
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


TEXTS = [
    f'é😀 token = "{HEX}" and Password:hunter22 end', f"{KEY}{KEY} x {KEY}", "secret:token: abcdefgh", "token=ab token=abcdef",
    f"API_KEY='{HEX}'\napikey= {HEX}{HEX}", "passwd  :   ======", "", None, "nothing here", f"{HEX}" * 40,
    " ".join(f"token={i:06d}" for i in range(500)),
]


def scan(spark, texts):
    df = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, base string")
    return {r["doc_id"]: r for r in credentials.find_credentials(df).collect()}


def test_base_finds_match_plain_search(spark):
    got = scan(spark, TEXTS)
    for i, text in enumerate(TEXTS):
        assert [tuple(s) for s in got[i]["base"]] == base_spans(text or ""), text


def test_a_text_full_of_finds_takes_seconds(spark):
    text = " ".join(f"token={i:06d}" for i in range(200_000))
    start = time.time()
    found = scan(spark, [text, f"user=ann{KEY[4:]} " * 20_000])
    assert time.time() - start < 60
    assert [tuple(s) for s in found[0]["base"]] == base_spans(text)


def test_weak_parts_count_only_together(spark):
    loose = "kJ8vQz3LmN0pR5tX7wYb2cD4eF6gH9iA1sU"
    got = scan(spark, [f"client_id = web-17 and {loose}", "client_id = web-17 alone", f"{loose} alone",
                       f"client_id = web-17 {'x ' * 300} {loose}", f"https://db.example.org/x {loose}", f"user: ann {KEY}"])
    kinds = {i: [credentials.KINDS[s["kind"]] for s in r["linked"]] for i, r in got.items()}
    assert kinds == {0: ["identifier", "secret"], 1: [], 2: [], 3: [], 4: ["endpoint", "secret"], 5: []}


def test_a_value_does_not_complete_itself(spark):
    link, uuid = "https://www.example.com/blog/2024/01/how-to-bake-sourdough-bread", "3f2b8c1e-9d4a-4e6b-8a7c-5d1f0e2b3c4d"
    got = scan(spark, [f"Read {link} today", f"account_id: {uuid}", f"account_id: {uuid} kJ8vQz3LmN0pR5tX7wYb2cD4eF6gH9iA1sU"])
    kinds = {i: {credentials.KINDS[s["kind"]] for s in r["linked"]} for i, r in got.items()}
    assert kinds == {0: set(), 1: set(), 2: {"identifier", "secret"}}


def test_repeated_and_missing_rows_stay(spark):
    df = spark.createDataFrame([(1, f"token={HEX}"), (1, f"token={HEX}"), (None, "user=ann https://a.example"), (None, None)],
                               "doc_id long, text string")
    assert credentials.find_credentials(df).count() == 4
    assert credentials.find_credentials(df.limit(0)).count() == 0


def test_span_list_orders_by_start_then_kind(spark):
    row = credentials.find_credentials(spark.createDataFrame([(1, f"token={HEX}")], "doc_id long, text string")).select(
        credentials.span_list(F.col("base"))).first()
    assert row[0] == "assign:0:38,hex:6:38"


LICENCES = [
    ("Released under the MIT License.", [(3, "mit")], {"mit"}),
    ("x. Licensed under the Apache License, Version 2.0. apache  LICENSE", [(4, "apache"), (9, "apache")], {"apache"}),
    ("This work is licensed under the GNU General Public License, version 3.", [(7, "gpl")], {"gpl"}),
    ("Licensed under CC BY-NC 4.0.", [], {"cc-by-nc"}),
    ("mit-license MİT license K mit", [(0, "mit")], set()),
    ("permit license; general public licenses", [], set()),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted", [], {"bsd"}),
    ("license mit", [], set()), ("", [], set()), (None, [], set()), ("license " * 5000, [], set()),
]


def test_licence_phrases_and_notices(spark):
    df = spark.createDataFrame([(i, t[0], 0) for i, t in enumerate(LICENCES)], "doc_id long, text string, n_words int")
    rows = {r["doc_id"]: r for r in licences.scan_licences(df).collect()}
    for i, (text, phrases, notices) in enumerate(LICENCES):
        assert [(h["at"], h["label"]) for h in rows[i]["phrases"]] == phrases, text
        assert {h["label"] for h in rows[i]["notices"]} == notices, text
        assert all(0 < h["score"] <= 1 for h in rows[i]["notices"])
        assert rows[i]["n_words"] == len(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or ""))


def test_licence_scan_of_empty_table(spark):
    assert licences.scan_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0
