"""Tokenizer alignment against a plain version. The texts are made up for the tests."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from hirelens.llm import alignment
from tests.llm.rows import documents

A, B = (os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
ODD = [None, "", " ", "\t\n x", "▁x", "<|endoftext|> <s> <0x41>", "日本語のテキスト 😀😀 🏳️‍🌈", "a" * 3000, "=-" * 2500 + "x", "  a  b   c ", "ﬁ é é",
       "\x00 nul", "ѣѣѣѣ ԱԲ" * 300, "ab" * 5000]


def plain(texts):
    a, b = alignment.byte_level(A), alignment.pieces(B)
    tokenizer = Tokenizer.from_file(A)
    tokenizer.encode_special_tokens = True
    rows, holders = [], Counter()
    for text in texts:
        groups, x, y = [], [], []
        if text:
            x, y, whole = tokenizer.encode(" " + text, add_special_tokens=False).ids, b.encode([text])[0], (" " + text).encode()
            if not b"".join(a.spelled[i] for i in x) == whole == b"".join(b.spelled[i] for i in y):
                x, y = [], []
        ends = defaultdict(lambda: [0, 0])
        for side, (ids, vocabulary) in enumerate(((x, a), (y, b))):
            at = 0
            for n, i in enumerate(ids, 1):
                at += len(vocabulary.spelled[i])
                ends[at][side] = n
        last = (0, 0)
        for at in sorted(ends):
            if all(ends[at]):
                groups.append((x[last[0]:ends[at][0]], y[last[1]:ends[at][1]]))
                last = ends[at]
        links = Counter()
        for p, q in groups:
            times_p, times_q = Counter(p), Counter(q)
            for i in times_p:
                for j in times_q:
                    links[i, j] += times_p[i] * times_q[j]
        holders.update(links.keys())
        rows.append((len(x), len(y), groups, links))
    best = defaultdict(int)
    for (i, _), n in holders.items():
        best[i] = max(best[i], n)
    spell = lambda groups: ";".join(",".join(map(str, p)) + "|" + ",".join(map(str, q)) for p, q in groups)
    return [(n_a, n_b, len(groups), sum(links.values()), sum(t for k, t in links.items() if holders[k] == best[k[0]]),
             sum(t * holders[k] for k, t in links.items()), hashlib.sha256(spell(groups).encode()).hexdigest() if groups else "")
            for n_a, n_b, groups, links in rows]


@pytest.mark.parametrize("block", [2000, alignment.BLOCK_BYTES])
def test_documents_align_as_in_a_plain_version(spark, monkeypatch, block):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", block)
    texts = [row[1] for row in documents()] + ODD
    rows = [(i, text, "own") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string").repartition(3)
    found = {r[0]: tuple(r[1:]) for r in alignment.align_documents(docs, A, B).collect()}
    assert len(found) == len(texts)
    for i, expected in enumerate(plain(texts)):
        assert found[i] == expected, (i, (texts[i] or "")[:40])


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_documents(empty, A, B).count() == 0
    assert alignment.align_documents(spark.createDataFrame([(1, None)], "doc_id long, text string"), A, B).collect() == [(1, 0, 0, 0, 0, 0, 0, "")]
