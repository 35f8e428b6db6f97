"""Repeated passages, SimHash groups and benchmark matches against brute force."""

import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from hirelens.llm import decontamination, fm_index, simhash, substrings
from tests.llm.rows import SCHEMA, documents, sentence


def windows(words, n):
    return [tuple(words[i:i + n]) for i in range(len(words) - n + 1)]


def test_backward_search_finds_every_repeated_window():
    for seed in range(150):
        rng = random.Random(seed)
        n, letters = rng.choice([2, 3, 5, 8]), rng.choice([1, 2, 3, 9])
        passages = [[rng.randrange(1, letters + 1) for _ in range(rng.randrange(40))] for _ in range(rng.randrange(1, 8))]
        text, begins, ends = [0], [], []
        for p in passages:
            begins.append(len(text))
            text += p
            ends.append(len(text))
            text.append(0)
        text, least = np.array(text), np.array([rng.choice([1, 2]) for _ in passages])
        times = Counter(w for p in passages for w in windows(p, n))
        want = {(k, begins[k] + i + j) for k, p in enumerate(passages) for i, w in enumerate(windows(p, n))
                if times[w] >= least[k] for j in range(n)}
        found = fm_index.repeated_spans(fm_index.FMIndex(text, n), text, np.array(begins), np.array(ends), least, n)
        assert {(k, j) for k, a, b in zip(*found) for j in range(a, b)} == want


@pytest.mark.parametrize("limits", [{}, {"block": 2, "shard_words": 50}])
def test_repeated_passages_are_removed(spark, limits):
    rng = random.Random(9)
    shared = sentence(rng, 20)
    rows = documents(40) + [(1000 + i, f"{sentence(rng, 7)} {shared}\t{sentence(rng, 7)}", "a", "") for i in range(9)]
    rows += [(1100, "again " * 200, "a", ""), (1101, "one two three " * 30, "a", "")]
    got = substrings.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), window=12, **limits)
    assert got.columns == ["doc_id", "text", "source", "size", "n_words", "n_removed", "kept_text"]
    times = Counter(w for r in rows for w in windows((r[1] or "").split(), 12))
    want = []
    for doc_id, text, *_ in rows:
        words = (text or "").split()
        gone = {i + j for i, w in enumerate(windows(words, 12)) if times[w] > 1 for j in range(12)}
        want.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert sorted((r["doc_id"], r["n_words"], r["n_removed"], r["kept_text"]) for r in got.collect()) == sorted(want)


def test_a_common_phrase_with_different_text_around_it_stays_in_small_indexes(spark, monkeypatch):
    rng = random.Random(12)
    word = lambda: f"w{rng.randrange(10**6)}"
    phrase = " ".join(word() for _ in range(20))
    rows = [(i, " ".join([*(word() for _ in range(30)), phrase, *(word() for _ in range(30))])) for i in range(300)]
    rows += [(1000 + i, f"{rows[i][1]} {word()}") for i in range(5)] + [rows[7], rows[7]]
    search = substrings._shard_spans

    def bounded(passages, window):
        assert len(passages) <= 40, len(passages)
        return search(passages, window)

    monkeypatch.setattr(substrings, "_shard_spans", bounded)
    got = substrings.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), window=24, block=40, shard_words=1)
    times = Counter(w for r in rows for w in windows(r[1].split(), 24))
    want = [(i, len({at + j for at, w in enumerate(windows(text.split(), 24)) if times[w] > 1 for j in range(24)})) for i, text in rows]
    assert sorted((r["doc_id"], r["n_removed"]) for r in got.collect()) == sorted(want)


def test_no_rows_no_passages(spark):
    assert substrings.remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_fingerprint_is_a_majority_of_shingle_hashes():
    text = "The quick the QUICK brown É fox \n jumps over the lazy dog"
    words = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode(), 4) == want
    assert simhash.fingerprint(b" \n", 4) == 0
    assert simhash.fingerprint(b"A b", 4) == xxhash.xxh64_intdigest(b"a b", 42)


def components(prints, distance):
    label = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= distance:
                    label[i] = label[j] = min(label[i], label[j])
    return label


@pytest.mark.parametrize("block", [2048, 3])
def test_links_connect_all_near_fingerprints(spark, block):
    rng = random.Random(1)
    prints = {0, (1 << 64) - 1}
    for _ in range(12):
        at = rng.getrandbits(64)
        for _ in range(5):
            prints.add(at)
            for bit in rng.sample(range(64), rng.choice([1, 3, 4, 5])):
                at ^= 1 << bit
    prints = sorted(prints)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "print long"), 4, block).collect()
    place, label = {p: i for i, p in enumerate(signed)}, list(range(len(prints)))
    for _ in prints:
        for a, b in links:
            label[place[a]] = label[place[b]] = min(label[place[a]], label[place[b]])
    assert label == components(prints, 4)


def test_one_document_of_each_group_stays(spark):
    rows = documents()
    df = spark.createDataFrame(rows, SCHEMA)
    groups = defaultdict(list)
    for r in simhash.group_documents(df).collect():
        groups[r["component_id"]].append(r["doc_id"])
    assert all(min(ids) == first for first, ids in groups.items()) and sum(map(len, groups.values())) == len(rows)
    kept = simhash.drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(groups)


def test_rows_without_ids_or_words(spark):
    df = spark.createDataFrame([(None, "a b c d e"), (None, "f g h i j"), (None, None), (7, "")], "doc_id long, text string")
    assert simhash.group_documents(df).where("component_id = 7").count() == 2
    assert simhash.drop_near_duplicates(df).count() == 3
    assert simhash.drop_near_duplicates(df.limit(0)).count() == 0


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_benchmark_matches(spark, block_bytes):
    rng = random.Random(3)
    items = [(i, sentence(rng, n)) for i, n in enumerate([30, 12, 10, 4, 1, 0])] + [(7, None), (8, "Glass-Paper, WIND! 7")]
    items.append((9, items[0][1]))
    rows = documents(30) + [(2000, f"x {items[0][1].replace('the', 'THE')}. y", "a", ""), (2001, items[1][1][:-1], "a", ""),
                            (2002, f"{items[0][1]} {items[2][1]} {items[0][1]}", "a", "")]
    got = decontamination.benchmark_matches(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string"),
                                            block_bytes=block_bytes).withColumn("hit", decontamination.words_hit())
    plain = lambda text: [w.decode() for w in decontamination.plain_words((text or "").encode())]
    want = []
    for doc_id, text, *_ in rows:
        words, hit, held = plain(text), set(), set()
        for item, body in items:
            item_words = plain(body)
            n = min(10, len(item_words))
            sought = set(windows(item_words, n)) if n else set()
            for i, w in enumerate(windows(words, n)) if n else ():
                if w in sought:
                    held.add(str(item))
                    hit |= set(range(i, i + n))
        want.append((doc_id, len(words), len(hit), sorted(held)))
    found = [(r["doc_id"], r["n_words"], r["hit"], sorted({m["item_id"] for m in r["matches"]})) for r in got.collect()]
    assert sorted(found) == sorted(want)
    whole = [m for r in got.where("doc_id = 2000").collect() for m in r["matches"] if m["item_id"] == "0" and m["n_words"] == 30]
    assert [(m["item_word"], m["word"]) for m in whole] == [(0, 1)]


def test_repeated_words_and_shared_phrases():
    """Each longest match comes once, and a million equal words stay small."""
    phrase = " ".join(f"w{i}" for i in range(12))
    items = [("a", "la " * 40), ("b", "x y " * 12), *((f"p{i}", f"i{i} {phrase} j{i}") for i in range(50))]
    windows = decontamination.Windows.of(items, 10)
    texts = ["la " * 25, "z " + "la " * 60, "x y " * 8 + "y " * 3, f"{phrase} q {phrase}", ""]
    words = [decontamination.plain_words(t.encode()) for t in texts]
    for text, found in zip(words, decontamination._search(pa.array(texts), windows).field("matches").to_pylist()):
        want = set()
        for item, body in items:
            body = decontamination.plain_words(body.encode())
            for a in range(len(body)):
                for p in range(len(text)):
                    if (a == 0 or p == 0 or body[a - 1] != text[p - 1]) and body[a] == text[p]:
                        n = next((k for k in range(len(body)) if a + k == len(body) or p + k == len(text) or body[a + k] != text[p + k]), len(body))
                        if n >= 10:
                            want.add((item, a, p, n))
        assert len(found) == len(want) and {tuple(m.values()) for m in found} == want
    tracemalloc.start()
    found = decontamination._search(pa.array(["la " * 1_000_000]), decontamination.Windows.of([("a", "la " * 800)], 10))
    assert len(found[0]["matches"]) == 1_000_000 - 9 + 790 and tracemalloc.get_traced_memory()[1] < 1 << 30
    tracemalloc.stop()


def test_removal_of_contaminated_documents(spark):
    df = spark.createDataFrame(documents(), SCHEMA)
    bench = spark.createDataFrame([(1, documents()[3][1])], "item_id long, text string")
    left = decontamination.remove_contaminated(df, bench)
    assert left.columns == df.columns and left.where("doc_id = 3 or doc_id between 60 and 71").count() == 0
    assert decontamination.remove_contaminated(df, bench.limit(0)).count() == df.count()
