"""Source mix, byte shards and the pipeline's corresponding stages."""

import re
from collections import Counter, defaultdict

import pytest

from hirelens.llm import mixing, sharding
from tests.llm.rows import SCHEMA, documents


def words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def shared_by_weight(sizes, weights, total, repeats):
    """Targets by literal resharing: cap, share the excess by weight, until none is above."""
    target, open_, left = {}, set(sizes), total
    while open_:
        unit = left / sum(weights[s] for s in open_)
        over = {s for s in open_ if unit * weights[s] >= repeats * sizes[s]}
        if not over:
            return target | {s: unit * weights[s] for s in open_}
        for s in over:
            target[s] = repeats * sizes[s]
            left -= target[s]
        open_ -= over
    return target


def test_mix_meets_targets(spark):
    rows = documents(400)
    df = spark.createDataFrame(rows, SCHEMA)
    got = mixing.mixed_counts(df).collect()
    assert Counter((r["doc_id"], r["size"]) for r in got) == Counter((r[0], words(r[1])) for r in rows)
    sizes, longest, taken = Counter(), defaultdict(int), Counter()
    for _, text, source, _ in rows:
        sizes[source] += words(text)
        longest[source] = max(longest[source], words(text))
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None]
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    want = shared_by_weight(sizes, weights, 1.5 * sum(sizes.values()), 2)
    for r in got:
        taken[r["source"]] += r["taken"]
        assert abs(r["target"] - want[r["source"]]) < 1e-6 and r["source_size"] == sizes[r["source"]]
        assert r["taken"] in (0, r["size"], 2 * r["size"])
    for s in order:
        assert abs(taken[s] - want[s]) <= longest[s] / 2 + 120, s
    again = mixing.mixed_counts(df.repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_long_documents_are_taken_more_often(spark):
    rows = [(i, "w " * (4 if i % 2 else 64), "a") for i in range(4000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.MixPlan(weights=(1,), total_share=0.4, length_power=0.25)
    copies = defaultdict(list)
    for r in mixing.mixed_counts(df, plan).collect():
        copies[r["size"]].append(r["copies"])
    owed = 0.4 * 68 / (64 * 2 + 4)  # a text of 16 times the words counts twice
    assert abs(sum(copies[64]) / 2000 - 2 * owed) < 0.03 and abs(sum(copies[4]) / 2000 - owed) < 0.04


def test_mixed_documents_repeat_as_counted(spark):
    df = spark.createDataFrame(documents(), SCHEMA)
    counted = Counter()
    for r in mixing.mixed_counts(df).collect():
        counted[r["doc_id"]] += r["copies"]
    mixed = mixing.mix_documents(df)
    assert mixed.columns == df.columns
    assert Counter(r["doc_id"] for r in mixed.collect()) == +counted


def test_mix_of_nothing(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert mixing.mixed_counts(df).count() == 0 and mixing.mix_documents(df).count() == 0
    blank = spark.createDataFrame([(1, None, "a", ""), (2, "", None, "")], SCHEMA)
    assert [r["taken"] for r in mixing.mixed_counts(blank).collect()] == [0, 0]


@pytest.mark.parametrize("part_bytes", [1 << 30, 2000])
def test_shards_are_even_and_gapless(spark, part_bytes):
    rows = documents(3000)
    out = sharding.shard_documents(spark.createDataFrame(rows, SCHEMA), shards=4, least_parts=3, part_bytes=part_bytes).collect()
    assert Counter((r["doc_id"], r["text"]) for r in out) == Counter((r[0], r[1]) for r in rows)
    size, slots = Counter(), defaultdict(list)
    for r in out:
        assert r["size"] == len((r["text"] or "").encode()) + 1
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    longest = max(r["size"] for r in out)
    assert max(size.values()) - min(size.values()) <= 2 * longest
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) == set(range(4))


def test_one_text_in_most_rows_is_still_cut(spark):
    df = spark.createDataFrame([(i, "same text" if i % 3 else f"text {i}", "a", "") for i in range(3000)], SCHEMA)
    size = Counter()
    for r in sharding.shard_documents(df).collect():
        size[r["shard"]] += r["size"]
    assert len(size) == 8 and max(size.values()) < 1.01 * min(size.values())


def test_place_among_bounds(spark):
    for bounds in ([], [5], [1, 4, 4, 4, 9], list(range(0, 40, 3))):
        rows = spark.range(45).select("id", sharding.place_among(bounds, "id").alias("place")).collect()
        assert all(r["place"] == sum(b <= r["id"] for b in bounds) for r in rows)


def test_shards_of_few_rows(spark):
    assert sharding.shard_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    same = spark.createDataFrame([(None, None, None, None)] * 3, SCHEMA)
    assert sorted((r["shard"], r["slot"]) for r in sharding.shard_documents(same).collect())[0][1] == 0
