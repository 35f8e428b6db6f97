"""Approximate summaries, grouping and near-duplicates against brute force."""

import random
import re

from pyspark.sql import functions as F

from hirelens import tasks
from hirelens.operators import similarity
from hirelens.schemas import RAW_SCHEMA


def test_approx_quantiles_rank_error(spark, small_dir):
    jobs = tasks.cleaned(spark, small_dir).jobs
    salaries = {}
    for r in jobs.where(F.col("salary_midpoint").isNotNull() & F.col("role_category").isNotNull()).collect():
        salaries.setdefault(r.role_category, []).append(r.salary_midpoint)
    for r in tasks.approx_salary_quantiles(spark, small_dir).collect():
        vals = salaries[r.role_category]
        assert r["count"] == len(vals)
        for q in (0.1, 0.25, 0.5, 0.75, 0.9):
            v = r[f"p{int(q * 100)}"]
            assert v in vals
            below = sum(1 for x in vals if x < v)
            at_or_below = sum(1 for x in vals if x <= v)
            assert below <= (q + 0.01) * len(vals) and at_or_below >= (q - 0.01) * len(vals)


def test_approx_distinct_employers_within_five_percent(spark, mid_dir):
    jobs = tasks.cleaned(spark, mid_dir).jobs
    exact = {r.skill: (r.n, r.e) for r in jobs.select(F.trim("company").alias("c"), F.explode("skills_list").alias("skill"))
             .groupBy("skill").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("c").alias("e")).collect()}
    got = tasks.approx_distinct_employers_per_skill(spark, mid_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        n, e = exact[r.skill]
        assert r.postings == n
        assert abs(r.employers - e) <= 0.05 * e + 1e-9


def test_approx_top_skills_threshold(spark, small_dir):
    res = tasks.cleaned(spark, small_dir)
    n = res.jobs.count()
    exact = {r.skill: r["count"] for r in res.pairs.groupBy("skill").count().collect()}
    got = {r.skill: r.job_count for r in tasks.approx_top_skills(spark, small_dir).collect()}
    for skill, c in exact.items():
        if c >= 0.01 * n:
            assert skill in got
        if c < 0.009 * n:
            assert skill not in got
    for skill, c in got.items():
        assert abs(c - exact[skill]) <= 0.001 * n


def _components(nodes, edges):
    parent = {v: v for v in nodes}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in nodes}


def _shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return {tuple(words[i:i + 3]) for i in range(len(words) - 2)}


def _jaccard(a, b):
    return len(a & b) / len(a | b)


def test_near_duplicates_recall_and_precision(spark):
    rng = random.Random(7)
    vocab = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choice(vocab) for _ in range(60)) for _ in range(40)]
    texts = []
    for i, t in enumerate(base):
        words = t.split()
        texts.append(t)
        for k in range(3):  # near copies with a few words changed
            w = list(words)
            for _ in range(rng.randint(0, 4)):
                w[rng.randrange(len(w))] = rng.choice(vocab)
            texts.append(" ".join(w))
    texts += ["", "one two", "Ünïcode wörds, punctuation!! and 3 numbers 42 here"]
    ids = [f"id{i:04d}" for i in range(len(texts))]
    rows = [(j, t, n) for n, (j, t) in enumerate(zip(ids, texts))]
    df = spark.createDataFrame(rows, "job_id string, description_snippet string, line_no long")
    got = {(r.job_id_a, r.job_id_b): r.similarity for r in similarity.near_duplicate_postings(df, 0.9).collect()}
    sets = {j: _shingles(t) for j, t in zip(ids, texts)}
    truth = {}
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            if sets[a] and sets[b]:
                s = _jaccard(sets[a], sets[b])
                if s >= 0.9:
                    truth[(a, b)] = s
    assert truth
    found = [p for p in truth if p in got]
    assert len(found) >= 0.95 * len(truth)
    for p, s in got.items():
        assert s >= 0.8 and abs(s - _jaccard(sets[p[0]], sets[p[1]])) < 1e-12
