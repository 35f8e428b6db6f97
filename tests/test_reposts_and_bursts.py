"""Reposts planted among stored postings, and hiring bursts over streams cut in different ways."""

import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F

from hirelens import tasks
from hirelens.operators.cleaning import normalize_strings
from hirelens.operators.dedup import dedup_postings
from hirelens.operators.reposts import reposts_under_new_ids
from hirelens.sources import tables
from hirelens.streaming.bursts import follow_bursts

CHANGED = ["title", "location", "salary_midpoint", "skills", "benefits"]


def test_planted_reposts_are_found(spark, mid_dir):
    """Copies of some postings get a new id and date, the description of another posting and one further value of it."""
    stored = normalize_strings(dedup_postings(tables.raw_postings(spark, mid_dir)))
    lines = [r.asDict() for r in stored.collect()]
    rng = np.random.default_rng(1)
    origin = [lines[i] for i in rng.choice(len(lines), len(lines) // 100, replace=False)]
    copies = []
    for i, line in enumerate(origin):
        other = lines[rng.integers(len(lines))]
        taken = {c: other[c] for c in ("description_snippet", CHANGED[rng.integers(len(CHANGED))])}
        copies.append(line | taken | {"line_no": 10**9 + i, "job_id": f"copy {i}", "date_posted": "2025-06-01"})
    added = spark.createDataFrame(copies, stored.schema)
    got = reposts_under_new_ids(stored.unionByName(added)).collect()
    assert len(got) == len(lines) + len(copies)
    group, members = {r.line_no: r.first_line_no for r in got}, {}
    for line, first in group.items():
        members.setdefault(first, set()).add(line)
    found = [group[10**9 + i] == group[line["line_no"]] for i, line in enumerate(origin)]
    pure = [members[group[10**9 + i]] <= {10**9 + i, line["line_no"]} for i, line in enumerate(origin)]
    assert np.mean(found) >= 0.9 and np.mean(pure) >= 0.9, (np.mean(found), np.mean(pure))


def test_common_values_prove_nothing(spark, small_dir):
    base = normalize_strings(tables.raw_postings(spark, small_dir)).limit(1)
    same = base.crossJoin(spark.range(200).select("id")).withColumn("line_no", F.col("id")).drop("id")
    alike = reposts_under_new_ids(same)
    assert alike.where("first_line_no != line_no").count() == 0  # all facts are shared by all postings
    assert reposts_under_new_ids(same.limit(0)).count() == 0


def _bursts(rows, gap=7, late=180, smallest=3):
    """Plain version; ``rows`` in order of line_no."""
    kept, latest = {}, None
    for company, role, place, text in rows:
        try:
            at = dt.datetime.fromisoformat(text)
        except (TypeError, ValueError):
            continue
        if (latest is None or at >= latest - dt.timedelta(late)) and company and role and place:
            kept.setdefault((company, role, place), []).append((at, text))
        latest = max(latest or at, at)
    out = []
    for key, times in kept.items():
        run = []
        for time in [*sorted(times), None]:
            if run and (time is None or time[0] - run[-1][0] > dt.timedelta(gap)):
                if len(run) >= smallest:
                    out.append((*key, run[0][1], run[-1][1], len(run)))
                run = []
            run.append(time)
    return sorted(out)


def test_bursts_do_not_depend_on_batches(spark, scratch):
    rng = np.random.default_rng(8)
    start = dt.datetime(2023, 1, 1)
    rows = []
    for i in range(900):  # runs come late now and then, some by over half a year
        day = i - int(rng.choice([0, 0, 0, 20, 150, 250]))
        rows.append(("ab"[rng.integers(2)], "r", "xyz"[rng.integers(3)], (start + dt.timedelta(day, hours=int(rng.integers(3)) * 12)).isoformat()))
    rows[5], rows[6], rows[7] = ("a", "r", "x", "soon"), ("a", None, "x", rows[7][3]), ("a", "r", "x", None)
    lines = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "line_no long, company string, role_category string, location string, scraped_at string")
    expected = _bursts(rows)
    assert len(expected) > 20
    for name, cuts in {"whole": [0, 900], "cut": [0, 5, 8, 400, 650, 900]}.items():
        folder = os.path.join(scratch, f"bursts-{name}")
        for a, b in zip(cuts, cuts[1:]):
            lines.where((F.col("line_no") >= a) & (F.col("line_no") < b)).write.mode("append").parquet(f"{folder}/lines")
            got = follow_bursts(spark.readStream.schema(lines.schema).parquet(f"{folder}/lines"), f"{folder}/state")
            assert sorted(map(tuple, got.collect())) == _bursts(rows[:b])


def test_burst_stream_over_stored_postings(spark, small_dir):
    kept = normalize_strings(tasks.dedup_postings(spark, small_dir)).orderBy("line_no")
    rows = [tuple(r) for r in kept.select("company", "role_category", "location", "scraped_at").collect()]
    assert sorted(map(tuple, tasks.stream_hiring_bursts(spark, small_dir).collect())) == _bursts(rows)
