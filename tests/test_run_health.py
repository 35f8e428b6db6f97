"""Health of collection runs against a plain version; one made-up run loses a field."""

import math

from pyspark.sql import functions as F

from hirelens.functions import skills as skill_fns
from hirelens.operators import audit, cleaning
from hirelens.sources import tables


def test_run_health(spark, small_dir):
    rules = skill_fns.load_skill_rules(tables.skill_aliases(spark, small_dir), tables.blocked_skills(spark, small_dir))
    raw = tables.raw_postings(spark, small_dir)
    raw = raw.withColumn("company", F.when(F.col("scraped_at") < "2025-05-01", F.col("company")))  # the latest runs lose it
    got = {(r.scraped_at, r.source, r.field): r for r in audit.collection_run_health(raw, rules).collect()}

    lines = cleaning.normalize_skills(cleaning.clean_salary(cleaning.parse_posting_dates(cleaning.normalize_strings(raw))), rules)
    runs = {}
    for line in {r.line_no: r for r in lines.collect()}.values():
        for field in audit.WATCHED_FIELDS:
            holds = line.num_skills > 0 if field == "skills" else line[field] is not None
            count = runs.setdefault((line.scraped_at, line.source, field), [0, 0])
            count[0] += 1
            count[1] += holds
    assert got.keys() == runs.keys()
    for (run, source, field), (n, usable) in runs.items():
        row = got[run, source, field]
        before = [c for (r, s, f), c in runs.items() if r < run and (s, f) == (source, field)]
        assert (row.lines, row.usable) == (n, usable)
        if not before:
            assert row.expected_share is None and row.score is None
            continue
        share = (sum(c[1] for c in before) + 1) / (sum(c[0] for c in before) + 2)
        assert math.isclose(row.expected_share, share)
        assert math.isclose(row.score, (usable / n - share) / math.sqrt(share * (1 - share) / n), abs_tol=1e-9)
    lost = [r.score for r in got.values() if r.field == "company" and r.scraped_at >= "2025-05-01" and r.score is not None]
    assert lost and max(lost) < 0
