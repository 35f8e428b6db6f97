"""Steps whose cost must stay in proportion to the tables they read."""

import random

from pyspark.sql import functions as F

from hirelens.operators import cleaning, dedup, reposts, similarity
from hirelens.plans import editions
from hirelens.schemas import RAW_SCHEMA
from hirelens.sources import export


def _lines(spark, n):
    """Raw lines with a number and an id, all other columns null."""
    known = {"line_no": F.col("id"), "job_id": F.concat(F.lit("j"), F.col("id"))}
    return spark.range(n).select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields])


def test_first_lines_are_found_without_sorting_texts(spark):
    lines = _lines(spark, 4).withColumn("title", F.when(F.col("line_no") < 2, "a")).withColumn("company", F.when(F.col("line_no") >= 2, "a"))
    kept = dedup.kept_lines(lines)
    assert "SortAggregate" not in kept._jdf.queryExecution().toString()
    assert sorted(r.line_no for r in kept.collect()) == [0, 2]


def test_an_export_is_cut_into_files_that_tasks_can_share(spark, scratch):
    lines = _lines(spark, 90).coalesce(1).withColumn("title", F.lit('a\n"b", c'))
    export.write_raw_csv(lines, f"{scratch}/shared-export", lines_per_file=20)
    back = export.read_raw_csv(spark, f"{scratch}/shared-export")
    assert len(back.inputFiles()) == 5
    assert sorted(r.line_no for r in back.collect()) == list(range(90)) and {r.title for r in back.collect()} == {'a\n"b", c'}


def test_similar_sets_always_share_a_key_and_others_hardly_ever(spark):
    """Made-up word lists: pairs at the threshold are all found, and texts that share half their words are no candidates."""
    chance = random.Random(5)
    word = lambda: "".join(chance.choices("abcdefghij", k=7))
    common, rows, wanted = [word() for _ in range(30)], [], set()
    for i in range(400):
        words = common + [word() for _ in range(chance.randint(5, 150))]
        longer = words + [word() for _ in range((len(words) - 2) // 9)]
        rows += [(f"a{i:03}", " ".join(words)), (f"b{i:03}", " ".join(longer))]
        wanted.add((f"a{i:03}", f"b{i:03}"))
    got = similarity.near_duplicate_postings(spark.createDataFrame(rows, "job_id string, description_snippet string")).collect()
    assert {(r.job_id_a, r.job_id_b) for r in got} == wanted


def test_lines_are_standardized_once_for_all_editions(spark, scratch, monkeypatch):
    steps, report = [], '{"total_jobs_analyzed": 0, "insights": {"skill_salary_premium": {"market_median": [{"market_median": null}]}, "top_skills": {"data": []}, "role_growth": {"data": []}}}'
    whole = cleaning.normalize_strings
    monkeypatch.setattr(cleaning, "normalize_strings", lambda lines: steps.append(1) or whole(lines))
    monkeypatch.setattr(editions.reports, "insight_report", lambda *_: (None, report))
    lines = _lines(spark, 2).withColumn("scraped_at", F.format_string("2025-0%d-03T10:00:00", F.col("line_no") + 1))
    rules = [spark.range(0).select(*[F.lit("").alias(c) for c in names]) for names in (("alias", "canonical"), ("term",))]
    assert editions.monthly_editions(lines, *rules, f"{scratch}/editions").count() == 2
    assert len(steps) == 1


def test_grouping_postings_by_their_facts_needs_no_sort(spark, monkeypatch):
    """Sorting keys together with all facts took memory for ten copies of each posting."""
    plans, keep = {}, reposts.materialize
    monkeypatch.setattr(reposts, "materialize", lambda df, name: plans.update({name: df._jdf.queryExecution().toString()}) or keep(df, name))
    reposts.reposts_under_new_ids(_lines(spark, 3))
    assert "SortAggregate" not in plans["agreeing-postings"]
