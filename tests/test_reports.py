"""Cleaning report, insight report and the end-to-end run."""

import json
import os

from hirelens import tasks
from hirelens.plans import reports, run
from hirelens.sources import tables


def test_cleaning_report_is_consistent(spark, small_dir):
    rep = tasks.cleaning_report(spark, small_dir).collect()
    assert len(rep) == 1
    r = rep[0]
    assert [s.step for s in r.steps] == ["deduplication", "remove_invalid"]
    assert r.steps[0].rows_after == r.steps[1].rows_before
    assert r.raw_shape.cols == 27 and r.final_shape.cols == 38
    assert r.raw_shape.rows == r.steps[0].rows_before
    assert r.final_shape.rows == r.steps[1].rows_after == tasks.clean_postings_table(spark, small_dir).count()
    prof = {x.column_name: x.null_count for x in tasks.null_profile(spark, small_dir).collect()}
    assert dict(r.null_summary) == prof


def test_insight_report_has_twelve_entries(spark, small_dir):
    res = tasks.cleaned(spark, small_dir)
    summary, doc = reports.insight_report(spark, res.jobs, res.pairs)
    rows = summary.collect()
    assert [r.key for r in rows] == list(reports.REPORT_KEYS)
    assert all(r.error is None for r in rows)
    parsed = json.loads(doc)
    assert parsed["total_jobs_analyzed"] == res.jobs.count()
    assert set(parsed["insights"]) == set(reports.REPORT_KEYS)
    assert parsed["insights"]["top_skills"]["data"][0]["rank"] == 1
    assert "weekly_total" in parsed["insights"]["hiring_velocity"]
    assert rows[0].data_rows == tasks.role_growth(spark, small_dir).count()


def test_failing_analysis_is_isolated(spark, small_dir):
    res = tasks.cleaned(spark, small_dir)
    broken = res.pairs.drop("role_category")
    summary, doc = reports.insight_report(spark, res.jobs, broken)
    errors = {r.key: r.error for r in summary.collect()}
    assert errors["role_growth"] is None
    assert errors["skills_by_role"] is not None or all(e is not None for e in errors.values())


def test_end_to_end_publishes_only_complete_runs(spark, small_dir, scratch):
    out = os.path.join(scratch, "e2e")
    result = {r.output: r.rows for r in run.end_to_end_run(
        spark, tables.raw_postings(spark, small_dir), tables.skill_aliases(spark, small_dir),
        tables.blocked_skills(spark, small_dir), out).collect()}
    assert result["insight_report"] == 12 and result["cleaning_report"] == 1
    latest = run.latest_run(spark, out)
    jobs, pairs = run.read_clean_tables(spark, f"{latest}/jobs", f"{latest}/pairs")
    assert jobs.count() == result["jobs"] and pairs.count() == result["pairs"]
    doc = json.loads("".join(r.value for r in spark.read.text(f"{latest}/insight_report").collect()))
    assert len(doc["insights"]) == 12
