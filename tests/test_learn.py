"""Learned jobs, checked on held-out postings."""

from pyspark.sql import functions as F

from hirelens import tasks


def test_role_from_title_covers_every_card(spark, small_dir):
    out = tasks.role_from_title(spark, small_dir)
    roles = {r.role_category for r in tasks.cleaned(spark, small_dir).jobs.select("role_category").distinct().collect()}
    rows = out.collect()
    assert len(rows) == tasks.extract_job_cards(spark, small_dir).count()
    assert all(r.predicted_role in roles for r in rows)


def test_salary_estimate_rows(spark, small_dir):
    jobs = tasks.cleaned(spark, small_dir).jobs
    out = tasks.salary_estimate(spark, small_dir).collect()
    assert len(out) == jobs.where(F.col("salary_midpoint").isNull()).count()
    assert all(30000 <= r.estimated_salary <= 600000 for r in out)
