"""Cleaning rules on small hand-built rows (values worked out by hand)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hirelens.functions import skills as skill_fns
from hirelens.operators import cleaning, dedup, features, insights, validation
from hirelens.schemas import RAW_SCHEMA
from hirelens.sources.raw import conform_raw

RULES = skill_fns.SkillRules(
    aliases={"py": "Python", "python3": "Python", "postgres": "SQL", "gcp": "GCP", "pl/sql": "SQL",
             "sklearn": "scikit-learn"},
    blocked=("agile", "jira"))


def _raw(spark, rows):
    """Raw lines from dicts; unspecified columns are null."""
    names = RAW_SCHEMA.names
    data = [tuple(r.get(n) for n in names) for r in rows]
    return conform_raw(spark.createDataFrame(data, RAW_SCHEMA))


def test_keep_first_by_id_then_content(spark):
    rows = [dict(job_id="a", title="T", company="Acme", line_no=1),
            dict(job_id="a", title="U", company="Beta", line_no=2),
            dict(job_id=None, title="V", line_no=3),
            dict(job_id=None, title="W", line_no=4),
            dict(job_id="b", title="T", company=" Acme", line_no=5),
            dict(job_id="c", title="T", company="Acme", line_no=6),
            dict(job_id="d", title="X", line_no=7), dict(job_id="d", title="X", line_no=7)]
    out = sorted(r.line_no for r in dedup.dedup_postings(_raw(spark, rows)).collect())
    assert out == [1, 3, 5, 7]


def test_na_tokens_and_trimming(spark):
    raw = _raw(spark, [dict(title=t, line_no=i) for i, t in enumerate([" x ", " nan ", "None", "  ", "NA", " NA", "\xa0y\t"])])
    got = [r.title for r in cleaning.normalize_strings(raw).orderBy("line_no").collect()]
    assert got == ["x", None, None, None, None, "NA", "y"]


def test_remote_dates_salary_and_bands(spark):
    raw = _raw(spark, [
        dict(remote_type="WFH", date_posted="2024-12-30", salary_midpoint="14", line_no=1),
        dict(remote_type="In Office", date_posted="unknown", salary_midpoint="15", line_no=2),
        dict(remote_type="Flexible", date_posted="2025-02-30", salary_midpoint="299", line_no=3),
        dict(remote_type=None, date_posted="2025/03/04", salary_midpoint="300", line_no=4),
        dict(salary_midpoint="30000", line_no=5), dict(salary_midpoint="600000", line_no=6),
        dict(salary_midpoint="600001", line_no=7), dict(salary_midpoint="tbd", line_no=8),
        dict(salary_midpoint="80000", line_no=9), dict(salary_midpoint="80001", line_no=10),
        dict(salary_midpoint="280000", line_no=11), dict(salary_midpoint="280001", line_no=12),
        dict(salary_midpoint="-1", line_no=13), dict(salary_midpoint="1.25e5", line_no=14),
        dict(salary_midpoint="$145,000", line_no=15), dict(salary_midpoint="NaN", line_no=16),
    ])
    df = cleaning.clean_salary(cleaning.parse_posting_dates(cleaning.normalize_remote_type(
        cleaning.normalize_strings(raw)))).orderBy("line_no").collect()
    assert [r.remote_type for r in df[:4]] == ["Remote", "On-site", "Flexible", None]
    assert (df[0].date_posted, df[0].year_month, df[0].week) == (dt.date(2024, 12, 30), "2024-12", 1)
    assert all(r.date_posted is None and r.week is None for r in df[1:4])
    assert [r.salary_midpoint for r in df] == [None, 31200.0, None, None, 30000.0, 600000.0, None, None,
                                               80000.0, 80001.0, 280000.0, 280001.0, None, 125000.0, None, None]
    assert [r.salary_band for r in df[8:12]] == ["<$80k", "$80-110k", "$210-280k", "$280k+"]


@pytest.mark.parametrize("text,expected", [
    ("py;Python3, jira", ["Python"]),
    ("SQL,AWS", ["Aws", "Sql"]),
    ("postgres,gcp", ["GCP", "SQL"]),
    ("R,A/B Testing,pl/sql,scikit-learn", ["B Testing", "Pl", "Scikit-Learn", "Sql"]),
    ("Agile,R", []),
    (None, []),
    (" node.js | c++ |3d modeling", ["3D Modeling", "C++", "Node.Js"]),
])
def test_skill_lists(spark, text, expected):
    df = spark.createDataFrame([(text,)], "skills string")
    r = cleaning.normalize_skills(df, RULES).first()
    assert r.skills_list == expected
    assert r.num_skills == len(expected) and r.skills_clean == "|".join(expected)


def test_flags_compare_exact_names(spark):
    df = spark.createDataFrame([("SQL,AWS",), ("postgres,gcp",)], "skills string")
    rows = cleaning.normalize_skills(df, RULES).collect()
    assert (rows[0].requires_sql, rows[0].requires_cloud) == (False, False)
    assert (rows[1].requires_sql, rows[1].requires_cloud) == (True, True)


def test_stale_cutoff_and_rules(spark):
    as_of = dt.date(2025, 6, 30)
    rows = [(1, "t", "c", "r", as_of - dt.timedelta(days=179), 1),
            (2, "t", "c", "r", as_of - dt.timedelta(days=180), 1),
            (3, "t", "c", "r", as_of + dt.timedelta(days=1), 1),
            (4, None, "c", "r", as_of, 1), (5, "t", "c", "r", None, 1), (6, "t", "c", "r", as_of, 0)]
    df = spark.createDataFrame(rows, "line_no long, title string, company string, role_category string, "
                                     "date_posted date, num_skills int")
    got = {r.line_no: r.reason for r in validation.with_reason(df, as_of).collect()}
    assert got == {1: None, 2: "stale_or_undated", 3: None, 4: "missing_field", 5: "stale_or_undated",
                   6: "no_skills"}


def test_role_median_comparison(spark):
    df = spark.createDataFrame([("r", 100000.0), ("r", 200000.0), ("r", None), ("s", None)],
                               "role_category string, salary_midpoint double")
    got = sorted((r.salary_midpoint or 0, r.salary_vs_median_pct) for r in features.with_role_median(df).collect())
    assert got == [(0, None), (0, None), (100000.0, -33.3), (200000.0, 33.3)]


def test_analysis_examples(spark):
    jobs = spark.createDataFrame(
        [("A", 1), ("A", 2), ("B", 5), ("B", 6), ("B", 40), ("C", 40), ("C", 60)],
        "role_category string, days_since_posted int")
    g = {r.role: r.growth_index for r in insights.role_growth(jobs).collect()}
    assert g["A"] == 49900.0
    sal = spark.createDataFrame([("r", float(x)) for x in (100000, 200000, 400000, 1000000)],
                                "role_category string, salary_midpoint double")
    w = insights.salary_range_width(sal).first()
    assert (w.p10, w.median, w.p90, w.range_width) == (130000.0, 300000.0, 820000.0, 690000.0)
    lists = spark.createDataFrame([("1", ["Git", "PyTorch", "RAG"]), ("2", ["RAG"]), ("3", ["Git"])],
                                  "job_id string, skills_list array<string>")
    co = insights.skill_cooccurrence(lists).collect()
    assert [(r.skill, r.co_occurrence_count, r.pct_of_llm_jobs) for r in co] == [("Git", 1, 50.0)]
    weeks = spark.createDataFrame([(dt.date(2025, 3, 3),)] * 10 + [(dt.date(2025, 3, 19),)] * 15, "date_posted date")
    wk = insights.weekly_totals(weeks).orderBy("week_start").collect()
    assert [r.wow_change_pct for r in wk] == [None, 50.0]
    gap = insights.remote_gap_pct(spark.createDataFrame([("On-site", 100000.0)], "remote_type string, median_salary double"))
    assert gap.first().gap_pct == -100.0
