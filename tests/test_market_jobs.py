"""Pay drivers, card coverage, the combined table and report editions. Most postings and cards here are made up."""

import datetime as dt
import json
import os

import numpy as np
from pyspark.sql import functions as F
from hirelens.operators import drivers, history, insights, similarity
from hirelens.plans import editions
from hirelens.plans.clean import clean_postings
from hirelens.schemas import RAW_NAMES, RAW_SCHEMA
from hirelens.sources import tables

PAID = "salary_midpoint double, role_category string, seniority string, company_tier string, location string, remote_type string, skills_list array<string>"


def test_salary_drivers_match_dense_least_squares(spark):
    rng = np.random.default_rng(3)
    pick = lambda *values: values[rng.integers(len(values))]
    rows = []
    for i in range(300):
        skills = [s for s in ("A", "B", "C") if rng.random() < 0.4]
        skills += ["D", "E"] if rng.random() < 0.5 else []  # always together
        skills += ["rare"] if i < 14 else []
        rows.append((float(rng.integers(50, 200)) * 1000, pick("r1", "r2", "r3"), pick("s1", "s2", None), pick("t1", "t2"),
                     pick("x", "y", "z", None), pick("Remote", "remote"), skills))
    rows += [(None, "r1", "s1", "t1", "x", "Remote", ["A"]), (90000.0, "only", "alone", "t1", "x", "Remote", [])]
    got = {(r.factor, r.value): r for r in drivers.salary_drivers(spark.createDataFrame(rows, PAID)).collect()}

    paid = [r for r in rows if r[0]]
    stated = [[*zip(drivers.FACTORS, r[1:6]), *(("skill", s) for s in r[6] if s != "rare")] for r in paid]
    values = sorted({v for s in stated for v in s}, key=str)
    x = np.array([[v in s for v in values] for s in stated], float)
    y = np.log([r[0] for r in paid])
    sums = np.array([[c if v[0] == f else 0 for v, c in zip(values, x.sum(axis=0))] for f in drivers.FACTORS])
    effects = np.linalg.lstsq(np.vstack([x - x.mean(axis=0), sums]), np.concatenate([y - y.mean(), np.zeros(5)]), rcond=1e-10)[0]
    assert set(got) == set(values)
    for v, effect, n in zip(values, effects, x.sum(axis=0)):
        assert got[v].postings == n and abs(got[v].effect_pct - np.expm1(effect) * 100) < 1e-6, v
    assert abs(got["skill", "D"].effect_pct - got["skill", "E"].effect_pct) < 1e-9
    assert drivers.salary_drivers(spark.createDataFrame([], PAID)).count() == 0


JOBS = "job_id string, title string, company string, location string, role_category string, salary_midpoint double, salary_band string, date_posted date"
CARDS = "page_id long, card_index int, title string, company string, location string, salary_raw string, fetched_at timestamp_ntz"


def _jobs(spark):
    day = lambda d: dt.date(2025, 5, d)
    return spark.createDataFrame([
        ("b", "Data Engineer", "Acme", "Austin, TX", "Data Engineer", None, None, day(2)),
        ("a", "data  engineer", "ACME", "Austin, TX", "Data Engineer", None, None, day(2)),
        ("0", "Data Engineer", "Acme", "Austin, TX", "Data Engineer", None, None, day(1)),
        (None, "Data Analyst", "Beta", "Boston, MA", "Data Analyst", None, None, day(3)),
        ("c", "Data Analyst", "Beta", None, "Data Analyst", None, None, day(3)),
        ("d", "Data Analyst", "Unknown", "Unknown", "Data Analyst", None, None, day(3))], JOBS)


def _cards(spark):
    at = dt.datetime(2025, 6, 1, 23, 30)
    return spark.createDataFrame([
        (1, 0, " Data  Engineer ", "acme", "AUSTIN, TX", None, at), (1, 1, "Data Analyst", "Beta", "Boston, MA", "$50 an hour", at),
        (1, 2, "Data Analyst", "Unknown", "Unknown", None, at), (2, 0, "Data Analyst", "Beta", "Boston, MA", "$50 an hour", at + dt.timedelta(1))], CARDS)


def test_a_returning_value_starts_a_new_version(spark):
    line = lambda n, at, title, job="j": tuple({"line_no": n, "job_id": job, "scraped_at": at, "title": title}.get(c) for c in RAW_NAMES)
    rows = [line(1, "2025-01-01T00:00:00", "A"), line(2, "2025-01-03T00:00:00", " A "), line(3, "2025-01-02T00:00:00", "B"),
            line(3, "2025-01-02T00:00:00", "B"), line(4, None, "A"), line(5, "2025-01-01T00:00:00", "A", None)]
    got = history.posting_versions(spark.createDataFrame(rows, RAW_SCHEMA)).orderBy("version").collect()
    assert [(r.version, r.title, r.lines, r.valid_from, r.valid_to) for r in got] == [
        (1, "A", 2, None, "2025-01-02T00:00:00"), (2, "B", 1, "2025-01-02T00:00:00", "2025-01-03T00:00:00"),
        (3, "A", 1, "2025-01-03T00:00:00", None)]


def test_later_lines_never_change_an_edition(spark, small_dir, scratch):
    raw = tables.raw_postings(spark, small_dir)
    rule_tables = tables.skill_aliases(spark, small_dir), tables.blocked_skills(spark, small_dir)
    early = raw.where(F.col("scraped_at") < "2025-02")
    whole = editions.monthly_editions(raw.where(F.col("scraped_at") < "2025-03"), *rule_tables, f"{scratch}/editions-whole").collect()
    assert [str(r.edition_date) for r in whole] == ["2025-01-31", "2025-02-28"]
    assert whole[:1] == editions.monthly_editions(early, *rule_tables, f"{scratch}/editions-early").collect()
    jobs = clean_postings(raw.where(F.col("scraped_at") < "2025-03"), *rule_tables, as_of="2025-02-28").jobs
    assert (whole[1].total_jobs, whole[1].market_median) == (jobs.count(), insights.market_median(jobs).first()[0])
    document = json.loads("\n".join(r.value for r in spark.read.text(f"{scratch}/editions-whole/2025-02-28", wholetext=True).collect()))
    assert document["total_jobs_analyzed"] == whole[1].total_jobs > 0 and len(document["insights"]) == 12


def test_editions_cover_every_month():
    assert editions.month_ends(dt.date(2023, 11, 5), dt.date(2024, 2, 1)) == [
        dt.date(2023, 11, 30), dt.date(2023, 12, 31), dt.date(2024, 1, 31), dt.date(2024, 2, 29)]


def test_boilerplate_descriptions_pair_up_without_extra_candidates(spark):
    text = " ".join(f"word{i}" for i in range(50))
    rows = [(f"p{i:03d}", text) for i in range(60)] + [("q", text + " more"), ("r", "something else entirely here")]
    got = similarity.near_duplicate_postings(spark.createDataFrame(rows, "job_id string, description_snippet string")).collect()
    assert len(got) == 60 * 59 // 2 + 60 and len({(r.job_id_a, r.job_id_b) for r in got}) == len(got)
    assert {r.similarity for r in got if r.job_id_b == "q"} == {48 / 49} and all(r.job_id_a < r.job_id_b for r in got)
