"""Pay ranks, pay at posting time, demand shifts, seasons and lifetimes against plain versions. All postings are made up."""

import datetime as dt
import math
import statistics

import numpy as np
import pytest

from hirelens.operators import demand, pay, pooling
from hirelens.schemas import RAW_NAMES, RAW_SCHEMA

PAID = "company string, salary_midpoint double, role_category string, seniority string, location string, skills_list array<string>"


@pytest.mark.parametrize("most_local", [0, pooling.MOST_LOCAL])
def test_employer_effects_match_a_dense_solution(spark, monkeypatch, most_local):
    monkeypatch.setattr(pooling, "MOST_LOCAL", most_local)
    rng = np.random.default_rng(5)
    pick = lambda *values: values[rng.integers(len(values))]
    rows = []
    for i in range(500):
        company = pick("big", "big", "big", "mid", "mid", *(f"c{j}" for j in range(40)))
        skills = [s for s in "ABC" if rng.random() < 0.4] + (["D", "E"] if rng.random() < 0.5 else []) + (["rare"] if i < 14 else [])
        rows.append((company, float(rng.integers(60, 220)) * 1000, pick("r1", "r2", "r3"), pick("s1", "s2", None), pick("x", "y", "z", None), skills))
    rows += [("lucky", 900000.0, "r1", "s1", "x", ["A"]), ("unpaid", None, "r1", "s1", "x", ["A"]), ("own place", 90000.0, "r1", "s1", "alone", None)]
    got = pay.employer_pay_rank(spark.createDataFrame(rows, PAID)).collect()

    paid = [r for r in rows if r[1]]
    stated = [[*zip("rsl", r[2:5]), *(("skill", s) for s in r[5] or [] if s != "rare"), ("company", r[0])] for r in paid]
    values = sorted({v for s in stated for v in s}, key=str)
    x = np.array([[v in s for v in values] for s in stated], float)
    y = np.log([r[1] for r in paid])
    employers = np.array([v[0] == "company" for v in values])
    penalty = math.sqrt(pay.POOLING) * np.eye(len(values))[employers]
    x1 = np.column_stack([np.ones(len(x)), x])
    solved = np.linalg.lstsq(np.vstack([x1, np.column_stack([np.zeros(len(penalty)), penalty])]), np.concatenate([y, np.zeros(len(penalty))]), rcond=1e-11)[0][1:]
    expected = {v[1]: math.exp(e) for v, e in zip(values, solved) if v[0] == "company"}
    assert {r.company for r in got} == set(expected) and abs(sum(math.log(r.pay_ratio) for r in got)) < 1e-7
    for r in got:
        assert abs(r.pay_ratio - expected[r.company]) < 1e-7, r
        assert r.postings == sum(p[0] == r.company for p in paid)
        assert r.pay_rank == 1 + sum(o.pay_ratio > r.pay_ratio for o in got)
    assert pay.employer_pay_rank(spark.createDataFrame([], PAID)).count() == 0


def test_one_lucky_posting_does_not_rank_an_employer_first(spark):
    rows = [("steady", 150000.0, "r", "s", "x", [])] * 60 + [(f"e{i}", 100000.0, "r", "s", "x", []) for i in range(60)] + [("lucky", 160000.0, "r", "s", "x", [])]
    first = pay.employer_pay_rank(spark.createDataFrame(rows, PAID)).where("pay_rank = 1").collect()
    assert [r.company for r in first] == ["steady"]


def test_later_postings_never_change_pay_at_posting(spark):
    rng = np.random.default_rng(6)
    day = lambda: dt.date(2025, 1, 1) + dt.timedelta(int(rng.integers(40)))
    rows = [(str(i), "ab"[i % 2], day(), None if i % 5 == 0 else float(rng.integers(50, 90)) * 1000) for i in range(400)]
    schema = "job_id string, role_category string, date_posted date, salary_midpoint double"
    got = {r.job_id: r for r in pay.pay_at_posting(spark.createDataFrame(rows, schema)).collect()}
    for job, role, posted, salary in rows:
        earlier = [r[3] for r in rows if r[1] == role and r[2] < posted and r[3]]
        assert got[job].earlier_salaries == len(earlier)
        assert got[job].earlier_median == (statistics.median(earlier) if earlier else None)
    half = [r for r in rows if r[2] < dt.date(2025, 1, 20)]
    assert {r.job_id: r for r in pay.pay_at_posting(spark.createDataFrame(half, schema)).collect()} == {r[0]: got[r[0]] for r in half}


def test_segments_are_the_cheapest():
    def cost(k, n):
        return -2 * sum(c * math.log(c / n) for c in (k, n - k) if c)

    def slow(listing, postings, penalty):
        best = [(0.0, 0, [0])]
        for end in range(1, len(listing) + 1):
            best.append(min((b[0] + cost(sum(listing[s:end]), sum(postings[s:end])) + penalty * (s > 0), b[1] + 1, b[2] + [end])
                            for s, b in enumerate(best)))
        return best[-1]

    rng = np.random.default_rng(7)
    for _ in range(60):
        n = rng.integers(1, 60, rng.integers(1, 25))
        k = rng.binomial(n, np.repeat(rng.choice([0, 0.1, 0.5, 1], 5), 5)[:len(n)])
        total, count, bounds = slow(k, n, 4.0)
        got = demand.segments(k, n, 4.0)
        assert got == bounds or (len(got) - 1 == count and abs(total - sum(
            cost(sum(k[a:b]), sum(n[a:b])) for a, b in zip(got, got[1:])) - 4.0 * (count - 1)) < 1e-7)


def test_planted_shift_is_found_and_flat_demand_left_alone(spark):
    rng = np.random.default_rng(8)
    monday = dt.date(2025, 1, 6)
    rows = [(monday + dt.timedelta(7 * week + int(rng.integers(7))), ["flat"] * (rng.random() < 0.5) + ["shift"] * (rng.random() < (0.1 if week < 12 else 0.4)) + ["every"] * 2)
            for week in range(20) if week != 5 for _ in range(200)]
    got = demand.skill_demand_breaks(spark.createDataFrame(rows, "date_posted date, skills_list array<string>")).orderBy("skill", "first_week").collect()
    assert [(r.skill, (r.first_week - monday).days // 7, (r.last_week - monday).days // 7) for r in got] == [
        ("every", 0, 19), ("flat", 0, 19), ("shift", 0, 11), ("shift", 12, 19)]
    assert got[0].postings == len(rows) and got[0].share_pct == 100.0


def test_planted_trend_and_weekdays_come_back(spark):
    start, days = dt.date(2025, 1, 1), 100
    weekday = [4, 3, 2, 1, 0, -5, -5]
    true = [(start + dt.timedelta(i), 20 + i + weekday[(start + dt.timedelta(i)).weekday()]) for i in range(days)]
    rows = [("r", day) for day, n in true for _ in range(n)] + [("once", start + dt.timedelta(3))]
    got = demand.posting_seasonality(spark.createDataFrame(rows, "role_category string, date_posted date")).orderBy("day").collect()
    role = [r for r in got if r.role_category == "r"]
    assert len(role) == days and len(got) == 2 * days and [r.postings for r in role] == [n for _, n in true]
    assert all(abs(r.trend + r.weekday_effect + r.remainder - r.postings) < 1e-7 for r in got)
    assert max(abs(r.weekday_effect - weekday[r.day.weekday()]) for r in role) < 1e-4
    for day in range(7):
        assert abs(sum(r.remainder for r in role if r.day.weekday() == day)) < 1e-6
    # No other split is better: the penalised equations hold.
    bend = np.diff(np.eye(days), 2, axis=0)
    trend = np.array([r.trend for r in role])
    assert np.abs(demand.SMOOTHNESS * bend.T @ bend @ trend - np.array([r.remainder for r in role])).max() < 1e-5
    assert demand.posting_seasonality(spark.createDataFrame([], "role_category string, date_posted date")).count() == 0


def test_lifetimes_of_listed_postings_are_lower_bounds(spark):
    line = lambda n, job, posted, seen, role="r": tuple({"line_no": n, "job_id": job, "date_posted": posted, "scraped_at": seen, "role_category": role}.get(c) for c in RAW_NAMES)
    rows = [line(1, "a", "2025-01-01", "2025-01-11T00:00:00"), line(1, "a", "2025-01-01", "2025-01-11T00:00:00"),
            line(2, "b", "2025-01-01", "2025-01-05T00:00:00"), line(3, "b", "2024-01-01", "2025-01-21T00:00:00", "other"),
            line(4, "c", "2025-01-25", "2025-01-20T09:00:00"), line(5, "d", "2025-02-20", "2025-03-01T00:00:00"),
            line(6, "e", "2025-01-01", "never"), line(7, None, "2025-01-01", "2025-03-02T00:00:00"), line(8, "f", "soon", "2025-03-01T00:00:00")]
    got = demand.posting_lifetime(spark.createDataFrame(rows, RAW_SCHEMA)).orderBy("days").collect()
    assert [tuple(r) for r in got] == [("r", 0, 4, 1, 0.75), ("r", 10, 2, 1, 0.375), ("r", 20, 1, 1, 0.0)]
