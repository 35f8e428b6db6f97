"""Skill bundles, related skills and employer reach against plain versions. All postings are made up."""

import datetime as dt
import itertools

import numpy as np
import pytest

from hirelens.operators import approx, skill_sets

LISTS = "skills_list array<string>"


def _lists(seed: int, count: int, skills: str = "ABCDEFGHIJ"):
    rng = np.random.default_rng(seed)
    odds = np.linspace(0.7, 0.05, len(skills))
    rows = [[s for s, p in zip(skills, odds) if rng.random() < p] for _ in range(count)]
    return [r + ["Z"] if {"B", "C"} <= set(r) else r for r in rows]  # Z comes with B and C, and only with them


@pytest.mark.parametrize("count, percent", [(300, 1), (7, 1), (250, 10)])
def test_bundles_are_all_closed_frequent_sets(spark, count, percent):
    rows = _lists(count, count) + [None, []]
    sets, total = [frozenset(r or []) for r in rows], len(rows)
    names = sorted(set().union(*sets))
    expected = {}
    for size in range(3, len(names) + 1):
        for chosen in itertools.combinations(names, size):
            holders = [s for s in sets if s >= set(chosen)]
            if holders and len(holders) * 100 >= percent * total and frozenset.intersection(*holders) == set(chosen):
                chance = np.prod([sum(n in s for s in sets) / total for n in chosen])
                expected["|".join(chosen)] = (size, len(holders), len(holders) / total / chance)
    got = {r.skills: (r.num_skills, r.postings, pytest.approx(r.lift)) for r in
           skill_sets.skill_bundles(spark.createDataFrame([(r,) for r in rows], LISTS), percent).collect()}
    assert expected and expected == got


def test_no_postings_have_no_bundles_or_relatives(spark):
    for rows in ([], [(None,), ([],)], [(["A", "B"],)]):
        jobs = spark.createDataFrame(rows, LISTS)
        assert skill_sets.skill_bundles(jobs).count() == 0 and skill_sets.related_skills(jobs).count() == 0


@pytest.mark.parametrize("most_sent", [skill_sets.MOST_SENT_LINKS, 0])
def test_related_skills_match_a_dense_solution(spark, monkeypatch, most_sent):
    monkeypatch.setattr(skill_sets, "MOST_SENT_LINKS", most_sent)
    rows = _lists(3, 200) + [["apart 1", "apart 2"]] * 20 + [["rare", "A"]] * 3 + [["alone"]] * 30
    held = {n: sum(n in r for r in rows) for n in sorted(set().union(*rows))}
    names = [n for n, k in held.items() if k >= 15 and n != "alone"]
    has = np.array([[n in r for n in names] for r in rows], float)
    links = has.T @ has
    np.fill_diagonal(links, 0)
    steps = links / links.sum(1, keepdims=True)
    visits = 0.15 * np.linalg.inv(np.eye(len(names)) - 0.85 * steps)
    scores = visits / (links.sum(1) / links.sum())
    expected = {}
    for i, skill in enumerate(names):
        ranked = sorted((-round(scores[i, j], 9), names[j]) for j in range(len(names)) if j != i and scores[i, j] > 1e-12)
        expected |= {(skill, other): pytest.approx(-score, rel=1e-6) for score, other in ranked[:4]}
    got = skill_sets.related_skills(spark.createDataFrame([(r,) for r in rows], LISTS), most=4).collect()
    assert {(r.skill, r.related): r.score for r in got} == expected
    assert ("apart 1", "apart 2") in expected


def test_employer_reach_of_every_period(spark):
    rng = np.random.default_rng(4)
    monday = dt.date(2025, 1, 6)
    weeks = [0, 1, 2, 4, 5, 9]  # some weeks have no postings
    rows = [(monday + dt.timedelta(7 * weeks[rng.integers(5)] + int(rng.integers(7))), f" c{rng.integers(3000)}", [s for s in "ABC" if rng.random() < 0.5])
            for _ in range(6000)] + [(monday + dt.timedelta(63), "c1", []), (monday, None, ["D"]), (None, "c1", ["A"])]
    jobs = spark.createDataFrame(rows, "date_posted date, company string, skills_list array<string>")
    got = {tuple(r)[:3]: (r.postings, r.employers) for r in approx.employer_reach_by_period(approx.weekly_employers(jobs)).collect()}
    expected = {}
    for a, b in itertools.combinations_with_replacement(weeks, 2):
        first, last = monday + dt.timedelta(7 * a), monday + dt.timedelta(7 * b)
        inside = [r for r in rows if r[0] and first <= r[0] < last + dt.timedelta(7)]
        for skill in "ABCD":
            listed = [r[1] for r in inside if skill in r[2]]
            if listed:
                expected[skill, first, last] = (len(listed), len({c for c in listed if c}))
    assert got.keys() == expected.keys()
    for key, (postings, employers) in expected.items():
        assert got[key][0] == postings and abs(got[key][1] - employers) <= 0.05 * employers, key
