"""How demand develops: lasting shifts for skills, trend and weekday pattern for roles, and how long postings stay listed."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.dates import parse_iso_date, week_start
from hirelens.operators.cleaning import normalize_strings

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need no installed package

#: What a further segment must save to count as a shift.
BREAK_COST = 15.0
#: A posting not seen for longer than this before the latest run has closed.
LISTED_DAYS = 30
#: How smooth a daily trend is.
SMOOTHNESS = 10_000.0


def segments(listing: np.ndarray, postings: np.ndarray, break_cost: float = BREAK_COST) -> list:
    """Bounds of the cheapest division of a series of shares into stretches of one level, of equals the shortest.

    A stretch costs twice its negative log likelihood. Starts that can never
    again be part of the best division are dropped on the way, so a series of
    regular shifts takes time in proportion to its length.
    """
    k, n = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (listing, postings))
    part = lambda count, whole: np.where(count > 0, count * np.log(np.where(count > 0, count, 1) / whole), 0.0)
    best, cuts, before, starts = [-break_cost], [0], [0], np.array([0])
    for end in range(1, len(k)):
        inside, whole = k[end] - k[starts], n[end] - n[starts]
        cost = np.array(best)[starts] - 2 * (part(inside, whole) + part(whole - inside, whole))
        total = cost + break_cost
        ties = np.flatnonzero(total <= total.min() + 1e-9)
        choice = ties[np.argmin(np.array(cuts)[starts[ties]])]
        best.append(float(total[choice]))
        cuts.append(cuts[starts[choice]] + 1)
        before.append(int(starts[choice]))
        starts = np.append(starts[cost <= total.min() + 1e-9], end)
    bounds = [len(k) - 1]
    while bounds[-1]:
        bounds.append(before[bounds[-1]])
    return bounds[::-1]


def skill_demand_breaks(jobs: DataFrame, break_cost: float = BREAK_COST) -> DataFrame:
    """``skill, first_week, last_week, postings, share_pct``: stretches of weeks in which a skill's share kept its level."""
    jobs = jobs.select(week_start(F.col("date_posted")).alias("week"), F.array_distinct("skills_list").alias("skills"))
    weekly = jobs.groupBy("week").count().toArrow().sort_by("week")  # one row for each week of the calendar
    weeks, totals = weekly["week"].to_pylist(), weekly["count"].to_numpy()
    place = {week: i for i, week in enumerate(weeks)}

    def cut(skills: pa.Array, listed: pa.Array) -> pa.Array:
        out = []
        for counts in listed.to_pylist():
            series = np.zeros(len(weeks), np.int64)
            for entry in counts:
                series[place[entry["week"]]] = entry["postings"]
            bounds = segments(series, totals, break_cost)
            out.append([{"first_week": weeks[a], "last_week": weeks[b - 1], "postings": int(series[a:b].sum()),
                         "share_pct": float(series[a:b].sum() / totals[a:b].sum() * 100)} for a, b in zip(bounds, bounds[1:])])
        return pa.array(out, pa.list_(pa.struct([("first_week", pa.date32()), ("last_week", pa.date32()), ("postings", pa.int64()), ("share_pct", pa.float64())])))

    counts = jobs.select("week", F.explode("skills").alias("skill")).groupBy("skill", "week").agg(F.count(F.lit(1)).alias("postings"))
    series = counts.groupBy("skill").agg(F.collect_list(F.struct("week", "postings")).alias("listed"))
    found = F.arrow_udf(cut, "array<struct<first_week:date,last_week:date,postings:long,share_pct:double>>")("skill", "listed")
    return series.select("skill", F.inline(found))


def split_series(counts: np.ndarray, weekday: np.ndarray, smoothness: float = SMOOTHNESS) -> tuple:
    """``(trend, weekday effect)`` of a daily series, as ``posting_seasonality`` defines them."""
    size = len(counts)
    bend = np.diff(np.eye(size), 2, axis=0) if size > 2 else np.zeros((0, size))
    days = np.eye(7)[weekday]
    # The trend follows from the weekday effects; what it leaves over of each side is all they must explain.
    smooth = np.linalg.solve(np.eye(size) + smoothness * bend.T @ bend, np.column_stack([counts, days]))
    rest = np.column_stack([counts, days]) - smooth
    effects = np.linalg.pinv(days.T @ rest[:, 1:], rcond=1e-9) @ (days.T @ rest[:, 0])
    return smooth[:, 0] - smooth[:, 1:] @ effects, days @ effects


def posting_seasonality(jobs: DataFrame, smoothness: float = SMOOTHNESS) -> DataFrame:
    """``role_category, day, postings, trend, weekday_effect, remainder`` for each role and calendar day.

    The three parts add up to the day's postings. The trend bends as little as
    ``smoothness`` asks, weekday effects sum to zero over a week, and the
    remainder is as small as both allow.
    """
    first, last = jobs.agg(F.min("date_posted"), F.max("date_posted")).first()
    if first is None:
        first = last = np.datetime64("1970-01-01").item()  # no rows follow
    days = np.arange(np.datetime64(first), np.datetime64(last) + 1)
    weekday = (days.astype(int) + 3) % 7

    def split(role: tuple, counted: pa.Table) -> pa.Table:
        counts = np.zeros(len(days))
        counts[counted["date_posted"].cast(pa.int32()).to_numpy() - days[0].astype(int)] = counted["count"].to_numpy()
        trend, effect = split_series(counts, weekday, smoothness)
        return pa.table({"role_category": pa.array([role[0].as_py()] * len(days), pa.string()), "day": pa.array(days, pa.date32()),
                         "postings": pa.array(counts.astype(np.int64)), "trend": trend, "weekday_effect": effect, "remainder": counts - trend - effect})

    return jobs.groupBy("role_category", "date_posted").count().groupBy("role_category").applyInArrow(
        split, "role_category string, day date, postings long, trend double, weekday_effect double, remainder double")


def posting_lifetime(raw: DataFrame, listed_days: int = LISTED_DAYS) -> DataFrame:
    """``role_category, days, at_risk, closed, listed_share``: how long postings stay listed.

    A posting seen until shortly before the latest run may still be listed; its
    age counts as a lower bound (the Kaplan-Meier estimate). Role and date are
    those of the posting's first line.
    """
    lines = normalize_strings(raw.select("line_no", "job_id", "role_category", "date_posted", "scraped_at"))
    seen = F.to_date(F.coalesce(F.try_to_timestamp("scraped_at", F.lit("yyyy-MM-dd'T'HH:mm:ss")), F.try_to_timestamp("scraped_at")))
    lines = lines.select("line_no", "job_id", "role_category", parse_iso_date(F.col("date_posted")).alias("posted"), seen.alias("seen"))
    latest = lines.agg(F.max("seen").alias("latest"))
    postings = lines.where(F.col("job_id").isNotNull()).groupBy("job_id").agg(
        F.min_by(F.struct("role_category", "posted"), "line_no").alias("told"), F.max("seen").alias("seen"))
    postings = postings.select("told.*", "seen").dropna().crossJoin(F.broadcast(latest))  # one row
    days = F.greatest(F.datediff("seen", "posted"), F.lit(0)).alias("days")
    counts = postings.groupBy("role_category", days).agg(
        F.count(F.lit(1)).alias("postings"), F.count(F.when(F.datediff("latest", "seen") > listed_days, 1)).alias("closed"))
    # From here on there is one row for each role and number of days.
    by_role = Window.partitionBy("role_category")
    older = counts.withColumn("at_risk", F.sum("postings").over(by_role.orderBy(F.desc("days")))).where("closed > 0")
    share = F.product(1 - F.col("closed") / F.col("at_risk")).over(by_role.orderBy("days"))
    return older.select("role_category", "days", "at_risk", "closed", share.alias("listed_share"))
