"""Employers and postings judged by what the market pays."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens import rules
from hirelens.functions.numeric import round_half_even
from hirelens.operators.pooling import group_effects
from hirelens.plans.storage import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need no installed package

PREDICTORS = ("role_category", "seniority", "location")
#: How strongly employers with few postings are pulled towards the market: as by this many average postings.
POOLING = 10.0


def descending_rank(df: DataFrame, column: str, name: str, parts: int = 64) -> DataFrame:
    """``df`` with the rank of ``column``, largest first, equal values sharing the first rank.

    Values are cut into ranges first, so that no task ranks all rows.
    """
    df = materialize(df, "unranked")
    cuts = sorted(set(df.approxQuantile(column, [i / parts for i in range(1, parts)], 0.001)))
    part = F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<double>"), lambda cut: cut > F.col(column)))
    parted = df.withColumn("_part", part)
    ahead = parted.groupBy("_part").count().select(
        "_part", F.coalesce(F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_ahead"))
    within = F.rank().over(Window.partitionBy("_part").orderBy(F.desc(column)))
    return parted.withColumn("_rank", within).join(F.broadcast(ahead), "_part").select(
        *df.columns, (F.col("_rank") + F.col("_ahead")).cast("long").alias(name))


def employer_pay_rank(jobs: DataFrame, min_postings: int = rules.MIN_SKILL_SALARIES, pooling: float = POOLING) -> DataFrame:
    """``company, postings, pay_ratio, pay_rank``: what each employer pays against the prediction for its postings.

    Log salaries are modelled by role, level, place and the skills that at
    least ``min_postings`` paid postings list; what is left of an employer's
    postings is its effect, pooled towards the market. A ratio of 1.08 means 8%
    above the prediction.
    """
    named = lambda factor, value: F.struct(F.lit(factor).alias("factor"), value.alias("value"))
    skills = F.transform(F.array_distinct("skills_list"), lambda s: named("skill", s))
    paid = jobs.where(F.col("salary_midpoint").isNotNull()).select(
        F.col("company").alias("pool"), F.log(F.col("salary_midpoint") / 100000).alias("y"),
        F.concat(F.array(*[named(c, F.col(c)) for c in PREDICTORS]), F.coalesce(skills, F.array())).alias("stated"))
    effects = group_effects(paid, pooling, lambda value, rows: (value["factor"] != "skill") | (rows >= min_postings))
    ratios = effects.select(F.col("pool").alias("company"), F.col("rows").alias("postings"), F.exp("effect").alias("pay_ratio"))
    return descending_rank(ratios, "pay_ratio", "pay_rank")


def _running_medians(role: tuple, counts: pa.Table) -> pa.Table:
    """For every day of a role, the number and median of the salaries on earlier days."""
    counts = counts.sort_by("date_posted")
    day, first = np.unique(counts["date_posted"].cast(pa.int32()).to_numpy(), return_index=True)
    paid = counts["salary_midpoint"].is_valid().to_numpy()
    salaries, code = np.unique(counts["salary_midpoint"].fill_null(0.0).to_numpy(), return_inverse=True)
    postings = np.where(paid, counts["count"].to_numpy(), 0)
    seen, known, medians = np.zeros(len(salaries), np.int64), [], []
    for start, end in zip(first, [*first[1:], len(code)]):
        up_to = np.cumsum(seen)
        known.append(int(up_to[-1]))
        middle = [(known[-1] + 1) // 2, known[-1] // 2 + 1]  # the same place twice if the number is odd
        medians.append(float(salaries[np.searchsorted(up_to, middle)].mean()) if known[-1] else None)
        np.add.at(seen, code[start:end], postings[start:end])
    return pa.table({"role_category": pa.array([role[0].as_py()] * len(day), pa.string()), "date_posted": pa.array(day, pa.int32()).cast(pa.date32()),
                     "earlier_salaries": pa.array(known, pa.int64()), "earlier_median": pa.array(medians, pa.float64())})


def pay_at_posting(jobs: DataFrame) -> DataFrame:
    """Each posting's salary against the median its role had reached by the day before.

    Later postings, and those of the same day, never change a row. Postings are
    counted by role, day and salary first, so a task holds the distinct salaries
    of a role's days, not its postings.
    """
    counts = jobs.groupBy("role_category", "date_posted", "salary_midpoint").count()
    medians = counts.groupBy("role_category").applyInArrow(
        _running_medians, "role_category string, date_posted date, earlier_salaries long, earlier_median double")
    medians = medians.select(F.col("role_category").alias("_role"), F.col("date_posted").alias("_day"), "earlier_salaries", "earlier_median")
    pct = (F.col("salary_midpoint") - F.col("earlier_median")) / F.col("earlier_median") * F.lit(100.0)
    return jobs.join(medians, F.col("role_category").eqNullSafe(F.col("_role")) & F.col("date_posted").eqNullSafe(F.col("_day"))).select(
        "job_id", "role_category", "date_posted", "salary_midpoint", "earlier_salaries", "earlier_median",
        round_half_even(pct, 1).alias("vs_earlier_pct"))


def pay_transparency(jobs: DataFrame) -> DataFrame:
    """Per state and month, the postings that state a pay range and how wide it is."""
    low, high = F.col("salary_min"), F.col("salary_max")
    stated = F.coalesce((low > 0) & (low <= high) & ~F.isnan(low) & ~F.isnan(high), F.lit(False))
    state = F.nullif(F.regexp_extract("location", r",\s*([A-Z]{2})\z", 1), F.lit(""))
    counted = jobs.groupBy(state.alias("state"), "year_month").agg(
        F.count(F.lit(1)).alias("postings"), F.count(F.when(stated, 1)).alias("with_range"),
        F.median(F.when(stated, (high - low) / low * 100)).alias("median_width_pct"))
    return counted.select("state", "year_month", "postings", "with_range",
                          round_half_even(F.col("with_range") / F.col("postings") * 100, 1).alias("range_pct"), "median_width_pct")
