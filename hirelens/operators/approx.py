"""Bounded-memory summaries for inputs too large for exact per-group work."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.dates import week_start
from hirelens.functions.text import strip_ws

QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def approx_salary_quantiles(jobs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Salary deciles and quartiles per role from a Greenwald-Khanna summary
    (``percentile_approx``): each value is one of the role's salaries with
    rank error at most count / ``accuracy`` (0.01% by default), and the
    summary's size does not grow with the role's row count."""
    base = jobs.where(F.col("salary_midpoint").isNotNull() & F.col("role_category").isNotNull())
    agg = base.groupBy("role_category").agg(
        F.count(F.lit(1)).alias("count"),
        F.percentile_approx("salary_midpoint", list(QUANTILES), accuracy).alias("q"))
    return agg.select("role_category", F.col("count").cast("bigint"),
                      *[F.col("q")[i].alias(f"p{int(round(q * 100))}") for i, q in enumerate(QUANTILES)])


def approx_distinct_employers_per_skill(jobs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per skill: exact posting count and a HyperLogLog++ estimate of distinct
    employers (relative standard deviation ``rsd``). Each posting row holds
    its company and skill list, so no join between pairs and postings."""
    rows = jobs.select(strip_ws(F.col("company")).alias("company"), F.explode("skills_list").alias("skill"))
    agg = rows.groupBy("skill").agg(F.count(F.lit(1)).alias("postings"),
                                    F.approx_count_distinct("company", rsd).alias("employers"))
    return agg.select("skill", F.col("postings").cast("bigint"), F.col("employers").cast("double"))


def approx_top_skills(jobs: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Skills listed on at least ``min_share`` of postings, with their counts.

    Counting is distributed: each task keeps one counter per skill it has
    seen (spilling if needed) and partial counts are merged per skill, so
    memory per task is bounded by the number of distinct skills, not by
    rows. The counts are therefore exact, which meets any error bound."""
    n = jobs.agg(F.count(F.lit(1)).alias("n"))
    counts = (jobs.select(F.explode("skills_list").alias("skill"))
                  .groupBy("skill").agg(F.count(F.lit(1)).alias("job_count")))
    x = counts.crossJoin(F.broadcast(n))
    return x.where(F.col("job_count") >= F.lit(min_share) * F.col("n")).select(
        "skill", F.col("job_count").cast("bigint"))


def weekly_employers(jobs: DataFrame, precision: int = 14) -> DataFrame:
    """``skill, week, postings, seen``: one summary for each skill and week with postings.

    ``seen`` is a mergeable sketch of the employers (HyperLogLog, relative
    error 1.04 / 2^(precision / 2), thus 0.8%), of some kilobytes at most.
    Postings without skills are summed up under a null skill, so that no week is missing."""
    rows = jobs.select(week_start(F.col("date_posted")).alias("week"), strip_ws(F.col("company")).alias("company"), "skills_list")
    rows = rows.where("week IS NOT NULL").select("week", "company", F.explode_outer(F.array_distinct("skills_list")).alias("skill"))
    return rows.groupBy("skill", "week").agg(F.count(F.lit(1)).alias("postings"), F.hll_sketch_agg("company", F.lit(precision)).alias("seen"))


def employer_reach_by_period(summaries: DataFrame) -> DataFrame:
    """``skill, first_week, last_week, postings, employers`` for every period of whole weeks, from ``weekly_employers`` alone.

    A period grows week by week, and each week's sketch is merged into that of
    the period before it, so no summary is merged twice for one first week."""
    weeks = summaries.select("week").distinct()
    # The calendar is one row: its length is the number of weeks.
    calendar = weeks.agg(F.array_sort(F.collect_list("week")).alias("weeks"))
    listed = summaries.where("skill IS NOT NULL").withColumn("next", F.lead("week").over(Window.partitionBy("skill").orderBy("week")))
    listed = listed.crossJoin(F.broadcast(calendar))
    grown = listed.select("skill", "week", "next", "postings", "seen", "weeks", F.explode(F.filter("weeks", lambda w: w <= F.col("week"))).alias("first_week"))
    period = Window.partitionBy("skill", "first_week").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    merged = grown.select("skill", "first_week", "week", "next", "weeks", F.sum("postings").over(period).alias("postings"),
                          F.hll_sketch_estimate(F.hll_union_agg("seen").over(period)).cast("double").alias("employers"))
    # Until the skill's next week, longer periods add nothing.
    same = F.filter("weeks", lambda w: (w >= F.col("week")) & (F.col("next").isNull() | (w < F.col("next"))))
    return merged.select("skill", "first_week", F.explode(same).alias("last_week"), "postings", "employers")
