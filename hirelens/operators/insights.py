"""The twelve labour-market analyses and their extra outputs.

Each function takes the cleaned postings (``jobs``) and/or the posting-skill
pairs and returns one flat DataFrame. Medians and quantiles are exact with
linear interpolation (``median``/``percentile``: partial value-count maps,
merged per group). Null group keys are dropped from per-group tables. Ties
in rankings are broken by name, ascending in code-point order. Rankings use
``row_number`` over an ordered window followed by a filter, which Spark
plans as a per-partition top-k before a single small exchange.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens import rules
from hirelens.functions.dates import week_start
from hirelens.functions.numeric import round_half_even


def _top(df: DataFrame, k: int, order, partition=None) -> DataFrame:
    w = Window.orderBy(*order) if partition is None else Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(k))


def _share(part, whole, digits=1):
    return F.when(whole > F.lit(0), round_half_even(part / whole * F.lit(100.0), digits)).otherwise(F.lit(0.0))


# 1. Role growth -------------------------------------------------------------

def role_growth(jobs: DataFrame, recent_days: int = rules.RECENT_DAYS) -> DataFrame:
    """Each role's share of recent postings against its share of older ones."""
    recent = F.coalesce(F.col("days_since_posted") <= F.lit(recent_days), F.lit(False))
    per_role = (jobs.where(F.col("role_category").isNotNull())
                    .groupBy(F.col("role_category").alias("role"))
                    .agg(F.count_if(recent).alias("r"), F.count_if(~recent).alias("o"),
                         F.count(F.lit(1)).alias("total_jobs")))
    totals = per_role.agg(F.sum("r").alias("rt"), F.sum("o").alias("ot"))
    x = per_role.crossJoin(F.broadcast(totals))
    rs = F.when(F.col("rt") > 0, F.col("r") / F.col("rt")).otherwise(F.lit(0.0))
    os_ = F.when(F.col("ot") > 0, F.col("o") / F.col("ot")).otherwise(F.lit(0.0))
    x = x.select("role", rs.alias("rs"), os_.alias("os"), "total_jobs")
    d = F.when(F.col("os") == F.lit(0.0), F.lit(rules.ZERO_SHARE_DIVISOR)).otherwise(F.col("os"))
    gi = (F.col("rs") / d - F.lit(1.0)) * F.lit(100.0)
    return x.select(
        "role",
        round_half_even(F.col("rs"), 2).alias("recent_share"),
        round_half_even(F.col("os"), 2).alias("older_share"),
        round_half_even(gi, 2).alias("growth_index"),
        F.col("total_jobs").cast("bigint"),
    )


# 2. Skill salary premium ----------------------------------------------------

def market_median_value(jobs: DataFrame) -> DataFrame:
    """One row: the unrounded median salary of all postings (``m``)."""
    return jobs.agg(F.median("salary_midpoint").alias("m"))


def market_median(jobs: DataFrame) -> DataFrame:
    return market_median_value(jobs).select(round_half_even(F.col("m")).cast("bigint").alias("market_median"))


def skill_salary_premium(jobs: DataFrame, pairs: DataFrame, top: int = rules.TOP_PREMIUM_SKILLS,
                         min_count: int = rules.MIN_SKILL_SALARIES) -> DataFrame:
    """Skills whose median salary is furthest above the market median."""
    stats = (pairs.where(F.col("salary_midpoint").isNotNull())
                  .groupBy("skill")
                  .agg(F.median("salary_midpoint").alias("median_salary"), F.count(F.lit(1)).alias("job_count"))
                  .where(F.col("job_count") >= F.lit(min_count)))
    x = stats.crossJoin(F.broadcast(market_median_value(jobs)))
    prem = round_half_even((F.col("median_salary") - F.col("m")) / F.col("m") * F.lit(100.0), 1)
    x = x.withColumn("salary_premium_pct", prem)
    ranked = _top(x, top, [F.col("salary_premium_pct").desc_nulls_last(), F.col("skill").asc()])
    return ranked.select(F.col("rank").cast("int"), "skill", "median_salary",
                         F.col("job_count").cast("bigint"), "salary_premium_pct")


# 3. Remote trend ------------------------------------------------------------

def _mode_counts(mode_col="remote_type"):
    return [F.count_if(F.col(mode_col) == F.lit(m)).alias(f"n_{i}") for i, m in enumerate(rules.WORK_MODES)]


def remote_trend(jobs: DataFrame) -> DataFrame:
    """Percent of each month's postings that are Remote, Hybrid, On-site."""
    base = jobs.where(F.col("date_posted").isNotNull() & F.col("remote_type").isNotNull())
    m = base.groupBy("year_month").agg(F.count(F.lit(1)).alias("total"), *_mode_counts())
    return m.select("year_month", *[_share(F.col(f"n_{i}"), F.col("total")).alias(name)
                                    for i, name in enumerate(("remote_pct", "hybrid_pct", "onsite_pct"))])


def remote_share_change(trend: DataFrame) -> DataFrame:
    """Remote share of the last observed month minus that of the first."""
    out = trend.agg(
        F.min("year_month").alias("first_month"), F.max("year_month").alias("last_month"),
        F.min_by("remote_pct", "year_month").alias("first_remote_pct"),
        F.max_by("remote_pct", "year_month").alias("last_remote_pct"),
    )
    return out.withColumn("change_pp", F.col("last_remote_pct") - F.col("first_remote_pct"))


# 4. Salary by employer tier -------------------------------------------------

def _salaried(jobs: DataFrame, *cols) -> DataFrame:
    cond = F.col("salary_midpoint").isNotNull()
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return jobs.where(cond)


def salary_by_tier(jobs: DataFrame) -> DataFrame:
    base = _salaried(jobs, "company_tier", "role_category")
    return (base.groupBy("company_tier", "role_category")
                .agg(round_half_even(F.median("salary_midpoint")).alias("median_salary")))


def salary_by_tier_overall(jobs: DataFrame) -> DataFrame:
    base = _salaried(jobs, "company_tier")
    return base.groupBy("company_tier").agg(F.median("salary_midpoint").alias("median_salary"))


# 5. Top skills --------------------------------------------------------------

def top_skills(jobs: DataFrame, pairs: DataFrame, top: int = rules.TOP_SKILLS) -> DataFrame:
    counts = pairs.groupBy("skill").agg(F.count(F.lit(1)).alias("job_count"))
    n = jobs.agg(F.count(F.lit(1)).alias("n"))
    x = _top(counts, top, [F.col("job_count").desc(), F.col("skill").asc()]).crossJoin(F.broadcast(n))
    return x.select(F.col("rank").cast("int"), "skill", F.col("job_count").cast("bigint"),
                    _share(F.col("job_count"), F.col("n")).alias("pct_of_jobs"))


# 6. Skills by role ----------------------------------------------------------

def skills_by_role(pairs: DataFrame, top: int = rules.TOP_SKILLS_PER_ROLE) -> DataFrame:
    counts = (pairs.where(F.col("role_category").isNotNull())
                   .groupBy("role_category", "skill").agg(F.count(F.lit(1)).alias("count")))
    ranked = _top(counts, top, [F.col("count").desc(), F.col("skill").asc()], partition=["role_category"])
    return ranked.select("role_category", F.col("rank").cast("int"), "skill", F.col("count").cast("bigint"))


# 7. Salary by seniority -----------------------------------------------------

def _level_order(col):
    return F.array_position(F.array(*[F.lit(x) for x in rules.SENIORITY_LEVELS]), col).cast("int")


def salary_by_seniority(jobs: DataFrame) -> DataFrame:
    base = _salaried(jobs).where(F.col("seniority").isin(list(rules.SENIORITY_LEVELS)))
    agg = base.groupBy("seniority").agg(
        F.percentile("salary_midpoint", [0.5, 0.25, 0.75]).alias("q"), F.count(F.lit(1)).alias("count"))
    return agg.select(
        "seniority", _level_order(F.col("seniority")).alias("level_order"),
        round_half_even(F.col("q")[0]).alias("median"),
        round_half_even(F.col("q")[1]).alias("p25"),
        round_half_even(F.col("q")[2]).alias("p75"),
        F.col("count").cast("bigint"),
    )


def seniority_pay_ratio(by_seniority: DataFrame) -> DataFrame:
    out = by_seniority.agg(
        F.max(F.when(F.col("seniority") == "Entry Level", F.col("median"))).alias("entry_median"),
        F.max(F.when(F.col("seniority") == "Principal", F.col("median"))).alias("principal_median"),
    )
    return out.withColumn("ratio", F.try_divide(F.col("principal_median"), F.col("entry_median")))


# 8. Remote salary gap -------------------------------------------------------

def remote_salary_gap(jobs: DataFrame) -> DataFrame:
    base = _salaried(jobs, "remote_type", "role_category")
    return (base.groupBy("remote_type", "role_category")
                .agg(round_half_even(F.median("salary_midpoint")).alias("median_salary")))


def remote_salary_overall(jobs: DataFrame) -> DataFrame:
    base = _salaried(jobs, "remote_type")
    return base.groupBy("remote_type").agg(round_half_even(F.median("salary_midpoint")).alias("median_salary"))


def remote_gap_pct(overall: DataFrame) -> DataFrame:
    out = overall.agg(
        F.coalesce(F.max(F.when(F.col("remote_type") == "Remote", F.col("median_salary"))), F.lit(0.0))
        .alias("remote_median"),
        F.coalesce(F.max(F.when(F.col("remote_type") == "On-site", F.col("median_salary"))), F.lit(0.0))
        .alias("onsite_median"),
    )
    gap = F.when(F.col("onsite_median") == F.lit(0.0), F.lit(0.0)).otherwise(
        (F.col("remote_median") - F.col("onsite_median")) / F.col("onsite_median") * F.lit(100.0))
    return out.withColumn("gap_pct", gap)


# 9. Salary range width ------------------------------------------------------

def salary_range_width(jobs: DataFrame) -> DataFrame:
    base = _salaried(jobs, "role_category")
    agg = base.groupBy("role_category").agg(
        F.percentile("salary_midpoint", [0.1, 0.9, 0.5]).alias("q"), F.count(F.lit(1)).alias("count"))
    return agg.select(
        "role_category",
        round_half_even(F.col("q")[0]).alias("p10"),
        round_half_even(F.col("q")[1]).alias("p90"),
        round_half_even(F.col("q")[2]).alias("median"),
        F.col("count").cast("bigint"),
        round_half_even(F.col("q")[1] - F.col("q")[0]).alias("range_width"),
    )


# 10. AI/LLM skill co-occurrence ---------------------------------------------

def skill_cooccurrence(jobs: DataFrame, seeds=rules.AI_SEED_SKILLS, top: int = rules.TOP_COOCCURRING) -> DataFrame:
    """Non-seed skills most often listed on postings holding a seed skill.

    Works on each posting's ``skills_list`` (the pairs table grouped by
    posting), so seed postings are found by a per-row test instead of a
    join between pairs and the set of seed posting ids."""
    seed_arr = F.array(*[F.lit(s) for s in seeds])
    seeded = jobs.where(F.col("job_id").isNotNull() & F.arrays_overlap(F.col("skills_list"), seed_arr))
    n_seed = seeded.agg(F.count_distinct("job_id").alias("n"))
    co = (seeded.select(F.explode(F.array_except(F.col("skills_list"), seed_arr)).alias("skill"))
                .groupBy("skill").agg(F.count(F.lit(1)).alias("co_occurrence_count")))
    x = _top(co, top, [F.col("co_occurrence_count").desc(), F.col("skill").asc()]).crossJoin(F.broadcast(n_seed))
    return x.select(F.col("rank").cast("int"), "skill", F.col("co_occurrence_count").cast("bigint"),
                    _share(F.col("co_occurrence_count"), F.col("n")).alias("pct_of_llm_jobs"))


# 11. Hiring velocity --------------------------------------------------------

def hiring_velocity(jobs: DataFrame) -> DataFrame:
    base = jobs.where(F.col("date_posted").isNotNull() & F.col("role_category").isNotNull())
    return (base.groupBy(week_start(F.col("date_posted")).alias("week_start"), "role_category")
                .agg(F.count(F.lit(1)).alias("postings")))


def weekly_totals(jobs: DataFrame) -> DataFrame:
    """Postings per observed week and the change from the previous observed
    week. The lag runs over the weekly aggregate (one row per week)."""
    weekly = (jobs.where(F.col("date_posted").isNotNull())
                  .groupBy(week_start(F.col("date_posted")).alias("week_start"))
                  .agg(F.count(F.lit(1)).alias("total_postings")))
    prev = F.lag("total_postings").over(Window.orderBy("week_start"))
    return weekly.withColumn("wow_change_pct", (F.col("total_postings") / prev - F.lit(1.0)) * F.lit(100.0))


def recent_velocity_trend(weekly: DataFrame, weeks: int = rules.RECENT_WEEKS) -> DataFrame:
    last = _top(weekly, weeks, [F.col("week_start").desc()])
    return last.agg(F.avg("wow_change_pct").alias("recent_wow_change_pct"),
                    F.count("wow_change_pct").alias("weeks_used"))


# 12. Location salary --------------------------------------------------------

def location_salary(jobs: DataFrame, min_count: int = rules.MIN_LOCATION_SALARIES) -> DataFrame:
    base = _salaried(jobs, "location")
    agg = (base.groupBy("location")
               .agg(F.median("salary_midpoint").alias("m"), F.count(F.lit(1)).alias("count"))
               .where(F.col("count") >= F.lit(min_count)))
    return agg.select("location", round_half_even(F.col("m")).alias("median_salary"), F.col("count").cast("bigint"))
