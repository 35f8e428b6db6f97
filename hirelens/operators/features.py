"""Posting features derived after validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens import rules
from hirelens.functions.numeric import round_half_even
from hirelens.plans.storage import materialize

# Per-role aggregates with up to this many rows are broadcast to the join.
MAX_BROADCAST_GROUPS = 100000


def _map(mapping: dict) -> Column:
    args = []
    for k in sorted(mapping):
        args += [F.lit(k), F.lit(mapping[k])]
    return F.create_map(*args)


def seniority_rank(col: Column) -> Column:
    ranks = {level: i + 1 for i, level in enumerate(rules.SENIORITY_LEVELS)}
    return F.coalesce(F.try_element_at(_map(ranks), col), F.lit(rules.DEFAULT_SENIORITY_RANK)).cast("int")


def high_growth(col: Column) -> Column:
    return F.coalesce(col.isin(list(rules.HIGH_GROWTH_TRENDS)), F.lit(False))


def fresh_posting(col: Column) -> Column:
    return F.coalesce(col <= F.lit(rules.FRESH_POSTING_DAYS), F.lit(False))


def hiring_tier(col: Column) -> Column:
    return F.coalesce(F.try_element_at(_map(rules.HIRING_TIER_MAP), col), F.lit(rules.OTHER_HIRING_TIER))


def posting_features(df: DataFrame) -> DataFrame:
    """Seniority rank, high-growth and fresh-posting flags, hiring tier."""
    return (df.withColumn("seniority_rank", seniority_rank(F.col("seniority")))
              .withColumn("is_high_growth_role", high_growth(F.col("growth_trend")))
              .withColumn("is_fresh_posting", fresh_posting(F.col("days_since_posted")))
              .withColumn("hiring_tier", hiring_tier(F.col("company_tier"))))


def role_medians(df: DataFrame, role_col: str = "role_category", value_col: str = "salary_midpoint") -> DataFrame:
    """Exact (interpolated) median salary per role.

    ``median`` keeps a value -> count map per group and merges partial maps,
    so a role holding a large share of rows is pre-aggregated on every task
    and its final buffer is bounded by its number of distinct salaries."""
    return df.groupBy(role_col).agg(F.median(value_col).alias("role_median"))


def attach_small(df: DataFrame, small: DataFrame, on: str, how: str = "left",
                 max_rows: int = MAX_BROADCAST_GROUPS) -> DataFrame:
    """Join a per-group aggregate back to rows. The aggregate is computed once
    and broadcast only when its row count is within ``max_rows``; otherwise a
    shuffle join is used and adaptive execution splits skewed keys."""
    small = materialize(small, "group-values")
    n = small.limit(max_rows + 1).count()
    if n <= max_rows:
        small = F.broadcast(small)
    return df.join(small, on, how)


def with_role_median(df: DataFrame) -> DataFrame:
    """Adds ``role_median`` (over the rows of ``df``) and ``salary_vs_median_pct``."""
    med = role_medians(df)
    # Null roles join nothing, as a group with no key has no median row.
    out = attach_small(df, med.where(F.col("role_category").isNotNull()), "role_category")
    pct = (F.col("salary_midpoint") - F.col("role_median")) / F.col("role_median") * F.lit(100.0)
    return out.withColumn("salary_vs_median_pct", round_half_even(pct, 1))
