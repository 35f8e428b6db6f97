"""What each role, level, employer tier, place, work mode and skill adds to pay while the others stay equal.

Log salaries are modelled as a constant plus one effect for each thing a
posting states, fitted by least squares. Spark reduces the postings to how
often each two values occur together and the log salaries per value; these
sums hold all that least squares needs. Their number depends on the values in
use, not on the postings, and the equations are solved once on the driver.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens import rules

FACTORS = ("role_category", "seniority", "company_tier", "location", "remote_type")


def _features(jobs: DataFrame, min_postings: int) -> DataFrame:
    """``y, stated``: log salary and the posting's values as ``struct<factor, value>``."""
    paid = jobs.where(F.col("salary_midpoint").isNotNull())
    listed = paid.select(F.explode(F.array_distinct("skills_list")).alias("skill"))
    common = [r["skill"] for r in listed.groupBy("skill").count().where(F.col("count") >= min_postings).collect()]
    known = F.array(*map(F.lit, sorted(common))).cast("array<string>")
    named = lambda factor, value: F.struct(F.lit(factor).alias("factor"), value.alias("value"))
    skills = F.transform(F.array_intersect("skills_list", known), lambda s: named("skill", s))
    return paid.select(F.log("salary_midpoint").alias("y"),
                       F.concat(F.array(*[named(c, F.col(c)) for c in FACTORS]), skills).alias("stated"))


def smallest_effects(together: np.ndarray, totals: np.ndarray, postings: float, sum_y: float, groups: list) -> np.ndarray:
    """Least-squares effects whose count-weighted sum is zero in each of ``groups``; of several, the smallest.

    ``together[i, j]`` counts the postings that state both values and
    ``totals[i]`` sums y over those that state value i.
    """
    counts = np.diag(together)
    centred = together - np.outer(counts, counts) / postings  # this takes the constant out
    target = totals - counts * (sum_y / postings)
    # Effects that obey the sums are the combinations of the columns of ``free``.
    sums = np.array([np.where(np.isin(np.arange(len(counts)), g), counts, 0.0) for g in groups])
    sums /= np.linalg.norm(sums, axis=1, keepdims=True)
    free = np.linalg.svd(sums)[2][len(groups):].T
    size, axes = np.linalg.eigh(free.T @ centred @ free)
    real = size > size.max(initial=0) * len(counts) * 1e-14
    part = axes[:, real]
    return free @ (part @ ((part.T @ (free.T @ target)) / size[real]))


def salary_drivers(jobs: DataFrame, min_postings: int = rules.MIN_SKILL_SALARIES) -> DataFrame:
    """``factor, value, postings, effect_pct`` for each factor value, null included, and each common skill.

    Within a factor the effects, weighted by postings, sum to zero; skills
    always listed together share their effect. Without salaries the result is
    empty.
    """
    spark = jobs.sparkSession
    placed = _features(jobs, min_postings).select("y", "stated", F.posexplode("stated").alias("at", "a"))
    # Each unordered pair once, a value with itself included.
    pairs = placed.select("y", "a", F.explode(F.slice("stated", F.col("at") + 1, F.size("stated"))).alias("b"))
    sums = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("y")).collect()

    alone = {tuple(r["a"]): r for r in sums if r["a"] == r["b"]}
    values = sorted(alone, key=lambda v: (v[0], v[1] is not None, v[1] or ""))
    place = {v: i for i, v in enumerate(values)}
    together = np.zeros((len(values), len(values)))
    for r in sums:
        i, j = place[tuple(r["a"])], place[tuple(r["b"])]
        together[i, j] = together[j, i] = r["n"]
    effects = np.zeros(0)
    if values:
        rows = [alone[v] for v in values if v[0] == FACTORS[0]]  # every posting states exactly one of these
        effects = smallest_effects(together, np.array([alone[v]["y"] for v in values]), sum(r["n"] for r in rows),
                                   sum(r["y"] for r in rows), [[i for v, i in place.items() if v[0] == f] for f in FACTORS])
    return spark.createDataFrame(pa.table({
        "factor": pa.array([v[0] for v in values], pa.string()), "value": pa.array([v[1] for v in values], pa.string()),
        "postings": pa.array([alone[v]["n"] for v in values], pa.int64()), "effect_pct": pa.array(np.expm1(effects) * 100, pa.float64())}))
