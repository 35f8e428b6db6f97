"""Openings that are offered again under a new id.

A posting states ten facts about its job. Two postings offer the same opening if
at least nine facts agree and so much agreement is no accident: as many
postings as there are, with facts drawn independently, should hardly
ever bring it about. Common values (a large employer, a frequent title, missing
pay) thus prove little, rare ones much, and the proof asked for grows with the
number of postings.

Postings are grouped once for each fact left out. All members of such a group
agree in everything else, so they are linked to its first line and never
compared in pairs.
"""

import functools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.operators.graph import component_links
from hirelens.plans.storage import materialize

#: What the columns that describe a job say about it. Columns that depend on each other tell one fact.
FACTS = {
    "position": ("title", "role_category", "seniority"),
    "employer": ("company", "company_tier", "industry"),
    "place": ("location",),
    "work mode": ("remote_type", "is_remote"),
    "pay": ("salary_min", "salary_max", "salary_midpoint"),
    "skills": ("skills", "num_skills_required"),
    "experience": ("yoe_min", "yoe_max"),
    "education": ("education_required",),
    "visa": ("visa_sponsorship",),
    "benefits": ("benefits",),
}
#: What postings are grouped by: the fact left out and two hashes of the others.
KEY = ["without", "one", "two"]
#: Other postings that may be expected to agree by accident where an agreement still counts.
MOST_BY_CHANCE = 0.01


def reposts_under_new_ids(lines: DataFrame, most_by_chance: float = MOST_BY_CHANCE) -> DataFrame:
    """``line_no, job_id, first_line_no`` for normalized, deduplicated lines.

    ``first_line_no`` is the smallest line number among the postings of the same
    opening. Missing values agree with each other, as common values do. The
    description, the dates and the job board may always differ.
    """
    # A null takes a place of its own among the hashed values, so (null, x) and (x, null) differ.
    said = lambda columns: F.xxhash64(*[x for c in columns for x in (F.col(c), F.col(c).isNull())])
    told = materialize(lines.select("line_no", F.array(*[said(c) for c in FACTS.values()]).alias("facts")), "posting-facts")
    total = told.count()

    def without(i: int) -> DataFrame:
        rest = [F.get("facts", F.lit(at)) for at in range(len(FACTS)) if at != i]
        return told.select("line_no", F.lit(i).alias("without"), F.xxhash64(*rest).alias("one"), F.xxhash64(F.lit(1), *rest).alias("two"))

    # Read once for each fact left out: a task then holds one key of each of its postings, not ten.
    keyed = functools.reduce(DataFrame.unionByName, map(without, range(len(FACTS))))
    groups = keyed.groupBy(*KEY).agg(F.min("line_no").alias("first_line"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    groups = materialize(groups, "agreeing-postings")

    shares = told.select(F.posexplode("facts").alias("fact", "value")).groupBy("fact", "value").agg(F.log(F.count(F.lit(1)) / F.lit(total)).alias("share"))
    firsts = told.join(groups.select(F.col("first_line").alias("line_no")), "line_no", "left_semi").groupBy(
        F.col("line_no").alias("first_line")).agg(F.min("facts").alias("facts"))
    agreed = groups.join(firsts, "first_line").select(*KEY, "first_line", F.posexplode("facts").alias("fact", "value")).where("fact != without")
    chance = agreed.join(shares, ["fact", "value"]).groupBy(*KEY, "first_line").agg(F.sum("share").alias("chance"))
    proven = chance.where(F.col("chance") + math.log(max(total, 1)) < math.log(most_by_chance)).select(*KEY, "first_line")

    links = component_links(keyed.join(proven, KEY).select(F.col("line_no").alias("src"), F.col("first_line").alias("dst")))
    return lines.select("line_no", "job_id").join(links.withColumnRenamed("node", "line_no"), "line_no", "left").select(
        "line_no", "job_id", F.coalesce("component", "line_no").alias("first_line_no"))
