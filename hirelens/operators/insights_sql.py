"""Reference SQL (DuckDB dialect) for the analyses, over the cleaning CTEs.

Each constant is a complete statement over the tables ``raw_postings``,
``skill_aliases`` and ``blocked_skills``; tests compare the Spark result of
the analysis of the same name with it."""

from hirelens import rules
from hirelens.plans.clean_sql import with_cleaned

_SEEDS = "[" + ", ".join(f"'{s}'" for s in rules.AI_SEED_SKILLS) + "]"
_LEVELS = "[" + ", ".join(f"'{s}'" for s in rules.SENIORITY_LEVELS) + "]"


def _r(expr, digits=0):
    if digits == 0:
        return f"round_even({expr}, 0)"
    return f"(round_even(({expr}) * {10 ** digits}, 0) / {10 ** digits})"


ROLE_GROWTH_SQL = with_cleaned(f"""
, g AS (
  SELECT role_category AS role,
         count(*) FILTER (WHERE coalesce(days_since_posted <= {rules.RECENT_DAYS}, false)) AS r,
         count(*) FILTER (WHERE NOT coalesce(days_since_posted <= {rules.RECENT_DAYS}, false)) AS o,
         count(*) AS total_jobs
  FROM jobs WHERE role_category IS NOT NULL GROUP BY 1
), s AS (
  SELECT role, total_jobs,
    CASE WHEN sum(r) OVER () > 0 THEN r / sum(r) OVER () ELSE 0.0 END AS rs,
    CASE WHEN sum(o) OVER () > 0 THEN o / sum(o) OVER () ELSE 0.0 END AS os
  FROM g
)
SELECT role, {_r('rs', 2)} AS recent_share, {_r('os', 2)} AS older_share,
  {_r(f'(rs / (CASE WHEN os = 0 THEN {rules.ZERO_SHARE_DIVISOR} ELSE os END) - 1) * 100', 2)} AS growth_index,
  total_jobs
FROM s""")

MARKET_MEDIAN_SQL = with_cleaned(
    "SELECT CAST(round_even(median(salary_midpoint), 0) AS BIGINT) AS market_median FROM jobs")

SKILL_SALARY_PREMIUM_SQL = with_cleaned(f"""
, m AS (SELECT median(salary_midpoint) AS m FROM jobs),
st AS (
  SELECT skill, median(salary_midpoint) AS median_salary, count(*) AS job_count
  FROM pairs WHERE salary_midpoint IS NOT NULL GROUP BY skill HAVING count(*) >= {rules.MIN_SKILL_SALARIES}
), p AS (
  SELECT st.*, {_r('(median_salary - m.m) / m.m * 100', 1)} AS salary_premium_pct FROM st, m
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY salary_premium_pct DESC NULLS LAST, skill) AS INTEGER) AS rank,
         skill, median_salary, job_count, salary_premium_pct FROM p
) WHERE rank <= {rules.TOP_PREMIUM_SKILLS}""")

_REMOTE_TREND_CTES = """
, t AS (
  SELECT year_month, count(*) AS total,
    count(*) FILTER (WHERE remote_type = 'Remote') AS a,
    count(*) FILTER (WHERE remote_type = 'Hybrid') AS b,
    count(*) FILTER (WHERE remote_type = 'On-site') AS c
  FROM jobs WHERE date_posted IS NOT NULL AND remote_type IS NOT NULL GROUP BY 1
), trend AS (
  SELECT year_month, """ + ", ".join(f"{_r(f'{x} / total * 100', 1)} AS {n}" for x, n in
                                      (("a", "remote_pct"), ("b", "hybrid_pct"), ("c", "onsite_pct"))) + """ FROM t
)
"""

REMOTE_TREND_SQL = with_cleaned(_REMOTE_TREND_CTES + "SELECT * FROM trend")

REMOTE_SHARE_CHANGE_SQL = with_cleaned(_REMOTE_TREND_CTES + """
SELECT min(year_month) AS first_month, max(year_month) AS last_month,
  arg_min(remote_pct, year_month) AS first_remote_pct, arg_max(remote_pct, year_month) AS last_remote_pct,
  arg_max(remote_pct, year_month) - arg_min(remote_pct, year_month) AS change_pp
FROM trend""")

SALARY_BY_TIER_SQL = with_cleaned("""
SELECT company_tier, role_category, round_even(median(salary_midpoint), 0) AS median_salary
FROM jobs WHERE salary_midpoint IS NOT NULL AND company_tier IS NOT NULL AND role_category IS NOT NULL
GROUP BY 1, 2""")

SALARY_BY_TIER_OVERALL_SQL = with_cleaned("""
SELECT company_tier, median(salary_midpoint) AS median_salary
FROM jobs WHERE salary_midpoint IS NOT NULL AND company_tier IS NOT NULL GROUP BY 1""")

TOP_SKILLS_SQL = with_cleaned(f"""
, c AS (SELECT skill, count(*) AS job_count FROM pairs GROUP BY 1),
n AS (SELECT count(*) AS n FROM jobs)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY job_count DESC, skill) AS INTEGER) AS rank, skill, job_count,
         {_r('job_count / n * 100', 1)} AS pct_of_jobs
  FROM c, n
) WHERE rank <= {rules.TOP_SKILLS}""")

SKILLS_BY_ROLE_SQL = with_cleaned(f"""
, c AS (SELECT role_category, skill, count(*) AS count FROM pairs WHERE role_category IS NOT NULL GROUP BY 1, 2)
SELECT * FROM (
  SELECT role_category,
    CAST(row_number() OVER (PARTITION BY role_category ORDER BY count DESC, skill) AS INTEGER) AS rank,
    skill, count
  FROM c
) WHERE rank <= {rules.TOP_SKILLS_PER_ROLE}""")

SALARY_BY_SENIORITY_SQL = with_cleaned(f"""
SELECT seniority, CAST(list_position({_LEVELS}, seniority) AS INTEGER) AS level_order,
  round_even(quantile_cont(salary_midpoint, 0.5), 0) AS median,
  round_even(quantile_cont(salary_midpoint, 0.25), 0) AS p25,
  round_even(quantile_cont(salary_midpoint, 0.75), 0) AS p75,
  count(*) AS count
FROM jobs WHERE salary_midpoint IS NOT NULL AND seniority IN {tuple(rules.SENIORITY_LEVELS)}
GROUP BY seniority""")

SENIORITY_PAY_RATIO_SQL = SALARY_BY_SENIORITY_SQL.replace(
    "\nSELECT seniority, CAST(list_position", "\n, s AS (SELECT seniority, CAST(list_position", 1) + """)
SELECT max(median) FILTER (WHERE seniority = 'Entry Level') AS entry_median,
  max(median) FILTER (WHERE seniority = 'Principal') AS principal_median,
  max(median) FILTER (WHERE seniority = 'Principal') / max(median) FILTER (WHERE seniority = 'Entry Level') AS ratio
FROM s"""

REMOTE_SALARY_GAP_SQL = with_cleaned("""
SELECT remote_type, role_category, round_even(median(salary_midpoint), 0) AS median_salary
FROM jobs WHERE salary_midpoint IS NOT NULL AND remote_type IS NOT NULL AND role_category IS NOT NULL
GROUP BY 1, 2""")

REMOTE_SALARY_OVERALL_SQL = with_cleaned("""
SELECT remote_type, round_even(median(salary_midpoint), 0) AS median_salary
FROM jobs WHERE salary_midpoint IS NOT NULL AND remote_type IS NOT NULL GROUP BY 1""")

REMOTE_GAP_PCT_SQL = with_cleaned("""
, o AS (SELECT remote_type, round_even(median(salary_midpoint), 0) AS median_salary
        FROM jobs WHERE salary_midpoint IS NOT NULL AND remote_type IS NOT NULL GROUP BY 1),
v AS (SELECT coalesce(max(median_salary) FILTER (WHERE remote_type = 'Remote'), 0.0) AS remote_median,
             coalesce(max(median_salary) FILTER (WHERE remote_type = 'On-site'), 0.0) AS onsite_median FROM o)
SELECT remote_median, onsite_median,
  CASE WHEN onsite_median = 0 THEN 0.0 ELSE (remote_median - onsite_median) / onsite_median * 100 END AS gap_pct
FROM v""")

SALARY_RANGE_WIDTH_SQL = with_cleaned("""
SELECT role_category,
  round_even(quantile_cont(salary_midpoint, 0.1), 0) AS p10,
  round_even(quantile_cont(salary_midpoint, 0.9), 0) AS p90,
  round_even(quantile_cont(salary_midpoint, 0.5), 0) AS median,
  count(*) AS count,
  round_even(quantile_cont(salary_midpoint, 0.9) - quantile_cont(salary_midpoint, 0.1), 0) AS range_width
FROM jobs WHERE salary_midpoint IS NOT NULL AND role_category IS NOT NULL GROUP BY 1""")

SKILL_COOCCURRENCE_SQL = with_cleaned(f"""
, seed AS (SELECT DISTINCT job_id FROM pairs WHERE skill IN (SELECT unnest({_SEEDS})) AND job_id IS NOT NULL),
n AS (SELECT count(*) AS n FROM seed),
c AS (SELECT skill, count(*) AS co_occurrence_count FROM pairs
      WHERE job_id IN (SELECT job_id FROM seed) AND skill NOT IN (SELECT unnest({_SEEDS})) GROUP BY 1)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY co_occurrence_count DESC, skill) AS INTEGER) AS rank, skill,
    co_occurrence_count, {_r('co_occurrence_count / n * 100', 1)} AS pct_of_llm_jobs
  FROM c, n
) WHERE rank <= {rules.TOP_COOCCURRING}""")

_WEEK = "(date_posted - CAST((isodow(date_posted) - 1) AS INTEGER))"

HIRING_VELOCITY_SQL = with_cleaned(f"""
SELECT {_WEEK} AS week_start, role_category, count(*) AS postings
FROM jobs WHERE date_posted IS NOT NULL AND role_category IS NOT NULL GROUP BY 1, 2""")

WEEKLY_TOTALS_SQL = with_cleaned(f"""
, w AS (SELECT {_WEEK} AS week_start, count(*) AS total_postings FROM jobs WHERE date_posted IS NOT NULL GROUP BY 1)
SELECT week_start, total_postings,
  (total_postings / lag(total_postings) OVER (ORDER BY week_start) - 1) * 100 AS wow_change_pct
FROM w""")

RECENT_VELOCITY_TREND_SQL = WEEKLY_TOTALS_SQL.replace(
    "\nSELECT week_start, total_postings,", "\n, t AS (SELECT week_start, total_postings,", 1) + f"""
), last AS (SELECT * FROM t ORDER BY week_start DESC LIMIT {rules.RECENT_WEEKS})
SELECT avg(wow_change_pct) AS recent_wow_change_pct, count(wow_change_pct) AS weeks_used FROM last"""

LOCATION_SALARY_SQL = with_cleaned(f"""
SELECT location, round_even(median(salary_midpoint), 0) AS median_salary, count(*) AS count
FROM jobs WHERE salary_midpoint IS NOT NULL AND location IS NOT NULL
GROUP BY 1 HAVING count(*) >= {rules.MIN_LOCATION_SALARIES}""")

# Postings per skill over all cleaned postings (every skill).
SKILL_COUNTS_SQL = with_cleaned("SELECT skill, count(*) AS job_count FROM pairs GROUP BY skill")

# Skills listed on at least one percent of postings, with their posting counts.
FREQUENT_SKILLS_SQL = with_cleaned("""
SELECT skill, count(*) AS job_count FROM pairs GROUP BY skill
HAVING count(*) >= 0.01 * (SELECT count(*) FROM jobs)""")
