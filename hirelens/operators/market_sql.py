"""Reference SQL (DuckDB dialect) for the further market views."""

from hirelens import rules
from hirelens.plans.clean_sql import _WS, with_cleaned


def _r1(expr):
    return f"(round_even(({expr}) * 10, 0) / 10)"


_BANDS = "[" + ", ".join(f"'{b}'" for b in rules.SALARY_BAND_LABELS) + "]"

SKILL_MONTHLY_SHARE_SQL = with_cleaned(f"""
, sm AS (SELECT year_month, skill, count(*) AS postings
         FROM (SELECT year_month, unnest(skills_list) AS skill FROM jobs) GROUP BY 1, 2),
mt AS (SELECT year_month, count(*) AS n FROM jobs GROUP BY 1)
SELECT sm.year_month, sm.skill, sm.postings, {_r1('sm.postings / mt.n * 100')} AS share_pct
FROM sm JOIN mt ON sm.year_month = mt.year_month""")

SKILL_PAIR_COUNTS_SQL = with_cleaned("""
, js AS (SELECT rid, unnest(skills_list) AS skill FROM (SELECT row_number() OVER () AS rid, skills_list FROM jobs)),
tg AS (SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS together
       FROM js a JOIN js b ON a.rid = b.rid AND a.skill < b.skill GROUP BY 1, 2),
cnt AS (SELECT skill, count(*) AS n FROM js GROUP BY 1)
SELECT tg.skill_a, tg.skill_b, tg.together, ca.n AS count_a, cb.n AS count_b,
  tg.together / (ca.n + cb.n - tg.together) AS jaccard
FROM tg JOIN cnt ca ON ca.skill = tg.skill_a JOIN cnt cb ON cb.skill = tg.skill_b""")

SALARY_BY_SKILL_SENIORITY_SQL = with_cleaned(f"""
SELECT skill, seniority, median(salary_midpoint) AS median_salary, count(*) AS job_count
FROM pairs WHERE salary_midpoint IS NOT NULL AND seniority IN {tuple(rules.SENIORITY_LEVELS)}
GROUP BY 1, 2 HAVING count(*) >= {rules.MIN_SKILL_SALARIES}""")

EMPLOYER_POSTING_VOLUME_SQL = with_cleaned(f"""
SELECT company, year_month, count(*) AS postings, median(salary_midpoint) AS median_salary,
  {_r1("count(*) FILTER (WHERE remote_type = 'Remote') / count(*) * 100")} AS remote_pct
FROM jobs WHERE company IS NOT NULL GROUP BY 1, 2""")

SALARY_BAND_DISTRIBUTION_SQL = with_cleaned(f"""
, b AS (SELECT role_category, salary_band, count(*) AS postings FROM jobs
        WHERE salary_band IS NOT NULL AND role_category IS NOT NULL GROUP BY 1, 2)
SELECT role_category, salary_band, CAST(list_position({_BANDS}, salary_band) AS INTEGER) AS band_order, postings,
  {_r1('postings / sum(postings) OVER (PARTITION BY role_category) * 100')} AS share_pct
FROM b""")

REMOTE_SHARE_BY_LOCATION_SQL = with_cleaned("""
SELECT location, count(*) AS postings, """ + ", ".join(
    f"{_r1(f'count(*) FILTER (WHERE remote_type = {chr(39) + m + chr(39)}) / count(*) * 100')} AS {n}"
    for m, n in zip(rules.WORK_MODES, ("remote_pct", "hybrid_pct", "onsite_pct"))) + """
FROM jobs WHERE location IS NOT NULL AND remote_type IS NOT NULL GROUP BY 1""")

SKILL_SALARY_TREND_SQL = with_cleaned(f"""
, m AS (SELECT strftime(date_posted, '%Y-%m') AS year_month, median(salary_midpoint) AS m FROM jobs GROUP BY 1),
st AS (SELECT strftime(date_posted, '%Y-%m') AS year_month, skill, median(salary_midpoint) AS median_salary, count(*) AS job_count
       FROM pairs WHERE salary_midpoint IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= {rules.MIN_SKILL_SALARIES}),
pr AS (SELECT st.*, {_r1('(median_salary - m) / m * 100')} AS premium_pct FROM st JOIN m USING (year_month))
SELECT *, premium_pct - lag(premium_pct) OVER (PARTITION BY skill ORDER BY year_month) AS premium_change FROM pr""")

DASHBOARD_KPIS_SQL = with_cleaned(f"""
, settings AS (
  SELECT role_category, seniority, remote_type, company_tier, count(*) AS postings, count(DISTINCT company) AS companies,
    median(salary_midpoint) AS median_salary,
    {_r1("sum(CASE WHEN mode = 'Remote' THEN 1 ELSE 0 END) / count(*) * 100")} AS remote_pct
  FROM (SELECT *, remote_type AS mode FROM jobs)
  GROUP BY CUBE (role_category, seniority, remote_type, company_tier)
  HAVING (grouping(role_category) = 1 OR role_category IS NOT NULL) AND (grouping(seniority) = 1 OR seniority IS NOT NULL)
     AND (grouping(remote_type) = 1 OR remote_type IS NOT NULL) AND (grouping(company_tier) = 1 OR company_tier IS NOT NULL)
),
listed AS (SELECT role_category, seniority, remote_type, company_tier, unnest(skills_list) AS skill FROM jobs),
ranked AS (
  SELECT s.role_category, s.seniority, s.remote_type, s.company_tier, l.skill,
    row_number() OVER (PARTITION BY s.role_category, s.seniority, s.remote_type, s.company_tier ORDER BY count(*) DESC, l.skill) AS place
  FROM settings s JOIN listed l ON coalesce(s.role_category = l.role_category, s.role_category IS NULL)
    AND coalesce(s.seniority = l.seniority, s.seniority IS NULL) AND coalesce(s.remote_type = l.remote_type, s.remote_type IS NULL)
    AND coalesce(s.company_tier = l.company_tier, s.company_tier IS NULL)
  GROUP BY 1, 2, 3, 4, 5
)
SELECT s.*, r.skill AS top_skill FROM settings s LEFT JOIN ranked r
  ON r.place = 1 AND s.role_category IS NOT DISTINCT FROM r.role_category AND s.seniority IS NOT DISTINCT FROM r.seniority
 AND s.remote_type IS NOT DISTINCT FROM r.remote_type AND s.company_tier IS NOT DISTINCT FROM r.company_tier""")

# The median of the role's salaries of earlier days.
PAY_AT_POSTING_SQL = with_cleaned(f"""
, days AS (SELECT DISTINCT role_category, date_posted FROM jobs),
earlier AS (SELECT d.role_category, d.date_posted, count(j.salary_midpoint) AS n, median(j.salary_midpoint) AS median
            FROM days d LEFT JOIN jobs j ON j.role_category = d.role_category AND j.date_posted < d.date_posted GROUP BY 1, 2)
SELECT j.job_id, j.role_category, j.date_posted, j.salary_midpoint, e.n AS earlier_salaries, e.median AS earlier_median,
  {_r1('(j.salary_midpoint - e.median) / e.median * 100')} AS vs_earlier_pct
FROM jobs j JOIN earlier e USING (role_category, date_posted)""")

PAY_TRANSPARENCY_SQL = with_cleaned(f"""
, r AS (SELECT nullif(regexp_extract(location, ',\\s*([A-Z][A-Z])$', 1), '') AS state, year_month,
          coalesce(salary_min > 0 AND salary_min <= salary_max AND NOT isnan(salary_min) AND NOT isnan(salary_max), false) AS stated,
          (salary_max - salary_min) / salary_min * 100 AS width FROM jobs)
SELECT state, year_month, count(*) AS postings, count(*) FILTER (WHERE stated) AS with_range,
  {_r1('count(*) FILTER (WHERE stated) / count(*) * 100')} AS range_pct, median(width) FILTER (WHERE stated) AS median_width_pct
FROM r GROUP BY 1, 2""")

def _told(column):
    return f"(CASE WHEN trim({column}, {_WS}) NOT IN ('', 'nan', 'None') THEN trim({column}, {_WS}) END)"


POSTING_LIFETIME_SQL = with_cleaned(f"""
, seen AS (SELECT line_no, {_told('job_id')} AS job_id, {_told('role_category')} AS role_category,
             CASE WHEN regexp_matches({_told('date_posted')}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
                  THEN try_cast({_told('date_posted')} AS DATE) END AS posted,
             CAST(try_cast({_told('scraped_at')} AS TIMESTAMP) AS DATE) AS seen FROM raw),
told AS (SELECT job_id, arg_min({{'r': role_category, 'p': posted}}, line_no) AS t, max(seen) AS last FROM seen WHERE job_id IS NOT NULL GROUP BY 1),
aged AS (SELECT t.r AS role_category, greatest(last - t.p, 0) AS days, last < (SELECT max(seen) FROM seen) - 30 AS closed
         FROM told WHERE t.r IS NOT NULL AND t.p IS NOT NULL AND last IS NOT NULL),
counted AS (SELECT role_category, days, count(*) AS n, count(*) FILTER (WHERE closed) AS closed FROM aged GROUP BY 1, 2),
risk AS (SELECT role_category, days, closed, sum(n) OVER (PARTITION BY role_category ORDER BY days DESC) AS at_risk FROM counted)
SELECT role_category, CAST(days AS INTEGER) AS days, CAST(at_risk AS BIGINT) AS at_risk, closed,
  product(1 - closed / at_risk) OVER (PARTITION BY role_category ORDER BY days) AS listed_share
FROM risk WHERE closed > 0""")
