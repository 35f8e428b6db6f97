"""Reference SQL (DuckDB dialect) for posting histories."""

from hirelens import rules
from hirelens.plans.clean_sql import WS_SQL, remote_case, with_cleaned

_TEXTS = ("job_id", "title", "company", "location", "remote_type", "salary_midpoint", "scraped_at")
_CLEAN = ", ".join(f"CASE WHEN trim({c}, {WS_SQL}) NOT IN ('nan', 'None', '') THEN trim({c}, {WS_SQL}) END AS {c}" for c in _TEXTS)
_LOW, _HIGH = rules.SALARY_BOUNDS

POSTING_VERSIONS_SQL = with_cleaned(f"""
, every_line AS (SELECT DISTINCT line_no, {_CLEAN} FROM raw),
amounts AS (
  SELECT * REPLACE ({remote_case()} AS remote_type,
    CASE WHEN regexp_full_match(salary_midpoint, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN try_cast(salary_midpoint AS DOUBLE) END AS salary_midpoint)
  FROM every_line WHERE job_id IS NOT NULL
),
annual AS (
  SELECT * REPLACE (CASE WHEN salary_midpoint < {rules.HOURLY_BELOW} THEN salary_midpoint * {rules.HOURS_PER_YEAR}
                         ELSE salary_midpoint END AS salary_midpoint) FROM amounts
),
states AS (
  SELECT job_id, line_no, scraped_at, title, company, location, remote_type,
    CASE WHEN salary_midpoint BETWEEN {_LOW} AND {_HIGH} THEN salary_midpoint END AS salary_midpoint
  FROM annual
),
steps AS (
  SELECT *, CASE WHEN row_number() OVER t = 1 OR title IS DISTINCT FROM lag(title) OVER t
      OR company IS DISTINCT FROM lag(company) OVER t OR location IS DISTINCT FROM lag(location) OVER t
      OR remote_type IS DISTINCT FROM lag(remote_type) OVER t
      OR salary_midpoint IS DISTINCT FROM lag(salary_midpoint) OVER t THEN 1 ELSE 0 END AS changed
  FROM states WINDOW t AS (PARTITION BY job_id ORDER BY scraped_at NULLS FIRST, line_no)
),
numbered AS (
  SELECT *, CAST(sum(changed) OVER (PARTITION BY job_id ORDER BY scraped_at NULLS FIRST, line_no) AS INTEGER) AS version FROM steps
),
versions AS (
  SELECT job_id, version, title, company, location, remote_type, salary_midpoint, count(*) AS lines, min(scraped_at) AS valid_from
  FROM numbered GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY job_id ORDER BY version) AS valid_to FROM versions""")
