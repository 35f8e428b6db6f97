"""Reference SQL (DuckDB dialect) for the cleaning audits."""

from hirelens import rules
from hirelens.plans.clean_sql import WS_SQL, title_sql, with_cleaned
from hirelens.schemas import JOBS_NAMES


def _pct(removed, before):
    return f"CASE WHEN {before} > 0 THEN round_even(({removed}) / {before} * 100 * 100, 0) / 100 ELSE 0.0 END"


CLEANING_FUNNEL_SQL = with_cleaned(f"""
, c AS (SELECT (SELECT count(*) FROM raw) AS raw_rows, (SELECT count(*) FROM checked) AS dedup_rows,
               (SELECT count(*) FROM checked WHERE reason IS NULL) AS valid_rows)
SELECT 'deduplication' AS step, raw_rows AS rows_before, dedup_rows AS rows_after,
  raw_rows - dedup_rows AS rows_removed, {_pct('raw_rows - dedup_rows', 'raw_rows')} AS pct_removed,
  '{rules.DEDUP_DETAIL}' AS detail FROM c
UNION ALL
SELECT 'remove_invalid', dedup_rows, valid_rows, dedup_rows - valid_rows,
  {_pct('dedup_rows - valid_rows', 'dedup_rows')}, '{rules.INVALID_DETAIL}' FROM c""")

_ANNUAL = (f"CASE WHEN salary_parsed < {rules.HOURLY_BELOW} THEN salary_parsed * {rules.HOURS_PER_YEAR} "
           "ELSE salary_parsed END")

CLEANING_RULE_COUNTS_SQL = with_cleaned(f"""
SELECT count(*) FILTER (WHERE salary_parsed < {rules.HOURLY_BELOW}) AS hourly_converted,
  count(*) FILTER (WHERE {_ANNUAL} < {rules.SALARY_BOUNDS[0]} OR {_ANNUAL} > {rules.SALARY_BOUNDS[1]})
    AS salary_outliers,
  count(*) FILTER (WHERE num_skills = 0) AS no_skill_postings
FROM checked""")

NULL_PROFILE_SQL = with_cleaned(
    "SELECT column_name, null_count FROM (\n" + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM jobs"
        for c in JOBS_NAMES) + "\n) WHERE null_count > 0")

SOURCE_QUALITY_SQL = with_cleaned(f"""
, rs AS (SELECT CASE WHEN trim(source, {WS_SQL}) IN ('nan', 'None', '') THEN NULL ELSE trim(source, {WS_SQL}) END
                AS source FROM raw),
r AS (SELECT source, count(*) AS raw_rows FROM rs GROUP BY 1),
c AS (SELECT source, count(*) AS survivors, count(*) FILTER (WHERE reason IS NOT NULL) AS invalid_removed,
             count(*) FILTER (WHERE reason IS NULL) AS kept FROM checked GROUP BY 1)
SELECT r.source, r.raw_rows, r.raw_rows - coalesce(c.survivors, 0) AS dedup_removed,
  coalesce(c.invalid_removed, 0) AS invalid_removed, coalesce(c.kept, 0) AS kept
FROM r LEFT JOIN c ON r.source IS NOT DISTINCT FROM c.source""")

REPOST_COUNTS_SQL = with_cleaned("""
SELECT job_id, count(DISTINCT line_no) AS lines, min(line_no) AS first_line_no, max(line_no) AS last_line_no,
  arg_min(scraped_at, line_no) AS first_scraped_at, arg_max(scraped_at, line_no) AS last_scraped_at,
  count(DISTINCT company) AS companies
FROM raw WHERE job_id IS NOT NULL GROUP BY job_id HAVING count(DISTINCT line_no) >= 2""")

DUPLICATE_CONTENT_GROUPS_SQL = with_cleaned("""
, s1 AS (SELECT r.* FROM raw r JOIN first_by_id f ON r.line_no = f.line_no)
SELECT title, company, location, date_posted, min(line_no) AS kept_line_no,
  arg_min(job_id, line_no) AS kept_job_id, count(DISTINCT line_no) AS rows
FROM s1 GROUP BY title, company, location, date_posted HAVING count(DISTINCT line_no) >= 2""")

SKILL_ALIAS_COVERAGE_SQL = with_cleaned(f"""
, cp AS (SELECT line_no, lower(trim(p, {WS_SQL})) AS token
         FROM (SELECT line_no, unnest(string_split_regex(coalesce(skills, ''), '{rules.SKILL_SEPARATORS}')) AS p
               FROM raw)),
cov AS (SELECT token, count(DISTINCT line_no) AS lines FROM cp
        WHERE token <> '' AND token NOT IN (SELECT term FROM blocked_skills WHERE term IS NOT NULL) GROUP BY 1),
cov_named AS (SELECT cov.token, coalesce(a.canonical, {title_sql('cov.token')}) AS name, a.alias IS NOT NULL AS via_alias,
                 cov.lines FROM cov LEFT JOIN skill_aliases a ON a.alias = cov.token)
SELECT token, CASE WHEN length(name) >= {rules.MIN_SKILL_LENGTH} THEN name END AS canonical, via_alias, lines
FROM cov_named""")

QUARANTINE_REASON_COUNTS_SQL = with_cleaned(
    "SELECT reason, count(*) AS lines FROM checked WHERE reason IS NOT NULL GROUP BY reason")
