"""Reference SQL (DuckDB) for the contact jobs; see ``loans_sql``."""

from __future__ import annotations

RANK_JOBS_BY_BALANCE_SQL = """
SELECT job, avg(balance) AS avg_balance, count(*) AS count
FROM bank_contacts GROUP BY job
ORDER BY avg_balance DESC NULLS LAST
"""

MARITAL_OUTCOME_COUNTS_SQL = """
SELECT marital, y, count(*) AS cnt FROM bank_contacts
GROUP BY marital, y ORDER BY marital ASC NULLS LAST, y ASC NULLS LAST
"""

_AGE_BIN = (
    "CAST(floor(age / 10) * 10 AS BIGINT)::VARCHAR || '-' || "
    "CAST(floor(age / 10) * 10 + 9 AS BIGINT)::VARCHAR"
)

AGE_BIN_HISTOGRAM_SQL = f"""
SELECT {_AGE_BIN} AS age_bin, count(*) AS count
FROM bank_contacts GROUP BY 1 ORDER BY 1 ASC NULLS LAST
"""

AGE_BINS_SQL = f"SELECT contact_id, {_AGE_BIN} AS age_bin FROM bank_contacts"

PROFILE_CONTACTS_SQL = """
SELECT CAST(c.ordinal_position AS INTEGER) AS position, c.column_name,
       CASE c.data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
            WHEN 'VARCHAR' THEN 'string' ELSE lower(c.data_type) END AS data_type,
       (SELECT count(*) FROM bank_contacts) AS row_count,
       CAST((SELECT count(*) FROM information_schema.columns
             WHERE table_name = 'bank_contacts') AS INTEGER) AS column_count
FROM information_schema.columns c WHERE c.table_name = 'bank_contacts'
"""

PREVIEW_CONTACTS_SQL = "SELECT * FROM bank_contacts ORDER BY contact_id LIMIT 5"

CONTACT_RATIO_FEATURES_SQL = """
SELECT contact_id,
  CASE WHEN duration + 1 <> 0 THEN balance / (duration + 1.0) END AS balance_to_duration_ratio,
  CASE WHEN campaign + 1 <> 0 THEN balance / (campaign + 1.0) END AS balance_per_campaign
FROM bank_contacts
"""

CONTACT_WEEKDAY_SQL = """
SELECT contact_id,
  CAST(isodow(try_strptime(
    '2008-' || CASE lower(substr(month, 1, 3))
      WHEN 'jan' THEN '01' WHEN 'feb' THEN '02' WHEN 'mar' THEN '03' WHEN 'apr' THEN '04'
      WHEN 'may' THEN '05' WHEN 'jun' THEN '06' WHEN 'jul' THEN '07' WHEN 'aug' THEN '08'
      WHEN 'sep' THEN '09' WHEN 'oct' THEN '10' WHEN 'nov' THEN '11' WHEN 'dec' THEN '12'
    END || '-' || CAST(day_of_week AS VARCHAR), '%Y-%m-%d')) - 1 AS INTEGER) AS day_of_week
FROM bank_contacts
"""

ENCODE_YES_NO_FLAGS_SQL = """
SELECT contact_id,
  CAST(CASE y WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS INTEGER) AS target,
  CAST(CASE "default" WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS INTEGER) AS has_default,
  CAST(CASE housing WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS INTEGER) AS has_housing,
  CAST(CASE loan WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS INTEGER) AS has_loan
FROM bank_contacts
"""

ENCODE_EDUCATION_LEVEL_SQL = """
SELECT contact_id, CAST(CASE education WHEN 'unknown' THEN 0 WHEN 'primary' THEN 1
  WHEN 'secondary' THEN 2 WHEN 'tertiary' THEN 3 END AS INTEGER) AS education_level
FROM bank_contacts
"""

ENCODE_CONTACT_MONTH_SQL = """
SELECT contact_id, CAST(CASE month
  WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4
  WHEN 'may' THEN 5 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8
  WHEN 'sep' THEN 9 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12
  END AS INTEGER) AS contact_month
FROM bank_contacts
"""

_COMBO = "coalesce(education, 'nan') || '_' || coalesce(job, 'nan')"

LABEL_ENCODE_EDUCATION_JOB_SQL = f"""
WITH c AS (SELECT contact_id, {_COMBO} AS job_edu_combo FROM bank_contacts),
v AS (SELECT job_edu_combo, CAST(row_number() OVER (ORDER BY job_edu_combo COLLATE "C") - 1 AS INTEGER) AS code
      FROM (SELECT DISTINCT job_edu_combo FROM c))
SELECT c.contact_id, c.job_edu_combo, v.code AS job_edu_encoded
FROM c JOIN v USING (job_edu_combo)
"""

ONE_HOT_JOB_CONTACT_SQL = """
WITH cats AS (
  SELECT DISTINCT 'job' AS f, job AS v FROM bank_contacts WHERE job IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'contact' AS f, contact AS v FROM bank_contacts WHERE contact IS NOT NULL
)
SELECT b.contact_id, cats.f || '_' || cats.v AS feature_name,
       coalesce(CASE cats.f WHEN 'job' THEN b.job ELSE b.contact END = cats.v, false) AS flag
FROM bank_contacts b CROSS JOIN cats
"""

FREQUENCY_ENCODE_MARITAL_SQL = """
WITH f AS (
  SELECT marital, count(*) / (SELECT count(marital) FROM bank_contacts) AS share
  FROM bank_contacts WHERE marital IS NOT NULL GROUP BY marital
)
SELECT b.contact_id, f.share AS marital_freq
FROM bank_contacts b LEFT JOIN f ON b.marital = f.marital
"""

AVG_DURATION_BY_EDUCATION_SQL = """
SELECT b.contact_id, b.education, m.avg_duration_by_edu
FROM bank_contacts b
LEFT JOIN (SELECT education, avg(duration) AS avg_duration_by_edu FROM bank_contacts
           WHERE education IS NOT NULL GROUP BY education) m
  ON b.education = m.education
"""

APPLY_FITTED_CONTACT_ENCODERS_SQL = f"""
WITH c AS (SELECT contact_id, marital, {_COMBO} AS combo FROM bank_contacts),
train AS (SELECT * FROM c WHERE contact_id % 2 = 0),
score AS (SELECT * FROM c WHERE contact_id % 2 <> 0),
codes AS (SELECT combo, CAST(row_number() OVER (ORDER BY combo COLLATE "C") - 1 AS INTEGER) AS code
          FROM (SELECT DISTINCT combo FROM train)),
shares AS (SELECT marital, count(*) / (SELECT count(marital) FROM train) AS share
           FROM train WHERE marital IS NOT NULL GROUP BY marital)
SELECT s.contact_id, codes.code AS job_edu_encoded, shares.share AS marital_freq
FROM score s LEFT JOIN codes ON s.combo = codes.combo
LEFT JOIN shares ON s.marital = shares.marital
"""
