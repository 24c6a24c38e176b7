"""Reference SQL (DuckDB dialect) for the caseload over time."""

from blotter.plans.status_sql import CURRENT, SCD2_STATUS_HISTORY_SQL

MONTH_END_CASE_STATUS_SQL = f"""
WITH v AS (SELECT h.*, c.area FROM ({SCD2_STATUS_HISTORY_SQL}) h JOIN {CURRENT} c ON c.dr_no = h.dr_no),
m AS (SELECT range AS first, range + INTERVAL 1 MONTH AS t
      FROM range(TIMESTAMP '2020-01-01', TIMESTAMP '2024-01-01', INTERVAL 1 MONTH))
SELECT CAST(t - INTERVAL 1 DAY AS DATE) AS month_end, area, status, count(*) AS incidents,
       count(*) FILTER (WHERE valid_from >= first) AS entered
FROM m JOIN v ON valid_from < t AND (valid_to IS NULL OR valid_to >= t)
GROUP BY 1, 2, 3"""

CASE_OPEN_DURATION_SQL = f"""
WITH h AS ({SCD2_STATUS_HISTORY_SQL}),
k AS (SELECT dr_no, min(valid_from) AS opened, min(valid_from) FILTER (WHERE status IS NOT NULL AND status != 'IC') AS closed_at
      FROM h GROUP BY dr_no),
d AS (SELECT c.crm_cd, closed_at IS NOT NULL AS closes,
             date_sub('second', opened, coalesce(closed_at, (SELECT max(valid_from) FROM h))) // 86400 AS day
      FROM k JOIN {CURRENT} c ON c.dr_no = k.dr_no),
e AS (SELECT a.crm_cd, a.day, count(*) FILTER (WHERE b.day = a.day AND b.closes) AS closed, count(*) AS at_risk
      FROM (SELECT DISTINCT crm_cd, day FROM d WHERE closes) a JOIN d b ON b.crm_cd = a.crm_cd AND b.day >= a.day GROUP BY 1, 2)
SELECT crm_cd, day, at_risk, closed, product(1 - closed / at_risk) OVER (PARTITION BY crm_cd ORDER BY day) AS open_share FROM e"""
