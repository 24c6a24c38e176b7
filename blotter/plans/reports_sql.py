"""Reference SQL (DuckDB dialect) for the reporting queries."""

from blotter.plans.status_sql import CURRENT, PRESENT
from blotter.plans.warehouse_sql import AGE_BAND, PARSE_OCC, PARSE_RPTD, STREET, WITH_ALL

OCC_DATE = f"CAST({PARSE_OCC} AS DATE)"
RPTD_DATE = f"CAST({PARSE_RPTD} AS DATE)"
LAG = f"date_diff('day', {OCC_DATE}, {RPTD_DATE})"

INCIDENTS_BY_AREA_MONTH_SQL = f"""
SELECT area, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       count(DISTINCT dr_no) AS incidents
FROM (SELECT area, dr_no, {OCC_DATE} AS d FROM {CURRENT}) WHERE d IS NOT NULL GROUP BY ALL"""

CRIME_TYPE_TREND_SQL = f"""
WITH c AS (SELECT crm_cd, year({OCC_DATE}) AS y FROM {CURRENT} WHERE {OCC_DATE} IS NOT NULL),
codes AS (SELECT DISTINCT crm_cd FROM c),
g AS (SELECT crm_cd, y FROM codes, (SELECT unnest(range(2020, 2024)) AS y))
SELECT g.crm_cd, CAST(g.y AS INTEGER) AS year,
       (SELECT count(*) FROM c WHERE c.crm_cd = g.crm_cd AND c.y = g.y) AS incidents,
       (SELECT count(*) FROM c WHERE c.crm_cd = g.crm_cd AND c.y = g.y - 1) AS previous,
       (SELECT count(*) FROM c WHERE c.crm_cd = g.crm_cd AND c.y = g.y)
         - (SELECT count(*) FROM c WHERE c.crm_cd = g.crm_cd AND c.y = g.y - 1) AS change
FROM g"""

WEEKDAY_HOUR_COUNTS_SQL = WITH_ALL + """
SELECT d.Weekday, t.Hour, t.Time_Of_Day, count(*) AS facts, count(DISTINCT f.DR_NO) AS incidents
FROM fact f JOIN dim_date d ON f.Date_Occ_ID = d.Date_ID JOIN dim_time t ON f.Time_ID = t.Time_ID
GROUP BY ALL"""

MONTHLY_ROLLUP_SQL = WITH_ALL + """
SELECT d.Year, d.Quarter, d.Month, count(*) AS facts, count(DISTINCT f.DR_NO) AS incidents
FROM fact f JOIN dim_date d ON f.Date_Occ_ID = d.Date_ID
GROUP BY ROLLUP (d.Year, d.Quarter, d.Month)"""

VICTIM_PROFILE_BY_CRIME_SQL = f"""
SELECT part_1_2, age_band, vict_sex, incidents,
       incidents / sum(incidents) OVER (PARTITION BY part_1_2) AS share
FROM (SELECT part_1_2, {AGE_BAND} AS age_band, vict_sex, count(*) AS incidents
      FROM {CURRENT} GROUP BY 1, 2, 3)"""

WEAPON_USAGE_SHARE_SQL = f"""
WITH c AS (SELECT * FROM {CURRENT}),
w AS (SELECT * FROM (SELECT area, weapon_used_cd, count(*) AS n FROM c
                     WHERE weapon_used_cd IS NOT NULL GROUP BY 1, 2)
      QUALIFY row_number() OVER (PARTITION BY area ORDER BY n DESC, weapon_used_cd) = 1)
SELECT c.area, count(*) AS incidents, count(c.weapon_used_cd) AS with_weapon,
       count(c.weapon_used_cd) / count(*) AS share, any_value(w.weapon_used_cd) AS top_weapon_cd
FROM c LEFT JOIN w ON c.area = w.area GROUP BY c.area"""

REPORT_LAG_STATS_SQL = f"""
SELECT area, count(*) AS incidents, avg(lag) AS mean_lag,
       quantile_disc(lag, 0.5) AS median_lag, quantile_disc(lag, 0.9) AS p90_lag,
       max(lag) AS max_lag
FROM (SELECT area, {LAG} AS lag FROM {CURRENT}) WHERE lag IS NOT NULL GROUP BY area"""

LATE_REPORT_SHARE_SQL = f"""
SELECT crm_cd, count(*) AS incidents, count(*) FILTER (WHERE lag > 30) AS late,
       count(*) FILTER (WHERE lag > 30) / count(*) AS share
FROM (SELECT crm_cd, {LAG} AS lag FROM {CURRENT}) WHERE lag IS NOT NULL GROUP BY crm_cd"""

CLEARANCE_RATE_SQL = f"""
WITH {PRESENT}
SELECT c.area, CAST(year({OCC_DATE}) AS INTEGER) AS year, count(*) AS incidents,
       count(*) FILTER (WHERE p.status IN ('AA', 'JA')) AS arrests,
       count(*) FILTER (WHERE p.status <> 'IC') AS closed,
       count(*) FILTER (WHERE p.status IN ('AA', 'JA')) / count(*) AS arrest_rate
FROM {CURRENT} c JOIN present p ON c.dr_no = p.dr_no
WHERE {OCC_DATE} IS NOT NULL GROUP BY ALL"""

TOP_STREETS_BY_AREA_SQL = f"""
SELECT area, CAST(rank AS INTEGER) AS rank, street, incidents FROM (
  SELECT area, street, incidents,
         row_number() OVER (PARTITION BY area ORDER BY incidents DESC, street) AS rank
  FROM (SELECT area, street, count(*) AS incidents
        FROM (SELECT area, {STREET} AS street FROM {CURRENT})
        WHERE street IS NOT NULL AND street <> '' GROUP BY 1, 2)) WHERE rank <= 10"""

DISTRICT_RANK_SQL = f"""
SELECT area, rpt_dist_no, incidents,
       CAST(dense_rank() OVER (PARTITION BY area ORDER BY incidents DESC) AS INTEGER) AS dense_rank,
       incidents / sum(incidents) OVER (PARTITION BY area) AS share
FROM (SELECT area, rpt_dist_no, count(*) AS incidents FROM {CURRENT} GROUP BY 1, 2)"""

DAILY_INCIDENT_SERIES_SQL = f"""
WITH days AS (SELECT CAST(range AS DATE) AS day
              FROM range(DATE '2020-01-01', DATE '2024-01-01', INTERVAL 1 DAY)),
n AS (SELECT {OCC_DATE} AS day, count(*) AS n FROM {CURRENT} GROUP BY 1),
s AS (SELECT days.day, coalesce(n.n, 0) AS incidents FROM days LEFT JOIN n ON days.day = n.day)
SELECT day, incidents,
       sum(incidents) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS trailing_7d
FROM s"""

ROLLING_7DAY_BY_AREA_SQL = f"""
WITH n AS (SELECT area, {OCC_DATE} AS day, count(*) AS incidents FROM {CURRENT}
           WHERE {OCC_DATE} IS NOT NULL GROUP BY ALL)
SELECT a.area, a.day, a.incidents,
       (SELECT sum(b.incidents) FROM n b WHERE b.area = a.area
          AND b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day) AS trailing_7d
FROM n a"""

AREA_PART_PIVOT_SQL = f"""
SELECT area, count(*) FILTER (WHERE part_1_2 = 1) AS part1,
       count(*) FILTER (WHERE part_1_2 = 2) AS part2,
       count(*) FILTER (WHERE part_1_2 IS NULL OR part_1_2 NOT IN (1, 2)) AS other,
       count(*) AS total
FROM {CURRENT} GROUP BY area"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH r AS (SELECT area, CAST(date_trunc('month', received_at) AS DATE) AS month,
                  CAST(floor(epoch(received_at - CAST({RPTD_DATE} AS TIMESTAMP)) / 86400) AS BIGINT)
                    AS delay
           FROM (SELECT DISTINCT * FROM incident_reports))
SELECT area, month, count(*) AS rows, count(*) FILTER (WHERE delay > 90) AS late,
       max(delay) AS max_delay_days
FROM r WHERE delay IS NOT NULL GROUP BY ALL"""
