"""Reference SQL (DuckDB dialect) for series of incidents."""

from blotter.plans.status_sql import CURRENT
from blotter.plans.warehouse_sql import PARSE_OCC, WS

INCIDENT_SERIES_SQL = f"""
WITH RECURSIVE p AS MATERIALIZED (
  SELECT dr_no, crm_cd, CAST({PARSE_OCC} AS DATE) AS d,
         CAST(round(lat * 10000) AS BIGINT) AS x, CAST(round(lon * 10000) AS BIGINT) AS y,
         list_filter(list_distinct(regexp_split_to_array(mocodes, '{WS}+')), lambda c: c != '') AS codes
  FROM {CURRENT} WHERE isfinite(lat) AND isfinite(lon) AND NOT (lat = 0 AND lon = 0)),
links AS MATERIALIZED (
  SELECT a.dr_no AS a, b.dr_no AS b
  FROM p a JOIN p b ON a.crm_cd = b.crm_cd AND a.dr_no != b.dr_no AND abs(a.d - b.d) <= 28
       AND abs(a.x - b.x) <= 100 AND abs(a.y - b.y) <= 100
  WHERE len(list_intersect(a.codes, b.codes)) >= 2),
reached AS (SELECT a AS dr_no, a AS origin FROM links
            UNION SELECT l.b, r.origin FROM reached r JOIN links l ON l.a = r.dr_no),
s AS (SELECT dr_no, min(origin) AS series_id FROM reached GROUP BY dr_no)
SELECT dr_no, crm_cd, series_id, count(*) OVER w AS incidents, min(d) OVER w AS first_day, max(d) OVER w AS last_day
FROM s JOIN p USING (dr_no) WINDOW w AS (PARTITION BY series_id)"""
