"""Reference SQL (DuckDB dialect) for the patterns across incidents."""

from blotter.plans.status_sql import CURRENT
from blotter.plans.warehouse_sql import PARSE_OCC, STREET, WS

NEAR_REPEAT_INCIDENTS_SQL = f"""
WITH p AS (SELECT dr_no, crm_cd, CAST({PARSE_OCC} AS DATE) AS d,
                  CAST(round(lat * 10000) AS BIGINT) AS x, CAST(round(lon * 10000) AS BIGINT) AS y
           FROM {CURRENT} WHERE isfinite(lat) AND isfinite(lon) AND NOT (lat = 0 AND lon = 0))
SELECT a.dr_no, a.crm_cd, count(*) AS preceding, CAST(min(a.d - b.d) AS INTEGER) AS days_since
FROM p a JOIN p b ON a.crm_cd = b.crm_cd AND a.d - b.d BETWEEN 1 AND 14
     AND abs(a.x - b.x) <= 50 AND abs(a.y - b.y) <= 50
GROUP BY a.dr_no, a.crm_cd"""

METHOD_CODE_PAIRS_SQL = f"""
WITH c AS (SELECT DISTINCT dr_no, unnest(regexp_split_to_array(mocodes, '{WS}+')) AS code FROM {CURRENT}),
k AS (SELECT * FROM c WHERE code != ''),
n AS (SELECT code, count(*) AS n FROM k GROUP BY code)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS incidents, any_value(na.n) AS incidents_a, any_value(nb.n) AS incidents_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT dr_no) FROM k) / (any_value(na.n)::DOUBLE * any_value(nb.n)) AS lift
FROM k a JOIN k b ON a.dr_no = b.dr_no AND a.code < b.code JOIN n na ON na.code = a.code JOIN n nb ON nb.code = b.code
GROUP BY 1, 2"""

LOCATION_CROSS_STREET_PAIRS_SQL = f"""
WITH s AS (SELECT {STREET} AS street, trim(regexp_replace(cross_street, '{WS}+', ' ', 'g'), ' ') AS cross_street FROM {CURRENT}),
p AS (SELECT street, cross_street, count(*) AS incidents FROM s WHERE street != '' AND cross_street != '' GROUP BY 1, 2)
SELECT p.*, p.incidents + coalesce(q.incidents, 0) AS crossing_incidents
FROM p LEFT JOIN p q ON q.street = p.cross_street AND q.cross_street = p.street AND p.street != p.cross_street"""
