"""Reference SQL (DuckDB dialect) for estimates of what is not recorded yet."""

from blotter.plans.status_sql import CURRENT
from blotter.plans.warehouse_sql import PARSE_OCC, PARSE_RPTD, day_key


def _month(parsed: str) -> str:
    return f"date_diff('month', DATE '2020-01-01', DATE '2020-01-01' + CAST({day_key(parsed)} - 1 AS INTEGER))"


LATE_REPORT_PROJECTION_SQL = f"""
WITH i AS (SELECT {_month(PARSE_OCC)} AS m, {_month(PARSE_RPTD)} AS r FROM {CURRENT}),
k AS (SELECT m, greatest(r - m, 0) AS delay FROM i WHERE m IS NOT NULL AND r IS NOT NULL),
f AS (SELECT d, CASE WHEN count(*) FILTER (WHERE delay <= d) = 0 THEN 1
                ELSE count(*) FILTER (WHERE delay <= d + 1) / count(*) FILTER (WHERE delay <= d) END AS factor
      FROM range(47) s(d) JOIN k ON m + d + 1 <= 47 GROUP BY d),
e AS (SELECT c.m, (SELECT count(*) FROM k WHERE k.m = c.m) AS reported,
             coalesce((SELECT product(factor) FROM f WHERE d >= 47 - c.m), 1) AS growth
      FROM range(48) c(m))
SELECT CAST(DATE '2020-01-01' + to_months(CAST(m AS INTEGER)) AS DATE) AS month, reported, reported * growth AS expected,
       CASE WHEN reported > 0 THEN 1 / growth END AS completeness
FROM e"""
