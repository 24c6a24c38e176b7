"""Reference SQL (DuckDB dialect) for the status-log queries."""

from blotter.plans.warehouse_sql import PARSE_RPTD

DISTINCT_UPDATES = "(SELECT DISTINCT * FROM status_updates)"
CURRENT = """(SELECT * FROM incident_reports
  QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY received_at DESC, row_seq DESC) = 1)"""

STATUS_UPDATE_DEDUP_SQL = f"SELECT * FROM {DISTINCT_UPDATES}"

INCIDENT_CURRENT_UPSERT_SQL = f"SELECT * FROM {CURRENT}"

PRESENT = f"""present AS (
  SELECT c.dr_no,
         upper(trim(CASE WHEN w.dr_no IS NOT NULL THEN w.status ELSE c.status END)) AS status,
         CASE WHEN w.dr_no IS NOT NULL THEN w.status_desc ELSE c.status_desc END AS status_desc,
         w.changed_at AS status_changed_at,
         coalesce(n.updates, 0) AS updates
  FROM {CURRENT} c
  LEFT JOIN (SELECT * FROM {DISTINCT_UPDATES}
             WHERE action IN ('UPDATE', 'REOPEN') AND status IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY changed_at DESC,
                                        update_id DESC) = 1) w ON w.dr_no = c.dr_no
  LEFT JOIN (SELECT dr_no, count(DISTINCT update_id) AS updates FROM {DISTINCT_UPDATES}
             GROUP BY dr_no) n ON n.dr_no = c.dr_no)"""

STATUS_UPDATE_MERGE_SQL = f"WITH {PRESENT} SELECT * FROM present"

VOIDED_INCIDENTS_SQL = f"""
WITH u AS (SELECT *, row_number() OVER (PARTITION BY dr_no ORDER BY changed_at DESC,
                                         update_id DESC) AS r FROM {DISTINCT_UPDATES})
SELECT l.dr_no, l.update_id, l.changed_at AS voided_at,
       (SELECT upper(trim(p.status)) FROM u p WHERE p.dr_no = l.dr_no AND p.r > 1
          AND p.status IS NOT NULL ORDER BY p.r LIMIT 1) AS prior_status
FROM u l WHERE l.r = 1 AND l.action = 'VOID'"""

SCD2_STATUS_HISTORY_SQL = f"""
WITH ev AS (
  SELECT dr_no, received_at AS ts, 0 AS kind, row_seq AS ord, upper(trim(status)) AS status,
         status_desc FROM (SELECT DISTINCT * FROM incident_reports)
  UNION ALL
  SELECT dr_no, changed_at, 1, update_id, upper(trim(status)), status_desc
  FROM {DISTINCT_UPDATES}
  WHERE action IN ('UPDATE', 'REOPEN') AND status IS NOT NULL
    AND dr_no IN (SELECT dr_no FROM incident_reports)),
m AS (SELECT *, lag(status) OVER (PARTITION BY dr_no ORDER BY ts, kind, ord) AS prev,
             row_number() OVER (PARTITION BY dr_no ORDER BY ts, kind, ord) AS rn FROM ev),
s AS (SELECT * FROM m WHERE rn = 1 OR prev IS DISTINCT FROM status)
SELECT dr_no, row_number() OVER (PARTITION BY dr_no ORDER BY ts, kind, ord) AS version,
       status, status_desc, ts AS valid_from,
       lead(ts) OVER (PARTITION BY dr_no ORDER BY ts, kind, ord) AS valid_to,
       lead(ts) OVER (PARTITION BY dr_no ORDER BY ts, kind, ord) IS NULL AS is_current
FROM s"""

STATUS_UPDATE_LAG_SQL = f"""
WITH c AS (SELECT dr_no, CAST(CAST({PARSE_RPTD} AS DATE) AS TIMESTAMP) AS rep FROM {CURRENT})
SELECT upper(trim(u.source_system)) AS source_system, count(*) AS updates,
       avg(epoch(u.changed_at - c.rep) / 86400.0) AS mean_lag_days,
       count(*) FILTER (WHERE u.changed_at < c.rep) AS early_updates
FROM {DISTINCT_UPDATES} u JOIN c ON u.dr_no = c.dr_no
WHERE c.rep IS NOT NULL GROUP BY 1"""

CLERK_ACTIVITY_SQL = f"""
SELECT clerk_id, CAST(date_trunc('month', changed_at) AS DATE) AS month, count(*) AS updates,
       count(DISTINCT dr_no) AS incidents, count(*) FILTER (WHERE action = 'VOID') AS voids
FROM {DISTINCT_UPDATES} WHERE clerk_id IS NOT NULL GROUP BY 1, 2"""
