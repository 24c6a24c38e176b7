"""Reference SQL (DuckDB dialect) for the audit queries."""

from blotter.plans.status_sql import CURRENT
from blotter.plans.warehouse_sql import PARSE_OCC, PARSE_RPTD, STREET, WITH_ALL

_KEY_COLS = (
    "dr_no", "date_rptd", "date_occ", "time_occ", "area", "area_name", "rpt_dist_no",
    "crm_cd", "crm_cd_desc", "part_1_2", "vict_age", "vict_sex", "vict_descent",
    "premis_cd", "premis_desc", "weapon_used_cd", "weapon_desc", "status", "status_desc",
    "location",
)

KEY_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS null_rows, "
    f"count(*) = count({c}) AS passed FROM incident_reports"
    for c in _KEY_COLS
)

PRIMARY_KEY_CHECK_SQL = """
SELECT dr_no, count(*) AS rows, count(DISTINCT row_seq) AS versions
FROM incident_reports GROUP BY dr_no HAVING count(*) > 1"""

FOREIGN_KEY_CHECK_SQL = """
SELECT dr_no, count(DISTINCT update_id) AS updates, min(changed_at) AS first_changed_at,
       max(changed_at) AS last_changed_at
FROM status_updates WHERE dr_no NOT IN (SELECT dr_no FROM incident_reports WHERE dr_no IS NOT NULL)
GROUP BY dr_no"""


def _reason(text: str, parsed: str) -> str:
    return (
        f"CASE WHEN {text} IS NULL THEN 'null' WHEN {parsed} IS NULL THEN 'unparseable' "
        f"WHEN {parsed} <> date_trunc('day', {parsed}) THEN 'not_midnight' "
        f"WHEN CAST({parsed} AS DATE) < DATE '2020-01-01' THEN 'before_range' "
        f"WHEN CAST({parsed} AS DATE) > DATE '2023-12-31' THEN 'after_range' END"
    )


DATE_ROLE_CHECK_SQL = f"""
SELECT role, reason, count(*) AS rows FROM (
  SELECT 'reported' AS role, {_reason('date_rptd', PARSE_RPTD)} AS reason FROM incident_reports
  UNION ALL
  SELECT 'occurred', {_reason('date_occ', PARSE_OCC)} FROM incident_reports)
WHERE reason IS NOT NULL GROUP BY 1, 2"""

AREA_NAME_VARIANTS_SQL = """
SELECT area, area_name, count(*) AS rows FROM incident_reports
WHERE area IN (SELECT area FROM incident_reports GROUP BY area HAVING count(DISTINCT area_name) > 1)
GROUP BY 1, 2"""

CODE_DESCRIPTION_CONFLICTS_SQL = """
WITH p AS (
  SELECT 'crime' AS kind, CAST(crm_cd AS VARCHAR) AS code, crm_cd_desc AS d FROM incident_reports
  UNION ALL SELECT 'premises', CAST(premis_cd AS VARCHAR), premis_desc FROM incident_reports
  UNION ALL SELECT 'weapon', CAST(weapon_used_cd AS VARCHAR), weapon_desc FROM incident_reports
  UNION ALL SELECT 'status', status, status_desc FROM incident_reports)
SELECT kind, code, count(DISTINCT d) + max(CASE WHEN d IS NULL THEN 1 ELSE 0 END) AS descriptions,
       count(*) AS rows
FROM p GROUP BY 1, 2
HAVING count(DISTINCT d) + max(CASE WHEN d IS NULL THEN 1 ELSE 0 END) >= 2"""

_SRC = (
    "dr_no", "date_rptd", "date_occ", "time_occ", "area", "area_name", "rpt_dist_no",
    "part_1_2", "crm_cd", "crm_cd_desc", "mocodes", "vict_age", "vict_sex", "vict_descent",
    "premis_cd", "premis_desc", "weapon_used_cd", "weapon_desc", "status", "status_desc",
    "crm_cd_1", "crm_cd_2", "crm_cd_3", "crm_cd_4", "location", "cross_street", "lat", "lon",
)
_CHANGED = ", ".join(
    f"CASE WHEN count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) > 1 "
    f"THEN '{c}' END"
    for c in sorted(_SRC)
)

RESEND_CONFLICTS_SQL = f"""
SELECT dr_no, count(*) AS versions, list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS changed_columns
FROM (SELECT DISTINCT {', '.join(_SRC)} FROM incident_reports)
GROUP BY dr_no HAVING count(*) >= 2"""

_ALL = _SRC + ("row_seq", "received_at")

DATA_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
    f"count(DISTINCT {c}) AS distinct_values FROM incident_reports"
    for c in _ALL
)

DUPLICATE_REPORT_DETECTION_SQL = f"""
SELECT date_occ, time_occ, crm_cd, location, count(DISTINCT dr_no) AS incidents,
       list_sort(list(DISTINCT dr_no)) AS dr_nos
FROM (SELECT dr_no, date_occ, time_occ, crm_cd, {STREET} AS location FROM {CURRENT})
WHERE date_occ IS NOT NULL AND time_occ IS NOT NULL AND crm_cd IS NOT NULL
  AND location IS NOT NULL AND location <> ''
GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT dr_no) >= 2"""

_PK = (
    ("Dim_Date", "dim_date", "Date_ID"), ("Dim_Time", "dim_time", "Time_ID"),
    ("Dim_Area", "dim_area", "Area_ID"), ("Dim_Crime", "dim_crime", "Crm_Cd_ID"),
    ("Dim_Victim", "dim_victim", "Victim_ID"), ("Dim_Premis", "dim_premis", "Premis_ID"),
    ("Dim_Weapon", "dim_weapon", "Weapon_ID"), ("Dim_Status", "dim_status", "Status_ID"),
    ("Dim_Location", "dim_location", "Location_ID"), ("Fact_Incidents", "fact", "Fact_ID"),
)
_FK = (
    ("Time_ID", "dim_time", "Time_ID"), ("Area_ID", "dim_area", "Area_ID"),
    ("Crm_Cd_ID", "dim_crime", "Crm_Cd_ID"), ("Victim_ID", "dim_victim", "Victim_ID"),
    ("Premis_ID", "dim_premis", "Premis_ID"), ("Weapon_ID", "dim_weapon", "Weapon_ID"),
    ("Status_ID", "dim_status", "Status_ID"), ("Location_ID", "dim_location", "Location_ID"),
    ("Date_Occ_ID", "dim_date", "Date_ID"), ("Date_Rptd_ID", "dim_date", "Date_ID"),
)
_CHECKS = [
    f"SELECT '{t}' AS table_name, '{k}' AS column_name, 'not_null' AS \"check\", "
    f"count(*) - count({k}) AS violations FROM {v}"
    for t, v, k in _PK
] + [
    f"SELECT '{t}', '{k}', 'unique', (SELECT count(*) FROM (SELECT {k} FROM {v} "
    f"WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1))"
    for t, v, k in _PK
] + [
    f"SELECT 'Fact_Incidents', '{c}', 'foreign', count(*) FROM fact "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {k} FROM {d} WHERE {k} IS NOT NULL)"
    for c, d, k in _FK
]

INTEGRITY_REPORT_SQL = WITH_ALL + ", checks AS (" + "\nUNION ALL\n".join(_CHECKS) + """)
SELECT table_name, column_name, "check", violations, violations = 0 AS passed FROM checks"""
