"""Reference SQL (DuckDB dialect) for the per-record cleaning queries."""

from blotter.plans.warehouse_sql import (
    AGE_BAND,
    PARSE_OCC,
    PARSE_RPTD,
    STREET,
    TIME_KEY,
    day_key,
)

PARSE_TIMESTAMPS_SQL = f"""
SELECT row_seq, dr_no, {PARSE_RPTD} AS Date_Rptd, {PARSE_OCC} AS Date_Occ
FROM incident_reports"""

DATE_PARTS_SQL = f"""
SELECT row_seq, year(d) AS Year, month(d) AS Month, day(d) AS Day, dayname(d) AS Weekday,
       (month(d) - 1) // 3 + 1 AS Quarter
FROM (SELECT row_seq, CAST({PARSE_OCC} AS DATE) AS d FROM incident_reports)"""

_FOUR = ("CASE WHEN h IS NULL THEN NULL WHEN h < 6 THEN 'Noc' WHEN h < 12 THEN 'Poranek' "
         "WHEN h < 18 THEN 'Popołudnie' ELSE 'Wieczór' END")
_THREE = ("CASE WHEN h IS NULL THEN NULL WHEN h < 6 THEN 'Noc' WHEN h < 12 THEN 'Poranek' "
          "ELSE 'Popołudnie' END")

DAY_PART_SQL = f"""
SELECT row_seq, h AS Hour, {_FOUR} AS Time_Of_Day
FROM (SELECT row_seq, time_occ // 100 AS h FROM incident_reports)"""

TIME_PARTS_SQL = f"""
SELECT row_seq, h AS Hour, m AS Minute, {_THREE} AS Time_Of_Day
FROM (SELECT row_seq, time_occ // 100 AS h, time_occ % 100 AS m FROM incident_reports)"""

CLOCK_LABEL_SQL = """
SELECT row_seq,
       CASE WHEN time_occ >= 0 THEN
         printf('%02d:%02d', CAST(substr(printf('%04d', time_occ), 1, 2) AS BIGINT),
                             CAST(substr(printf('%04d', time_occ), 3) AS BIGINT)) END AS Full_Time
FROM incident_reports"""

VICTIM_AGE_BANDS_SQL = f"SELECT row_seq, vict_age, {AGE_BAND} AS Age_Band FROM incident_reports"

STREET_NAME_SQL = f"SELECT row_seq, {STREET} AS LOCATION FROM incident_reports"

DATE_KEY_LOOKUP_SQL = f"""
SELECT row_seq, dr_no, {day_key(PARSE_RPTD)} AS Date_Rptd_ID, {day_key(PARSE_OCC)} AS Date_Occ_ID
FROM incident_reports"""

TIME_KEY_LOOKUP_SQL = f"SELECT row_seq, time_occ, {TIME_KEY} AS Time_ID FROM incident_reports"
