"""Reference SQL (DuckDB dialect) for the warehouse queries.

Each constant states, over views named after the input tables, what the
Spark query of the same name in ``blotter.plans.warehouse`` returns.  The
tests run both and compare; the SQL is plain row-at-a-time logic with no
concern for scale.
"""

# Unicode white space as Python's str.isspace sees it (RE2 classes are ASCII-only).
WS = r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

PARSE_RPTD = "try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p')"
PARSE_OCC = "try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p')"


def day_key(ts: str) -> str:
    return (
        f"CASE WHEN {ts} = date_trunc('day', {ts}) "
        f"AND CAST({ts} AS DATE) BETWEEN DATE '2020-01-01' AND DATE '2023-12-31' "
        f"THEN date_diff('day', DATE '2019-12-31', CAST({ts} AS DATE)) END"
    )


TIME_KEY = (
    "CASE WHEN time_occ >= 0 "
    "AND CAST(substr(printf('%04d', time_occ), 1, 2) AS BIGINT) <= 23 "
    "AND CAST(substr(printf('%04d', time_occ), 3) AS BIGINT) <= 59 "
    "THEN CAST(substr(printf('%04d', time_occ), 1, 2) AS BIGINT) * 60 "
    "+ CAST(substr(printf('%04d', time_occ), 3) AS BIGINT) + 1 END"
)

AGE_BAND = (
    "CASE WHEN vict_age IS NULL THEN 'Nieznany' WHEN vict_age < 18 THEN '0-17' "
    "WHEN vict_age < 30 THEN '18-29' WHEN vict_age < 45 THEN '30-40' "
    "WHEN vict_age < 60 THEN '40-59' WHEN vict_age < 75 THEN '60-74' ELSE '75+' END"
)

STREET = (
    "trim(regexp_replace(regexp_replace(location, "
    rf"'^\p{{Nd}}+{WS}?[A-Za-z]{{0,2}}{WS}?', ''), '{WS}+', ' ', 'g'), ' ')"
)

STAGED = f"""staged AS (
  SELECT row_seq AS _ord, dr_no AS DR_NO,
         {day_key(PARSE_RPTD)} AS Date_Rptd_ID,
         {day_key(PARSE_OCC)} AS Date_Occ_ID,
         {TIME_KEY} AS Time_ID,
         area, area_name, rpt_dist_no, crm_cd, crm_cd_desc, part_1_2,
         {AGE_BAND} AS vict_band, vict_sex, vict_descent,
         premis_cd, premis_desc, weapon_used_cd, weapon_desc, status, status_desc,
         {STREET} AS street
  FROM incident_reports)"""


def _dim(name: str, attrs: list[str], names: list[str], key: str) -> str:
    sel = ", ".join(f"{a} AS {n}" for a, n in zip(attrs, names))
    group = ", ".join(attrs)
    return f"""{name} AS (
  SELECT {sel}, row_number() OVER (ORDER BY first_ord) AS {key}
  FROM (SELECT {group}, min(_ord) AS first_ord FROM staged GROUP BY {group}))"""


DIMS = ",\n".join([
    _dim("dim_area", ["area", "area_name", "rpt_dist_no"], ["Area_Code", "Area_Name", "Rpt_Dist_No"], "Area_ID"),
    _dim("dim_crime", ["crm_cd", "crm_cd_desc", "part_1_2"], ["Crm_Cd", "Crm_Cd_Desc", "Part"], "Crm_Cd_ID"),
    _dim("dim_victim", ["vict_band", "vict_sex", "vict_descent"], ["Vict_Age", "Vict_Sex", "Vict_Descent"], "Victim_ID"),
    _dim("dim_premis", ["premis_cd", "premis_desc"], ["Premis_Cd", "Premis_Desc"], "Premis_ID"),
    _dim("dim_weapon", ["weapon_used_cd", "weapon_desc"], ["Weapon_Used_Cd", "Weapon_Desc"], "Weapon_ID"),
    _dim("dim_status", ["status", "status_desc"], ["Status", "Status_Desc"], "Status_ID"),
    _dim("dim_location", ["street"], ["LOCATION"], "Location_ID"),
])

FACT = f"""fact AS (
  SELECT s.DR_NO, s.Date_Rptd_ID, s.Date_Occ_ID, s.Time_ID, a.Area_ID, v.Victim_ID,
         p.Premis_ID, w.Weapon_ID, st.Status_ID, l.Location_ID, c.Crm_Cd_ID,
         row_number() OVER (ORDER BY s._ord, p.Premis_ID, w.Weapon_ID, st.Status_ID, c.Crm_Cd_ID)
           AS Fact_ID
  FROM staged s
  LEFT JOIN dim_area a ON s.area IS NOT DISTINCT FROM a.Area_Code
       AND s.area_name IS NOT DISTINCT FROM a.Area_Name
       AND s.rpt_dist_no IS NOT DISTINCT FROM a.Rpt_Dist_No
  LEFT JOIN dim_victim v ON s.vict_band IS NOT DISTINCT FROM v.Vict_Age
       AND s.vict_sex IS NOT DISTINCT FROM v.Vict_Sex
       AND s.vict_descent IS NOT DISTINCT FROM v.Vict_Descent
  LEFT JOIN dim_premis p ON s.premis_cd IS NOT DISTINCT FROM p.Premis_Cd
  LEFT JOIN dim_weapon w ON s.weapon_used_cd IS NOT DISTINCT FROM w.Weapon_Used_Cd
  LEFT JOIN dim_status st ON s.status IS NOT DISTINCT FROM st.Status
  LEFT JOIN dim_location l ON s.street IS NOT DISTINCT FROM l.LOCATION
  LEFT JOIN dim_crime c ON s.crm_cd IS NOT DISTINCT FROM c.Crm_Cd
  WHERE s.Date_Rptd_ID IS NOT NULL AND s.Date_Occ_ID IS NOT NULL)"""

DIM_DATE = """dim_date AS (
  SELECT year(d) AS Year, month(d) AS Month, day(d) AS Day, dayname(d) AS Weekday,
         (month(d) - 1) // 3 + 1 AS Quarter, date_diff('day', DATE '2019-12-31', d) AS Date_ID
  FROM (SELECT CAST(range AS DATE) AS d
        FROM range(DATE '2020-01-01', DATE '2024-01-01', INTERVAL 1 DAY)))"""

DIM_TIME = """dim_time AS (
  SELECT h AS Hour, m AS Minute,
         CASE WHEN h < 6 THEN 'Noc' WHEN h < 12 THEN 'Poranek'
              WHEN h < 18 THEN 'Popołudnie' ELSE 'Wieczór' END AS Time_Of_Day,
         h * 60 + m + 1 AS Time_ID
  FROM (SELECT range // 60 AS h, range % 60 AS m FROM range(1440)))"""

WITH_ALL = f"WITH {STAGED},\n{DIMS},\n{FACT},\n{DIM_DATE},\n{DIM_TIME}\n"

DIM_AREA_SQL = WITH_ALL + "SELECT * FROM dim_area"
DIM_CRIME_SQL = WITH_ALL + "SELECT * FROM dim_crime"
DIM_VICTIM_SQL = WITH_ALL + "SELECT * FROM dim_victim"
DIM_PREMIS_SQL = WITH_ALL + "SELECT * FROM dim_premis"
DIM_WEAPON_SQL = WITH_ALL + "SELECT * FROM dim_weapon"
DIM_STATUS_SQL = WITH_ALL + "SELECT * FROM dim_status"
DIM_LOCATION_SQL = WITH_ALL + "SELECT * FROM dim_location"
FACT_INCIDENTS_SQL = WITH_ALL + "SELECT * FROM fact"

IN_CALENDAR_INCIDENTS_SQL = WITH_ALL + """
SELECT _ord AS row_seq, DR_NO AS dr_no, Date_Rptd_ID, Date_Occ_ID FROM staged
WHERE Date_Rptd_ID IS NOT NULL AND Date_Occ_ID IS NOT NULL"""

INCIDENT_DAY_DISTRICT_SQL = WITH_ALL + """
SELECT s.DR_NO, s.Date_Rptd_ID, s.Date_Occ_ID, a.Area_ID FROM staged s
LEFT JOIN dim_area a ON s.area IS NOT DISTINCT FROM a.Area_Code
     AND s.area_name IS NOT DISTINCT FROM a.Area_Name
     AND s.rpt_dist_no IS NOT DISTINCT FROM a.Rpt_Dist_No
WHERE s.Date_Rptd_ID IS NOT NULL AND s.Date_Occ_ID IS NOT NULL"""

DROP_COLUMNS_SQL = """
SELECT dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, part_1_2, crm_cd,
       crm_cd_desc, vict_age, vict_sex, vict_descent, premis_cd, premis_desc, weapon_used_cd,
       weapon_desc, status, status_desc, location, row_seq, received_at
FROM incident_reports"""

FACT_FANOUT_ROWS_SQL = WITH_ALL + """,
pc AS (SELECT Premis_Cd AS code, count(*) AS n FROM dim_premis GROUP BY 1),
wc AS (SELECT Weapon_Used_Cd AS code, count(*) AS n FROM dim_weapon GROUP BY 1),
sc AS (SELECT Status AS code, count(*) AS n FROM dim_status GROUP BY 1),
cc AS (SELECT Crm_Cd AS code, count(*) AS n FROM dim_crime GROUP BY 1)
SELECT s._ord AS row_seq, s.DR_NO AS dr_no, pc.n AS premis_members, wc.n AS weapon_members,
       sc.n AS status_members, cc.n AS crime_members, pc.n * wc.n * sc.n * cc.n AS facts
FROM staged s
JOIN pc ON s.premis_cd IS NOT DISTINCT FROM pc.code
JOIN wc ON s.weapon_used_cd IS NOT DISTINCT FROM wc.code
JOIN sc ON s.status IS NOT DISTINCT FROM sc.code
JOIN cc ON s.crm_cd IS NOT DISTINCT FROM cc.code
WHERE s.Date_Rptd_ID IS NOT NULL AND s.Date_Occ_ID IS NOT NULL
  AND pc.n * wc.n * sc.n * cc.n > 1"""

UNUSED_DIMENSION_MEMBERS_SQL = WITH_ALL + """
SELECT 'Dim_Area' AS dimension, d.Area_ID AS member_id, count(*) AS rows FROM dim_area d
  JOIN staged s ON s.area IS NOT DISTINCT FROM d.Area_Code
   AND s.area_name IS NOT DISTINCT FROM d.Area_Name AND s.rpt_dist_no IS NOT DISTINCT FROM d.Rpt_Dist_No
  WHERE d.Area_ID NOT IN (SELECT Area_ID FROM fact WHERE Area_ID IS NOT NULL) GROUP BY 1, 2
UNION ALL
SELECT 'Dim_Crime', d.Crm_Cd_ID, count(*) FROM dim_crime d
  JOIN staged s ON s.crm_cd IS NOT DISTINCT FROM d.Crm_Cd
   AND s.crm_cd_desc IS NOT DISTINCT FROM d.Crm_Cd_Desc AND s.part_1_2 IS NOT DISTINCT FROM d.Part
  WHERE d.Crm_Cd_ID NOT IN (SELECT Crm_Cd_ID FROM fact WHERE Crm_Cd_ID IS NOT NULL) GROUP BY 1, 2
UNION ALL
SELECT 'Dim_Victim', d.Victim_ID, count(*) FROM dim_victim d
  JOIN staged s ON s.vict_band IS NOT DISTINCT FROM d.Vict_Age
   AND s.vict_sex IS NOT DISTINCT FROM d.Vict_Sex AND s.vict_descent IS NOT DISTINCT FROM d.Vict_Descent
  WHERE d.Victim_ID NOT IN (SELECT Victim_ID FROM fact WHERE Victim_ID IS NOT NULL) GROUP BY 1, 2
UNION ALL
SELECT 'Dim_Premis', d.Premis_ID, count(*) FROM dim_premis d
  JOIN staged s ON s.premis_cd IS NOT DISTINCT FROM d.Premis_Cd
   AND s.premis_desc IS NOT DISTINCT FROM d.Premis_Desc
  WHERE d.Premis_ID NOT IN (SELECT Premis_ID FROM fact WHERE Premis_ID IS NOT NULL) GROUP BY 1, 2
UNION ALL
SELECT 'Dim_Weapon', d.Weapon_ID, count(*) FROM dim_weapon d
  JOIN staged s ON s.weapon_used_cd IS NOT DISTINCT FROM d.Weapon_Used_Cd
   AND s.weapon_desc IS NOT DISTINCT FROM d.Weapon_Desc
  WHERE d.Weapon_ID NOT IN (SELECT Weapon_ID FROM fact WHERE Weapon_ID IS NOT NULL) GROUP BY 1, 2
UNION ALL
SELECT 'Dim_Status', d.Status_ID, count(*) FROM dim_status d
  JOIN staged s ON s.status IS NOT DISTINCT FROM d.Status
   AND s.status_desc IS NOT DISTINCT FROM d.Status_Desc
  WHERE d.Status_ID NOT IN (SELECT Status_ID FROM fact WHERE Status_ID IS NOT NULL) GROUP BY 1, 2
UNION ALL
SELECT 'Dim_Location', d.Location_ID, count(*) FROM dim_location d
  JOIN staged s ON s.street IS NOT DISTINCT FROM d.LOCATION
  WHERE d.Location_ID NOT IN (SELECT Location_ID FROM fact WHERE Location_ID IS NOT NULL)
  GROUP BY 1, 2"""

INCIDENT_EXACT_DEDUP_SQL = "SELECT DISTINCT * FROM incident_reports"
