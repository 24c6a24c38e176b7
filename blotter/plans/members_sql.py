"""Reference SQL (DuckDB dialect) for the fact table seen from its dimensions."""

from blotter.plans.warehouse_sql import WITH_ALL

# Fact column, dimension, its key, and how kept rows (k) match its members (d).
ROLES = [
    ("Date_Rptd_ID", "Dim_Date", "Date_ID", "k.Date_Rptd_ID = d.Date_ID"),
    ("Date_Occ_ID", "Dim_Date", "Date_ID", "k.Date_Occ_ID = d.Date_ID"),
    ("Time_ID", "Dim_Time", "Time_ID", "k.Time_ID = d.Time_ID"),
    ("Area_ID", "Dim_Area", "Area_ID", "k.area IS NOT DISTINCT FROM d.Area_Code AND k.area_name IS NOT DISTINCT FROM d.Area_Name "
     "AND k.rpt_dist_no IS NOT DISTINCT FROM d.Rpt_Dist_No"),
    ("Victim_ID", "Dim_Victim", "Victim_ID", "k.vict_band IS NOT DISTINCT FROM d.Vict_Age AND k.vict_sex IS NOT DISTINCT FROM d.Vict_Sex "
     "AND k.vict_descent IS NOT DISTINCT FROM d.Vict_Descent"),
    ("Premis_ID", "Dim_Premis", "Premis_ID", "k.premis_cd IS NOT DISTINCT FROM d.Premis_Cd"),
    ("Weapon_ID", "Dim_Weapon", "Weapon_ID", "k.weapon_used_cd IS NOT DISTINCT FROM d.Weapon_Used_Cd"),
    ("Status_ID", "Dim_Status", "Status_ID", "k.status IS NOT DISTINCT FROM d.Status"),
    ("Location_ID", "Dim_Location", "Location_ID", "k.street IS NOT DISTINCT FROM d.LOCATION"),
    ("Crm_Cd_ID", "Dim_Crime", "Crm_Cd_ID", "k.crm_cd IS NOT DISTINCT FROM d.Crm_Cd"),
]

FACT_MEMBERS_USAGE_SQL = WITH_ALL + """,
kept AS (SELECT *, 1 AS one FROM staged WHERE Date_Rptd_ID IS NOT NULL AND Date_Occ_ID IS NOT NULL)
""" + "\nUNION ALL\n".join(f"""
SELECT '{column}' AS fact_column, '{table}' AS dimension, m.id AS member_id, coalesce(f.n, 0) AS facts, m.n AS source_rows
FROM (SELECT d.{key} AS id, count(k.one) AS n FROM {table} d LEFT JOIN kept k ON {match} GROUP BY 1) m
LEFT JOIN (SELECT {column} AS id, count(*) AS n FROM fact GROUP BY 1) f ON f.id = m.id""" for column, table, key, match in ROLES)

INCIDENT_FACT_WIDE_SQL = WITH_ALL + """
SELECT f.Fact_ID, f.DR_NO, DATE '2019-12-31' + CAST(f.Date_Rptd_ID AS INTEGER) AS Date_Rptd,
       DATE '2019-12-31' + CAST(f.Date_Occ_ID AS INTEGER) AS Date_Occ, t.Hour, t.Minute, t.Time_Of_Day,
       a.Area_Code, a.Area_Name, a.Rpt_Dist_No, c.Crm_Cd, c.Crm_Cd_Desc, c.Part, v.Vict_Age, v.Vict_Sex, v.Vict_Descent,
       p.Premis_Cd, p.Premis_Desc, w.Weapon_Used_Cd, w.Weapon_Desc, s.Status, s.Status_Desc, l.LOCATION
FROM fact f LEFT JOIN dim_time t ON t.Time_ID = f.Time_ID LEFT JOIN dim_area a ON a.Area_ID = f.Area_ID
LEFT JOIN dim_crime c ON c.Crm_Cd_ID = f.Crm_Cd_ID LEFT JOIN dim_victim v ON v.Victim_ID = f.Victim_ID
LEFT JOIN dim_premis p ON p.Premis_ID = f.Premis_ID LEFT JOIN dim_weapon w ON w.Weapon_ID = f.Weapon_ID
LEFT JOIN dim_status s ON s.Status_ID = f.Status_ID LEFT JOIN dim_location l ON l.Location_ID = f.Location_ID"""
