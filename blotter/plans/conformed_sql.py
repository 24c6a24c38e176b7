"""Reference SQL (DuckDB dialect) for the warehouse that counts every incident once."""

from blotter.plans.status_sql import CURRENT, PRESENT
from blotter.plans.warehouse_sql import AGE_BAND, PARSE_OCC, PARSE_RPTD, STREET, TIME_KEY, day_key


def _usual(name: str, code: str, value: str) -> str:
    return f"""{name} AS (
  SELECT {code} AS code, {value} AS usual FROM c WHERE {code} IS NOT NULL AND {value} IS NOT NULL GROUP BY {code}, {value}
  QUALIFY row_number() OVER (PARTITION BY {code} ORDER BY count(*) DESC, {value}) = 1)"""


CONFORMED_WAREHOUSE_PUBLISH_SQL = f"""
WITH {PRESENT},
c AS (SELECT i.* REPLACE (p.status AS status, p.status_desc AS status_desc) FROM {CURRENT} i JOIN present p USING (dr_no)),
{_usual("an", "area", "area_name")}, {_usual("cd", "crm_cd", "crm_cd_desc")}, {_usual("cp", "crm_cd", "part_1_2")},
{_usual("pd", "premis_cd", "premis_desc")}, {_usual("wd", "weapon_used_cd", "weapon_desc")}, {_usual("sd", "status", "status_desc")},
k AS (SELECT *, {day_key(PARSE_RPTD)} AS Date_Rptd_ID, {day_key(PARSE_OCC)} AS Date_Occ_ID FROM c)
SELECT dr_no AS DR_NO, Date_Rptd_ID, Date_Occ_ID, {TIME_KEY} AS Time_ID, area AS Area_Code, an.usual AS Area_Name,
       rpt_dist_no AS Rpt_Dist_No, crm_cd AS Crm_Cd, cd.usual AS Crm_Cd_Desc, cp.usual AS Part, {AGE_BAND} AS Vict_Age,
       vict_sex AS Vict_Sex, vict_descent AS Vict_Descent, premis_cd AS Premis_Cd, pd.usual AS Premis_Desc,
       weapon_used_cd AS Weapon_Used_Cd, wd.usual AS Weapon_Desc, status AS Status, sd.usual AS Status_Desc, {STREET} AS LOCATION
FROM k LEFT JOIN an ON an.code = area LEFT JOIN cd ON cd.code = crm_cd LEFT JOIN cp ON cp.code = crm_cd
LEFT JOIN pd ON pd.code = premis_cd LEFT JOIN wd ON wd.code = weapon_used_cd LEFT JOIN sd ON sd.code = status
WHERE Date_Rptd_ID IS NOT NULL AND Date_Occ_ID IS NOT NULL"""
