"""Build small incident tables for tests.  All values are made up."""

from __future__ import annotations

import datetime as dt

from blotter.schema import INCIDENT_SCHEMA

DEFAULTS = {
    "dr_no": 200000001, "date_rptd": "03/02/2020 12:00:00 AM", "date_occ": "03/01/2020 12:00:00 AM",
    "time_occ": 2130, "area": 7, "area_name": "Glenrock", "rpt_dist_no": 784, "part_1_2": 1,
    "crm_cd": 510, "crm_cd_desc": "VEHICLE - STOLEN", "mocodes": None, "vict_age": 30,
    "vict_sex": "M", "vict_descent": "O", "premis_cd": 101, "premis_desc": "STREET",
    "weapon_used_cd": None, "weapon_desc": None, "status": "AA", "status_desc": "Adult Arrest",
    "crm_cd_1": 510, "crm_cd_2": None, "crm_cd_3": None, "crm_cd_4": None,
    "location": "1900 S  LONGWOOD   AV", "cross_street": None, "lat": 1.0, "lon": 2.0,
    "row_seq": 1, "received_at": dt.datetime(2020, 3, 2, 10, 0),
}


def incidents(spark, rows: list[dict]):
    """An incident_reports-shaped DataFrame; unspecified columns take DEFAULTS."""
    full = [tuple({**DEFAULTS, **r}[f.name] for f in INCIDENT_SCHEMA.fields) for r in rows]
    return spark.createDataFrame(full, INCIDENT_SCHEMA)


def write_tables(spark, folder: str, **tables):
    """Write DataFrames as ``{folder}/{name}.parquet`` and return the folder."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
