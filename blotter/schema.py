"""Column names and types of the incident records.

The delivered CSV files carry 28 source headers; the Parquet feed uses the
same fields under snake_case names plus two delivery columns (``row_seq``,
``received_at``).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 28 source headers of a delivered incident file, in file order.
SOURCE_HEADERS = (
    "DR_NO", "Date Rptd", "DATE OCC", "TIME OCC", "AREA", "AREA NAME", "Rpt Dist No",
    "Part 1-2", "Crm Cd", "Crm Cd Desc", "Mocodes", "Vict Age", "Vict Sex", "Vict Descent",
    "Premis Cd", "Premis Desc", "Weapon Used Cd", "Weapon Desc", "Status", "Status Desc",
    "Crm Cd 1", "Crm Cd 2", "Crm Cd 3", "Crm Cd 4", "LOCATION", "Cross Street", "LAT", "LON",
)

# The same fields as named in the Parquet incident table, in the same order.
SOURCE_COLUMNS = (
    "dr_no", "date_rptd", "date_occ", "time_occ", "area", "area_name", "rpt_dist_no",
    "part_1_2", "crm_cd", "crm_cd_desc", "mocodes", "vict_age", "vict_sex", "vict_descent",
    "premis_cd", "premis_desc", "weapon_used_cd", "weapon_desc", "status", "status_desc",
    "crm_cd_1", "crm_cd_2", "crm_cd_3", "crm_cd_4", "location", "cross_street", "lat", "lon",
)

LONG_COLUMNS = frozenset({
    "dr_no", "time_occ", "area", "rpt_dist_no", "part_1_2", "crm_cd", "vict_age",
    "premis_cd", "weapon_used_cd", "crm_cd_1", "crm_cd_2", "crm_cd_3", "crm_cd_4",
})
DOUBLE_COLUMNS = frozenset({"lat", "lon"})

DELIVERY_COLUMNS = ("row_seq", "received_at")
INCIDENT_COLUMNS = SOURCE_COLUMNS + DELIVERY_COLUMNS

# Columns the warehouse never uses; staging removes them.
IGNORED_COLUMNS = (
    "mocodes", "crm_cd_1", "crm_cd_2", "crm_cd_3", "crm_cd_4", "cross_street", "lat", "lon",
)


def _spark_type(name: str) -> T.DataType:
    if name in LONG_COLUMNS:
        return T.LongType()
    if name in DOUBLE_COLUMNS:
        return T.DoubleType()
    return T.StringType()


# Typed schema of one delivered record; every field is nullable.
SOURCE_SCHEMA = T.StructType(
    [T.StructField(name, _spark_type(name), True) for name in SOURCE_COLUMNS]
)

INCIDENT_SCHEMA = T.StructType(
    SOURCE_SCHEMA.fields
    + [
        T.StructField("row_seq", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
)
