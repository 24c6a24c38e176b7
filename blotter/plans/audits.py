"""Audits of the incident feed and of the built warehouse.

Feed audits find what makes keys unreliable before loading (missing key
inputs, repeated or conflicting deliveries, spelling variants, codes with
several descriptions); the warehouse audit checks the loaded tables' keys.
Wide audits run as one pass: rows are exploded into (check, value) pairs
and counted with two partial aggregations instead of one job per column.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions import street_name
from blotter.functions.dates import (
    DATE_FORMAT,
    DEFAULT_FIRST_YEAR,
    DEFAULT_LAST_YEAR,
    INCIDENT_MIDNIGHT_PATTERN,
    INCIDENT_TIMESTAMP_PATTERN,
    calendar_first_day,
)
from blotter.operators.integrity import ForeignKey, integrity_report as run_integrity
from blotter.operators.versions import current_incidents
from blotter.plans.warehouse import TABLE_KEYS, Warehouse, build_warehouse
from blotter.schema import DOUBLE_COLUMNS, INCIDENT_COLUMNS, SOURCE_COLUMNS
from blotter.session import materialize, read_table

# Incident columns whose values feed a warehouse key.
KEY_FEED_COLUMNS = (
    "dr_no", "date_rptd", "date_occ", "time_occ", "area", "area_name", "rpt_dist_no",
    "crm_cd", "crm_cd_desc", "part_1_2", "vict_age", "vict_sex", "vict_descent",
    "premis_cd", "premis_desc", "weapon_used_cd", "weapon_desc", "status", "status_desc",
    "location",
)

# Fact columns and the dimension each one references.
FACT_FOREIGN_KEYS = [
    ForeignKey("Time_ID", "Dim_Time", "Time_ID"),
    ForeignKey("Area_ID", "Dim_Area", "Area_ID"),
    ForeignKey("Crm_Cd_ID", "Dim_Crime", "Crm_Cd_ID"),
    ForeignKey("Victim_ID", "Dim_Victim", "Victim_ID"),
    ForeignKey("Premis_ID", "Dim_Premis", "Premis_ID"),
    ForeignKey("Weapon_ID", "Dim_Weapon", "Weapon_ID"),
    ForeignKey("Status_ID", "Dim_Status", "Status_ID"),
    ForeignKey("Location_ID", "Dim_Location", "Location_ID"),
    ForeignKey("Date_Occ_ID", "Dim_Date", "Date_ID"),
    ForeignKey("Date_Rptd_ID", "Dim_Date", "Date_ID"),
]

# Code and description columns checked for codes with several descriptions.
CODE_DESCRIPTIONS = (
    ("crime", "crm_cd", "crm_cd_desc"),
    ("premises", "premis_cd", "premis_desc"),
    ("weapon", "weapon_used_cd", "weapon_desc"),
    ("status", "status", "status_desc"),
)


def _incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incident_reports")


def key_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of every incident column that feeds a warehouse key (one pass)."""
    df = _incidents(spark, data_dir)
    totals = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.when(F.col(c).isNull(), True)).alias(c) for c in KEY_FEED_COLUMNS],
    )
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("rows"), F.col(c).alias("null_rows"))
        for c in KEY_FEED_COLUMNS
    ]
    return totals.select(F.inline(F.array(*rows))).withColumn("passed", F.col("null_rows") == 0)


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident numbers delivered in more than one row, with rows and distinct versions."""
    return (
        _incidents(spark, data_dir)
        .groupBy("dr_no")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("row_seq").alias("versions"))
        .where(F.col("rows") > 1)
    )


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status changes that refer to incident numbers never delivered."""
    updates = read_table(spark, data_dir, "status_updates")
    known = _incidents(spark, data_dir).select("dr_no")
    return (
        updates.join(known, "dr_no", "left_anti")
        .groupBy("dr_no")
        .agg(
            F.count_distinct("update_id").alias("updates"),
            F.min("changed_at").alias("first_changed_at"),
            F.max("changed_at").alias("last_changed_at"),
        )
    )


def _missing_day_reason(text: F.Column, first_year: int, last_year: int) -> F.Column:
    """First reason a date text gets no calendar key, or null when it gets one."""
    day = F.try_to_date(F.substring_index(text, " ", 1), DATE_FORMAT)
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(~text.rlike(INCIDENT_TIMESTAMP_PATTERN) | day.isNull(), F.lit("unparseable"))
        .when(~text.rlike(INCIDENT_MIDNIGHT_PATTERN), F.lit("not_midnight"))
        .when(day < F.lit(calendar_first_day(first_year)), F.lit("before_range"))
        .when(day > F.lit(_dt.date(last_year, 12, 31)), F.lit("after_range"))
    )


def date_role_check(
    spark: SparkSession,
    data_dir: str,
    first_year: int = DEFAULT_FIRST_YEAR,
    last_year: int = DEFAULT_LAST_YEAR,
) -> DataFrame:
    """Rows without a report or occurrence day key, counted per date role and first failing reason."""
    roles = F.array(
        F.struct(F.lit("reported").alias("role"),
                 _missing_day_reason(F.col("date_rptd"), first_year, last_year).alias("reason")),
        F.struct(F.lit("occurred").alias("role"),
                 _missing_day_reason(F.col("date_occ"), first_year, last_year).alias("reason")),
    )
    return (
        _incidents(spark, data_dir)
        .select(F.inline(roles))
        .where(F.col("reason").isNotNull())
        .groupBy("role", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def area_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas spelled in more than one way, with the rows behind each spelling."""
    pairs = _incidents(spark, data_dir).groupBy("area", "area_name").agg(
        F.count(F.lit(1)).alias("rows")
    )
    spellings = F.count(F.lit(1)).over(Window.partitionBy("area"))
    return pairs.withColumn("_spellings", spellings).where(F.col("_spellings") > 1).drop("_spellings")


def code_description_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes seen with more than one description (null counts as one), per kind of code."""
    pairs = F.array(*[
        F.struct(
            F.lit(kind).alias("kind"), F.col(code).cast("string").alias("code"),
            F.col(desc).alias("description"),
        )
        for kind, code, desc in CODE_DESCRIPTIONS
    ])
    per_description = (
        _incidents(spark, data_dir)
        .select(F.inline(pairs))
        .groupBy("kind", "code", "description")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_description.groupBy("kind", "code")
        .agg(F.count(F.lit(1)).alias("descriptions"), F.sum("_n").cast("long").alias("rows"))
        .where(F.col("descriptions") >= 2)
    )


def resend_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents delivered in differing versions, with the sorted list of source columns that changed."""
    # Dealt by incident first, the rows stay in place for both steps that follow.
    versions = _incidents(spark, data_dir).select(*SOURCE_COLUMNS).repartition("dr_no").distinct()
    aggs = [F.count(F.lit(1)).alias("versions")]
    for c in SOURCE_COLUMNS:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"), F.count(c).alias(f"_n_{c}")]
    per_incident = versions.groupBy("dr_no").agg(*aggs).where(F.col("versions") >= 2)
    changed = []
    for c in sorted(SOURCE_COLUMNS):
        n = F.col(f"_n_{c}")
        differs = (F.col(f"_min_{c}") != F.col(f"_max_{c}")) | ((n > 0) & (n < F.col("versions")))
        changed.append(F.when(differs, F.lit(c)))
    return per_incident.select(
        "dr_no", "versions", F.array_compact(F.array(*changed)).alias("changed_columns")
    )


def data_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, nulls and distinct non-null values of every incident column, in one pass."""
    df = _incidents(spark, data_dir)

    def as_text(c: str) -> F.Column:
        col = F.col(c)
        if c in DOUBLE_COLUMNS:
            col = col + F.lit(0.0)  # -0.0 + 0.0 is 0.0: equal doubles give equal text
        return col.cast("string")

    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), as_text(c).alias("value")) for c in INCIDENT_COLUMNS
    ])
    per_value = df.select(F.inline(cells)).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_value.groupBy("column_name").agg(
        F.sum("_n").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("nulls"),
        F.count("value").alias("distinct_values"),
    )


def duplicate_report_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different current incidents with equal occurrence date, time, offence code and street."""
    current = current_incidents(_incidents(spark, data_dir)).select(
        "dr_no", "date_occ", "time_occ", "crm_cd", street_name("location").alias("location")
    )
    keyed = current.where(
        F.col("date_occ").isNotNull() & F.col("time_occ").isNotNull() & F.col("crm_cd").isNotNull()
        & F.col("location").isNotNull() & (F.col("location") != "")
    )
    return (
        keyed.groupBy("date_occ", "time_occ", "crm_cd", "location")
        # One current row per incident number, so plain counts are distinct counts.
        .agg(F.count(F.lit(1)).alias("incidents"), F.sort_array(F.collect_list("dr_no")).alias("dr_nos"))
        .where(F.col("incidents") >= 2)
    )


def audit_warehouse(wh: Warehouse) -> DataFrame:
    """The 30 key checks of a built warehouse."""
    rows = dict(wh.dimensions.member_counts)
    rows["Dim_Date"], rows["Dim_Time"] = 1_461, 1_440
    return run_integrity(
        wh.tables, TABLE_KEYS, {"Fact_Incidents": FACT_FOREIGN_KEYS}, rows
    )


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse from the incident feed and audit its keys (30 outcome rows)."""
    wh = build_warehouse(_incidents(spark, data_dir))
    wh.tables["Fact_Incidents"] = materialize(wh["Fact_Incidents"])
    return audit_warehouse(wh)
