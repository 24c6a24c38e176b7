"""Per-record cleaning queries: each returns one row per incident row.

These expose the column functions of ``blotter.functions`` over the whole
incident table, exact repeats kept, so the cleaned values can be inspected
or joined back by ``row_seq``.  They are single narrow projections: no
shuffle, filters and column pruning reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import (
    age_band as age_band_of,
    calendar_day_key_of_text,
    clock_label as clock_label_of,
    date_part_columns,
    day_part as day_part_of,
    hhmm_hour,
    hhmm_minute,
    parse_incident_date,
    parse_incident_timestamp,
    street_name as street_name_of,
    three_band_day_part,
    time_key,
)
from blotter.session import read_table


def _incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incident_reports")


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both date texts parsed to ``timestamp_ntz`` (null when they do not parse)."""
    return _incidents(spark, data_dir).select(
        "row_seq", "dr_no",
        parse_incident_timestamp("date_rptd").alias("Date_Rptd"),
        parse_incident_timestamp("date_occ").alias("Date_Occ"),
    )


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, Month, Day, Weekday and Quarter of each occurrence date."""
    parts = date_part_columns(parse_incident_date("date_occ"))
    return _incidents(spark, data_dir).select(
        "row_seq", *[parts[k].alias(k) for k in ("Year", "Month", "Day", "Weekday", "Quarter")]
    )


def day_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour of occurrence and its four-band day part."""
    hour = hhmm_hour("time_occ")
    return _incidents(spark, data_dir).select(
        "row_seq", hour.alias("Hour"), day_part_of(hour).alias("Time_Of_Day")
    )


def time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour and minute of each HHMM time (no range check) with the three-band day part."""
    hour = hhmm_hour("time_occ")
    return _incidents(spark, data_dir).select(
        "row_seq", hour.alias("Hour"), hhmm_minute("time_occ").alias("Minute"),
        three_band_day_part(hour).alias("Time_Of_Day"),
    )


def clock_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """``HH:MM`` label of each occurrence time."""
    return _incidents(spark, data_dir).select("row_seq", clock_label_of("time_occ").alias("Full_Time"))


def victim_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Victim age and its band, for each row."""
    return _incidents(spark, data_dir).select(
        "row_seq", "vict_age", age_band_of("vict_age").alias("Age_Band")
    )


def street_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned street name of each address."""
    return _incidents(spark, data_dir).select("row_seq", street_name_of("location").alias("LOCATION"))


def date_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar day keys of both dates (null unless a midnight inside 2020-2023)."""
    return _incidents(spark, data_dir).select(
        "row_seq", "dr_no",
        calendar_day_key_of_text("date_rptd").alias("Date_Rptd_ID"),
        calendar_day_key_of_text("date_occ").alias("Date_Occ_ID"),
    )


def time_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute-of-day key of each occurrence time (null when invalid)."""
    return _incidents(spark, data_dir).select(
        "row_seq", "time_occ", time_key("time_occ").alias("Time_ID")
    )

