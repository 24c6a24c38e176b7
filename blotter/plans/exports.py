"""Exports of incidents for systems that take the delivered CSV layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.versions import current_incidents
from blotter.session import read_table
from blotter.sources.csv_files import read_records, write_incident_files
from blotter.sources.sinks import warehouse_dir


def full_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all current incidents as CSV files, ready to be loaded again, and return the records read back."""
    path = f"{warehouse_dir(spark)}/incident_csv_export"
    write_incident_files(current_incidents(read_table(spark, data_dir, "incident_reports")), path)
    return read_records(spark, path).select(F.substring_index("line", ",", 1).cast("long").alias("dr_no"), "line")
