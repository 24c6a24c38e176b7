"""Compare what CSV files deliver with the incidents already known."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.versions import current_incidents
from blotter.schema import SOURCE_COLUMNS
from blotter.session import read_table
from blotter.sources.feed import classify_lines, typed_records

COMPARED_COLUMNS = tuple(c for c in SOURCE_COLUMNS if c != "dr_no")


def reconciled(records: DataFrame, current: DataFrame) -> DataFrame:
    """Each delivered incident as ``new``, ``same`` or ``changed`` against ``current``, with the columns that differ.

    Of several records of one incident the last counts, by file name and line.
    Both sides are dealt out by incident number once.
    """
    last = F.max_by(F.struct("file_name", "line_no", *COMPARED_COLUMNS), F.struct("file_name", "line_no"))
    delivered = records.where("dr_no is not null").groupBy("dr_no").agg(F.count(F.lit(1)).alias("lines"), last.alias("sent"))
    known = current.select("dr_no", F.struct(*COMPARED_COLUMNS).alias("known"))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"sent.{c}").eqNullSafe(F.col(f"known.{c}")), F.lit(c)) for c in sorted(COMPARED_COLUMNS)]))
    is_new = F.col("known").isNull()
    return delivered.join(known, "dr_no", "left").select(
        "dr_no", "lines", "sent.file_name", "sent.line_no", is_new.alias("is_new"),
        F.when(is_new, F.array().cast("array<string>")).otherwise(differing).alias("changed_columns"),
    ).select(
        "dr_no", F.when(F.col("is_new"), "new").when(F.size("changed_columns") == 0, "same").otherwise("changed").alias("outcome"),
        "changed_columns", "lines", "file_name", "line_no")


def csv_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which incidents in the delivered CSV files are new, the same or changed, and in which columns."""
    records = typed_records(classify_lines(read_table(spark, data_dir, "feed_lines")))
    return reconciled(records, current_incidents(read_table(spark, data_dir, "incident_reports")))
