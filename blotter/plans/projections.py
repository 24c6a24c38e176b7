"""Estimates of what has happened but is not recorded yet."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.dates import DEFAULT_FIRST_YEAR, DEFAULT_LAST_YEAR, calendar_day_key_of_text, calendar_first_day
from blotter.operators.versions import current_incidents
from blotter.session import read_table


def month_of_day_key(key: Column, first_year: int) -> Column:
    """Number of the month, from 0, that a calendar day key falls in."""
    day = F.date_add(F.lit(calendar_first_day(first_year)), (key - 1).cast("int"))
    return (F.year(day) - first_year) * 12 + F.month(day) - 1


def completed_by_delay(reports: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Expected final number of reports of every month (chain-ladder estimate): (month, reported, expected, completeness).

    ``reports`` has one row per incident with the numbers of its ``month`` of occurrence
    and of its ``report_month``.  Older months show by which factor reports grow from one
    month of delay to the next; younger months are grown by the factors still ahead of them.

    Only the first count depends on the number of incidents.  All that follows works on
    one row per month and delay at most.
    """
    months = (last_year - first_year + 1) * 12
    last = months - 1
    counts = reports.groupBy("month", F.greatest(F.col("report_month") - F.col("month"), F.lit(0)).alias("delay")).agg(
        F.count(F.lit(1)).alias("n"))
    # A report counts at its own delay and at all later ones that its month has already reached.
    steps = F.sequence(F.greatest(F.col("delay") - 1, F.lit(0)), last - 1 - F.col("month"))
    factors = (
        counts.where(F.col("month") < last).select("delay", "n", F.explode(steps).alias("step")).groupBy("step")
        .agg(F.sum("n").alias("later"), F.sum(F.when(F.col("delay") <= F.col("step"), F.col("n"))).alias("earlier"))
        .select("step", (F.col("later") / F.col("earlier")).alias("factor"))
    )
    # A month has all factors ahead of it from the delay it has not reached yet; one row per month.
    ahead = Window.partitionBy(F.lit(0)).orderBy(F.desc("step"))
    growth = (
        reports.sparkSession.range(months).select(F.col("id").cast("int").alias("step")).join(factors, "step", "left")
        .select((last - F.col("step")).alias("month"), F.product(F.coalesce("factor", F.lit(1.0))).over(ahead).alias("growth"))
    )
    reported = F.coalesce("reported", F.lit(0))
    return (
        growth.join(counts.groupBy("month").agg(F.sum("n").alias("reported")), "month", "left")
        .select(F.add_months(F.lit(_dt.date(first_year, 1, 1)), F.col("month")).alias("month"),
                reported.alias("reported"), (reported * F.col("growth")).alias("expected"))
        .withColumn("completeness", F.when(F.col("expected") > 0, F.col("reported") / F.col("expected")))
    )


def late_report_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents reported so far for every month of the calendar, and how many to expect once late reports are in."""
    month = lambda text: month_of_day_key(calendar_day_key_of_text(text), DEFAULT_FIRST_YEAR)
    reports = (
        current_incidents(read_table(spark, data_dir, "incident_reports").select(
            "dr_no", "received_at", "row_seq", "date_occ", "date_rptd"))
        .select(month("date_occ").alias("month"), month("date_rptd").alias("report_month"))
        .where("month is not null and report_month is not null")
    )
    return completed_by_delay(reports, DEFAULT_FIRST_YEAR, DEFAULT_LAST_YEAR)
