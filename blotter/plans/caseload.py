"""What the status history says about the caseload over time."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.dates import DEFAULT_FIRST_YEAR, DEFAULT_LAST_YEAR
from blotter.operators.versions import current_incidents
from blotter.plans.status import scd2_status_history
from blotter.session import materialize, read_table

# Status of a case that is still under investigation.
OPEN_STATUS = "IC"


def _month_number(ts: Column, first_year: int) -> Column:
    return (F.year(ts) - first_year) * 12 + F.month(ts) - 1


def month_end_snapshots(versions: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """How many versions held at the end of each month: (month_end, area, status, incidents, entered).

    ``versions`` has area, status, valid_from and valid_to.  Each adds one where it
    enters a month end and takes one away where it has left, so there are two rows
    per version at most, however many months it lasts.  Running totals over the
    months in which anything changed give the months between them as well.
    """
    months = (last_year - first_year + 1) * 12
    begun = _month_number(F.col("valid_from"), first_year)
    enters = F.greatest(begun, F.lit(0))
    leaves = F.least(F.coalesce(_month_number(F.col("valid_to"), first_year), F.lit(months)), F.lit(months))
    change = lambda month, by, entered: F.struct(
        month.alias("month"), F.lit(by).alias("change"), entered.cast("int").alias("entered"))
    changes = (
        versions.select("area", "status", begun.alias("begun"), enters.alias("enters"), leaves.alias("leaves"))
        .where("enters < leaves")
        .select("area", "status", F.inline(F.array(
            change(F.col("enters"), 1, F.col("begun") >= 0), change(F.col("leaves"), -1, F.lit(False)))))
        .groupBy("area", "status", "month").agg(F.sum("change").alias("change"), F.sum("entered").alias("entered"))
    )
    in_order = Window.partitionBy("area", "status").orderBy("month")
    spans = changes.select(
        "area", "status", F.col("month").alias("first"), "entered", F.sum("change").over(in_order).alias("incidents"),
        F.coalesce(F.lead("month").over(in_order), F.lit(months)).alias("next"),
    ).where("incidents > 0")
    month_end = F.last_day(F.add_months(F.lit(_dt.date(first_year, 1, 1)), F.col("month")))
    return spans.withColumn("month", F.explode(F.sequence("first", F.col("next") - 1))).select(
        month_end.alias("month_end"), "area", "status", "incidents",
        F.when(F.col("month") == F.col("first"), F.col("entered")).otherwise(0).cast("long").alias("entered"))


def month_end_case_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents in each case status at the end of every month of the calendar, per area."""
    areas = current_incidents(read_table(spark, data_dir, "incident_reports")).select("dr_no", "area")
    versions = scd2_status_history(spark, data_dir).join(areas, "dr_no")
    return month_end_snapshots(versions, DEFAULT_FIRST_YEAR, DEFAULT_LAST_YEAR)


def case_open_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cases per offence that stay open longer than each number of days (Kaplan-Meier estimate).

    Cases that are still open count as at risk until the latest event of the history.
    """
    closes = F.col("status").isNotNull() & (F.col("status") != OPEN_STATUS)
    cases = materialize(scd2_status_history(spark, data_dir).groupBy("dr_no").agg(
        F.min("valid_from").alias("opened"), F.min(F.when(closes, F.col("valid_from"))).alias("closed_at"),
        F.max("valid_from").alias("last_event")))
    observed = cases.agg(F.max("last_event")).first()[0]
    offences = current_incidents(read_table(spark, data_dir, "incident_reports")).select("dr_no", "crm_cd")
    end = F.coalesce(F.col("closed_at"), F.lit(observed).cast(cases.schema["opened"].dataType))
    days = F.floor(F.timestamp_diff("SECOND", F.col("opened"), end) / 86_400)
    per_day = cases.join(offences, "dr_no").groupBy("crm_cd", days.alias("day")).agg(
        F.count(F.lit(1)).alias("ended"), F.count("closed_at").alias("closed"))
    later = Window.partitionBy("crm_cd").orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    earlier = Window.partitionBy("crm_cd").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = per_day.withColumn("at_risk", F.sum("ended").over(later)).where("closed > 0")
    stays = F.product(1 - F.col("closed") / F.col("at_risk")).over(earlier)
    return at_risk.select("crm_cd", F.col("day").cast("long").alias("day"), "at_risk", "closed", stays.alias("open_share"))
