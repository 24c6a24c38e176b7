"""Reporting queries over the incident feed and the warehouse.

Most reports use *current incidents*: the latest delivered version of each
incident number.  Counting is done with partial (map-side) aggregation;
windows only run over already-aggregated, bounded tables (areas, districts,
calendar days), and exact quantiles are read off per-value histograms, so
a hot area never funnels its raw rows through one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions import age_band, parse_incident_date, street_name
from blotter.functions.dates import DEFAULT_FIRST_YEAR, DEFAULT_LAST_YEAR
from blotter.operators.dimensions import date_dimension, extract_dimensions, time_dimension
from blotter.operators.versions import current_incidents, drop_repeat_deliveries
from blotter.plans.status import present_status, distinct_updates
from blotter.plans.warehouse import CODE_ONLY, fact_weights, stage
from blotter.session import read_table

# Report delays above this many days count as late.
LATE_REPORT_DAYS = 30
# Records reaching the feed more than this many days after their report date are late arrivals.
LATE_ARRIVAL_DAYS = 90
# Number of streets listed per area.
TOP_STREETS = 10
# Arrest outcomes among case statuses, and the status of cases still open.
ARREST_STATUSES = ("AA", "JA")
OPEN_STATUS = "IC"


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_incidents(read_table(spark, data_dir, "incident_reports"))


def _report_lag() -> Column:
    """Whole days from occurrence date to report date (null when either does not parse)."""
    return F.datediff(parse_incident_date(F.col("date_rptd")), parse_incident_date(F.col("date_occ")))


def histogram_quantiles(
    df: DataFrame, group_cols: list[str], value_col: str, fractions: dict[str, tuple[int, int]]
) -> DataFrame:
    """Exact quantiles: for each fraction n/d, the smallest value with at least n/d of the group at or below it.

    Works on a per-(group, value) count table, whose size is bounded by the
    number of distinct values, instead of sorting a group's raw rows.
    """
    counts = df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group_cols).orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, 0
    )
    whole = Window.partitionBy(*group_cols)
    cum = counts.select(
        *group_cols, value_col,
        F.sum("_n").over(w).alias("_cum"), F.sum("_n").over(whole).alias("_total"),
    )
    aggs = [
        F.min(F.when(F.col("_cum") * d >= F.col("_total") * n, F.col(value_col))).alias(name)
        for name, (n, d) in fractions.items()
    ]
    return cum.groupBy(*group_cols).agg(*aggs)


def incidents_by_area_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current incidents per area code, year and month of occurrence."""
    occ = parse_incident_date("date_occ")
    return (
        _current(spark, data_dir)
        .select("area", "dr_no", occ.alias("_d"))
        .where(F.col("_d").isNotNull())
        .groupBy("area", F.year("_d").alias("year"), F.month("_d").alias("month"))
        .agg(F.count_distinct("dr_no").alias("incidents"))
    )


def crime_type_trend(
    spark: SparkSession,
    data_dir: str,
    first_year: int = DEFAULT_FIRST_YEAR,
    last_year: int = DEFAULT_LAST_YEAR,
) -> DataFrame:
    """Yearly incidents per offence code over the calendar years, with the change from the year before."""
    occ = parse_incident_date("date_occ")
    dated = _current(spark, data_dir).select("crm_cd", F.year(occ).alias("year")).where(
        F.col("year").isNotNull()
    )
    per_year = dated.groupBy("crm_cd", "year").agg(F.count(F.lit(1)).alias("n"))
    grid = per_year.select("crm_cd").distinct().select(
        "crm_cd", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year")
    )
    now = per_year.select("crm_cd", "year", F.col("n").alias("incidents"))
    before = per_year.select("crm_cd", (F.col("year") + 1).alias("year"), F.col("n").alias("previous"))
    out = grid.join(now, ["crm_cd", "year"], "left").join(before, ["crm_cd", "year"], "left")
    incidents = F.coalesce(F.col("incidents"), F.lit(0)).cast("long")
    previous = F.coalesce(F.col("previous"), F.lit(0)).cast("long")
    return out.select(
        "crm_cd", F.col("year").cast("int").alias("year"),
        incidents.alias("incidents"), previous.alias("previous"),
        (incidents - previous).alias("change"),
    )


def _fact_weights_with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept incident rows with their fact count (``facts``) and occurrence-day attributes.

    Summing ``facts`` counts fact rows exactly, fan-out and repeats included,
    without assembling and numbering the fact itself.
    """
    staged = stage(read_table(spark, data_dir, "incident_reports"))
    rows = fact_weights(staged, extract_dimensions(staged, list(CODE_ONLY)))
    # The calendar has a fixed 1,461 rows, so it is always broadcast.
    return rows.join(
        F.broadcast(date_dimension(spark)), F.col("Date_Occ_ID") == F.col("Date_ID")
    )


def weekday_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts and distinct incidents per weekday and hour of occurrence, with the day part."""
    rows = _fact_weights_with_calendar(spark, data_dir).join(
        F.broadcast(time_dimension(spark)), "Time_ID"
    )
    return rows.groupBy("Weekday", "Hour", "Time_Of_Day").agg(
        F.sum("facts").alias("facts"), F.count_distinct("DR_NO").alias("incidents")
    )


def monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact counts by year, quarter and month with quarter, year and grand subtotals."""
    rows = _fact_weights_with_calendar(spark, data_dir)
    return rows.rollup("Year", "Quarter", "Month").agg(
        F.sum("facts").alias("facts"), F.count_distinct("DR_NO").alias("incidents")
    )


def victim_profile_by_crime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current incidents per offence class, victim age band and sex, with the share of the class."""
    counts = (
        _current(spark, data_dir)
        .groupBy("part_1_2", age_band("vict_age").alias("age_band"), "vict_sex")
        .agg(F.count(F.lit(1)).alias("incidents"))
    )
    per_part = Window.partitionBy("part_1_2")
    return counts.withColumn(
        "share", F.col("incidents") / F.sum("incidents").over(per_part)
    )


def weapon_usage_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area: incidents, those with a weapon, their share and the most frequent weapon code."""
    per_weapon = (
        _current(spark, data_dir)
        .groupBy("area", "weapon_used_cd")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    has = F.col("weapon_used_cd").isNotNull()
    # Most frequent code first, then the smaller code.
    rank = F.when(has, F.struct(F.col("n"), (-F.col("weapon_used_cd")).alias("neg_cd")))
    out = per_weapon.groupBy("area").agg(
        F.sum("n").alias("incidents"),
        F.coalesce(F.sum(F.when(has, F.col("n"))), F.lit(0)).alias("with_weapon"),
        F.max_by("weapon_used_cd", rank).alias("top_weapon_cd"),
    )
    return out.select(
        "area", F.col("incidents").cast("long"), F.col("with_weapon").cast("long"),
        (F.col("with_weapon") / F.col("incidents")).alias("share"), "top_weapon_cd",
    )


def report_lag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area: incidents with a known report delay and its mean, median, 90th percentile and maximum."""
    lags = _current(spark, data_dir).select("area", _report_lag().alias("lag")).where(
        F.col("lag").isNotNull()
    )
    basic = lags.groupBy("area").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.avg("lag").alias("mean_lag"),
        F.max("lag").cast("long").alias("max_lag"),
    )
    quantiles = histogram_quantiles(
        lags, ["area"], "lag", {"median_lag": (1, 2), "p90_lag": (9, 10)}
    )
    return basic.join(quantiles, "area").select(
        "area", "incidents", "mean_lag",
        F.col("median_lag").cast("long"), F.col("p90_lag").cast("long"), "max_lag",
    )


def late_report_share(
    spark: SparkSession, data_dir: str, late_days: int = LATE_REPORT_DAYS
) -> DataFrame:
    """Per offence code: incidents with a known delay, how many were reported late, and the share."""
    lags = _current(spark, data_dir).select("crm_cd", _report_lag().alias("lag")).where(
        F.col("lag").isNotNull()
    )
    out = lags.groupBy("crm_cd").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count(F.when(F.col("lag") > late_days, True)).alias("late"),
    )
    return out.withColumn("share", F.col("late") / F.col("incidents"))


def clearance_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and occurrence year: incidents, arrests, closed cases and the arrest rate."""
    incidents = read_table(spark, data_dir, "incident_reports")
    updates = read_table(spark, data_dir, "status_updates")
    current = current_incidents(incidents).withColumn("year", F.year(parse_incident_date("date_occ")))
    dated = current.where(F.col("year").isNotNull())
    out = present_status(dated, distinct_updates(updates), also=("area", "year")).groupBy("area", F.col("year").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count(F.when(F.col("status").isin(*ARREST_STATUSES), True)).alias("arrests"),
        F.count(F.when(F.col("status") != OPEN_STATUS, True)).alias("closed"),
    )
    return out.withColumn("arrest_rate", F.col("arrests") / F.col("incidents"))


def top_streets_by_area(spark: SparkSession, data_dir: str, top: int = TOP_STREETS) -> DataFrame:
    """The streets with most current incidents in each area, ranked without ties.

    The ``row_number() <= top`` filter becomes a window group limit, so each
    task forwards at most ``top`` streets per area to the final ranking.
    """
    streets = _current(spark, data_dir).select("area", street_name("location").alias("street"))
    counts = (
        streets.where(F.col("street").isNotNull() & (F.col("street") != ""))
        .groupBy("area", "street")
        .agg(F.count(F.lit(1)).alias("incidents"))
    )
    w = Window.partitionBy("area").orderBy(F.col("incidents").desc(), F.col("street").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("area", F.col("rank").cast("int"), "street", "incidents")


def district_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting districts ranked by current incidents within their area, with their share."""
    counts = _current(spark, data_dir).groupBy("area", "rpt_dist_no").agg(
        F.count(F.lit(1)).alias("incidents")
    )
    w = Window.partitionBy("area").orderBy(F.col("incidents").desc())
    whole = Window.partitionBy("area")
    return counts.select(
        "area", "rpt_dist_no", "incidents",
        F.dense_rank().over(w).cast("int").alias("dense_rank"),
        (F.col("incidents") / F.sum("incidents").over(whole)).alias("share"),
    )


def daily_incident_series(
    spark: SparkSession,
    data_dir: str,
    first_year: int = DEFAULT_FIRST_YEAR,
    last_year: int = DEFAULT_LAST_YEAR,
) -> DataFrame:
    """Current incidents per calendar day (zero-filled) with a trailing seven-day sum."""
    first = _dt.date(first_year, 1, 1)
    days = (_dt.date(last_year, 12, 31) - first).days + 1
    calendar = spark.range(days, numPartitions=1).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("day")
    )
    per_day = (
        _current(spark, data_dir)
        .select(parse_incident_date("date_occ").alias("day"))
        .where(F.col("day").between(F.lit(first), F.lit(_dt.date(last_year, 12, 31))))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # The calendar is a fixed, small table: one ordered window over it is cheap.
    w = Window.orderBy("day").rowsBetween(-6, 0)
    series = F.broadcast(calendar).join(per_day, "day", "left").select(
        "day", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("incidents")
    )
    return series.withColumn("trailing_7d", F.sum("incidents").over(w).cast("long"))


def rolling_7day_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and occurrence day: that day's incidents and those of the seven days ending on it."""
    per_day = (
        _current(spark, data_dir)
        .select("area", parse_incident_date("date_occ").alias("day"))
        .where(F.col("day").isNotNull())
        .groupBy("area", "day")
        .agg(F.count(F.lit(1)).alias("incidents"))
    )
    w = Window.partitionBy("area").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return per_day.withColumn("trailing_7d", F.sum("incidents").over(w).cast("long"))


def area_part_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area: current incidents of offence class 1, class 2, any other class, and in total."""
    part = F.col("part_1_2")
    return _current(spark, data_dir).groupBy("area").agg(
        F.count(F.when(part == 1, True)).alias("part1"),
        F.count(F.when(part == 2, True)).alias("part2"),
        F.count(F.when(part.isNull() | ~part.isin(1, 2), True)).alias("other"),
        F.count(F.lit(1)).alias("total"),
    )


def late_arrival_report(
    spark: SparkSession, data_dir: str, late_days: int = LATE_ARRIVAL_DAYS
) -> DataFrame:
    """Per area and arrival month: records with a known delay from report date to arrival, late ones, and the longest delay."""
    rows = drop_repeat_deliveries(read_table(spark, data_dir, "incident_reports"), ["row_seq"])
    reported = F.to_timestamp_ntz(parse_incident_date("date_rptd"))
    delay = F.floor(
        F.timestamp_diff("MICROSECOND", reported, F.col("received_at")) / F.lit(86_400_000_000)
    ).cast("long")
    dated = rows.select(
        "area", F.trunc(F.to_date("received_at"), "month").alias("month"), delay.alias("_delay")
    ).where(F.col("_delay").isNotNull())
    return dated.groupBy("area", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_delay") > late_days, True)).alias("late"),
        F.max("_delay").alias("max_delay_days"),
    )


def approx_distinct_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area: rows with a street and an estimate (HyperLogLog++, 1% standard error) of distinct streets."""
    streets = read_table(spark, data_dir, "incident_reports").select(
        "area", street_name("location").alias("street")
    )
    return (
        streets.where(F.col("street").isNotNull() & (F.col("street") != ""))
        .groupBy("area")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("street", rsd=0.01).cast("double").alias("distinct_streets"),
        )
    )


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offence class: incidents with a known delay and approximate 50th, 90th and 99th percentile delays.

    ``percentile_approx`` keeps a mergeable sketch per group, so map-side
    partial aggregation bounds the data each class sends through the shuffle.
    """
    lags = _current(spark, data_dir).select("part_1_2", _report_lag().alias("lag")).where(
        F.col("lag").isNotNull()
    )
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], 10_000)
    out = lags.groupBy("part_1_2").agg(F.count(F.lit(1)).alias("incidents"), q.alias("_q"))
    return out.select(
        "part_1_2", "incidents",
        *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(("p50", "p90", "p99"))],
    )
