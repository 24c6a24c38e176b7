"""Patterns across incidents: repeats close by, methods used together, busy crossings.

All queries work on current incidents, the latest version of each incident number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import parse_incident_date, street_name
from blotter.functions.addresses import WHITESPACE_RUN_PATTERN
from blotter.operators.versions import current_incidents
from blotter.session import materialize, read_table

# Coordinates are compared in whole ten-thousandths of a degree.
UNITS_PER_DEGREE = 10_000
REPEAT_DISTANCE = 50
REPEAT_DAYS = 14


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_incidents(read_table(spark, data_dir, "incident_reports"))


def placed(incidents: DataFrame) -> DataFrame:
    """Add ``day`` of occurrence (days since 1970), and ``x`` and ``y``, both null without a place."""
    finite = [~F.isnan(c) & (F.abs(c) != float("inf")) for c in ("lat", "lon")]
    known = finite[0] & finite[1] & ((F.col("lat") != 0) | (F.col("lon") != 0))
    units = [F.when(known, F.round(F.col(c) * UNITS_PER_DEGREE).cast("long")) for c in ("lat", "lon")]
    return incidents.withColumns({"day": F.unix_date(parse_incident_date("date_occ")), "x": units[0], "y": units[1]})


def located(incidents: DataFrame) -> DataFrame:
    """Incidents with a day of occurrence and a place, as ``placed`` adds them."""
    return placed(incidents).where("day is not null and x is not null")


def _cells(low: Column, high: Column, width: int) -> Column:
    """Numbers of the cells of ``width`` that reach from ``low`` to ``high``."""
    return F.sequence(F.floor(low / width), F.floor(high / width))


def near_repeats(incidents: DataFrame, distance: int = REPEAT_DISTANCE, days: int = REPEAT_DAYS) -> DataFrame:
    """Incidents after another of the same offence, at most ``distance`` units and 1 to ``days`` days away.

    Incidents at one place on one day count as one point with a weight, so a
    place with very many of them is joined once.  Points are joined by cells of
    the grid and of time; each looks into the cells that its surroundings reach,
    at most two in each direction.  The points that fit into a cell are limited
    whatever the number of incidents, and an oversized join partition can be
    split, as its results are only added up afterwards.

    Both joins are merge joins: after a checkpoint Spark takes the size of these
    few columns from the compressed input, and would broadcast millions of rows.
    """
    place = ["crm_cd", "day", "x", "y"]
    known = materialize(incidents.select("dr_no", *place))
    points = known.groupBy(*place).agg(F.count(F.lit(1)).alias("n"))
    width = 2 * distance + 1
    earlier = points.select(
        F.col("crm_cd").alias("_crm_cd"), F.col("day").alias("_day"), F.col("x").alias("_x"), F.col("y").alias("_y"), "n",
        F.floor(F.col("x") / width).alias("_cx"), F.floor(F.col("y") / width).alias("_cy"), F.floor(F.col("day") / days).alias("_cd"))
    around = (
        points.select(*place, F.explode(_cells(F.col("x") - distance, F.col("x") + distance, width)).alias("_cx"))
        .withColumn("_cy", F.explode(_cells(F.col("y") - distance, F.col("y") + distance, width)))
        .withColumn("_cd", F.explode(_cells(F.col("day") - days, F.col("day") - 1, days)))
        .withColumn("_crm_cd", F.col("crm_cd"))
    )
    near = (
        F.col("_day").between(F.col("day") - days, F.col("day") - 1)
        & (F.abs(F.col("x") - F.col("_x")) <= distance) & (F.abs(F.col("y") - F.col("_y")) <= distance)
    )
    repeats = around.join(earlier.hint("merge"), ["_crm_cd", "_cx", "_cy", "_cd"]).where(near).groupBy(*place).agg(
        F.sum("n").alias("preceding"), F.max("_day").alias("_last"))
    return known.join(repeats.hint("merge"), place).select(
        "dr_no", "crm_cd", "preceding", (F.col("day") - F.col("_last")).cast("int").alias("days_since"))


def near_repeat_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents that follow another of the same offence close by within two weeks."""
    return near_repeats(located(_current(spark, data_dir)))


def method_codes(mocodes: Column | str) -> Column:
    """The different codes of a list separated by white space, in order."""
    text = F.col(mocodes) if isinstance(mocodes, str) else mocodes
    return F.sort_array(F.array_distinct(F.filter(F.split(text, WHITESPACE_RUN_PATTERN), lambda code: code != "")))


def method_code_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of method codes used in one incident, with how much more often than by chance (lift).

    Each incident also counts every code with itself, so one aggregate, combined
    before its shuffle, gives both the pairs and the single codes.
    """
    codes = _current(spark, data_dir).select(method_codes("mocodes").alias("codes")).where(F.size("codes") > 0)
    pairs = F.flatten(F.transform("codes", lambda a, i: F.transform(
        F.slice("codes", i + 1, F.size("codes")), lambda b: F.struct(a.alias("code_a"), b.alias("code_b")))))
    first = F.struct(F.lit(None).cast("string").alias("code_a"), F.lit(None).cast("string").alias("code_b"))
    # The pair of nulls counts the incidents.
    counted = materialize(codes.select(F.inline(F.concat(F.array(first), pairs))).groupBy("code_a", "code_b").agg(
        F.count(F.lit(1)).alias("incidents")))
    total = counted.where("code_a is null").first()
    single = counted.where("code_a = code_b").select(F.col("code_a").alias("code"), F.col("incidents").alias("n"))
    return (
        counted.where("code_a != code_b")
        .join(single.select(F.col("code").alias("code_a"), F.col("n").alias("incidents_a")), "code_a")
        .join(single.select(F.col("code").alias("code_b"), F.col("n").alias("incidents_b")), "code_b")
        .select("code_a", "code_b", "incidents", "incidents_a", "incidents_b",
                (F.col("incidents").cast("double") * F.lit(float(total["incidents"] if total else 0))
                 / (F.col("incidents_a").cast("double") * F.col("incidents_b"))).alias("lift"))
    )


def location_cross_street_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per street and cross street, and per crossing whichever street is named first.

    Pairs are grouped by their crossing, both names in order, so a pair and its
    swapped pair meet in one row and no join is needed.
    """
    named = _current(spark, data_dir).select(
        street_name("location").alias("street"),
        F.trim(F.regexp_replace("cross_street", WHITESPACE_RUN_PATTERN, " ")).alias("cross_street"),
    ).where("street != '' and cross_street != ''")
    swapped = F.col("street") > F.col("cross_street")
    crossings = named.groupBy(F.least("street", "cross_street").alias("a"), F.greatest("street", "cross_street").alias("b")).agg(
        F.count(F.lit(1)).alias("crossing_incidents"), F.count(F.when(swapped, True)).alias("swapped"))
    a, b, swaps = F.col("a"), F.col("b"), F.col("swapped")
    row = lambda street, cross, n: F.struct(street.alias("street"), cross.alias("cross_street"), n.alias("incidents"))
    return crossings.select(
        F.inline(F.array(row(a, b, F.col("crossing_incidents") - swaps), row(b, a, swaps))), "crossing_incidents",
    ).where("incidents > 0").select("street", "cross_street", "incidents", "crossing_incidents")
