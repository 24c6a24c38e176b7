"""The fact table seen from its dimensions: how members are used, and facts with their members' values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.dates import DEFAULT_FIRST_YEAR, calendar_first_day
from blotter.operators.dimensions import date_dimension, extract_dimensions, grouping_set_id, time_dimension
from blotter.operators.facts import sized_broadcast
from blotter.plans.warehouse import EXTRACTED, Warehouse, build_warehouse, fact_weights, stage
from blotter.session import materialize, read_table
from blotter.sources.sinks import ParquetTarget, warehouse_dir

WIDE_TABLE = "Fact_Incidents_Wide"


def _usage(held: DataFrame, gid: int, members: DataFrame, key: str, on: dict[str, str], n_members: int) -> DataFrame:
    """Facts and rows of each member; ``on`` maps its columns to those of ``held``.

    Members that share what the fact joins on share its facts equally, as each row
    has one fact with each of them for every choice of its other members.
    """
    values = held.where(F.col("_gid") == gid).select(
        *[F.col(column).alias(f"_h_{column}") for column in on.values()], "facts", "source_rows")
    alike = Window.partitionBy(*on)
    members = members.select(F.col(key).cast("long").alias("member_id"), *on, F.count(F.lit(1)).over(alike).alias("_alike"))
    matches = F.lit(True)
    for name, column in on.items():
        matches = matches & members[name].eqNullSafe(values[f"_h_{column}"])
    # There are never more distinct values than members.
    return members.join(sized_broadcast(values, n_members), matches, "left").select(
        "member_id", F.coalesce((F.col("facts") / F.col("_alike")).cast("long"), F.lit(0)).alias("facts"),
        F.coalesce("source_rows", F.lit(0)).alias("source_rows"))


def fact_members_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts, and the incident rows behind them, for every member of every dimension.

    Each kept row carries the number of facts it becomes, so one aggregate over the
    rows counts for all dimensions and the fact table itself is never built.
    """
    staged = stage(read_table(spark, data_dir, "incident_reports"))
    dims = extract_dimensions(staged, list(EXTRACTED))
    dates, times = ["Date_Rptd_ID", "Date_Occ_ID"], "Time_ID"
    sets = [[c] for c in (*dates, times)] + [list(spec.match_columns) for spec in EXTRACTED]
    columns = [c for names in sets for c in names]
    held = materialize(fact_weights(staged, dims).groupingSets([[F.col(c) for c in names] for names in sets], *columns).agg(
        F.sum("facts").alias("facts"), F.count(F.lit(1)).alias("source_rows"), F.grouping_id().alias("_gid")))

    def usage(column: str, table: str, *rest) -> DataFrame:
        return _usage(held, *rest).select(F.lit(column).alias("fact_column"), F.lit(table).alias("dimension"), "*")

    calendar, clock = date_dimension(spark), time_dimension(spark)
    parts = [usage(c, "Dim_Date", grouping_set_id(columns, (c,)), calendar, "Date_ID", {"Date_ID": c}, 0) for c in dates]
    parts.append(usage(times, "Dim_Time", grouping_set_id(columns, (times,)), clock, "Time_ID", {"Time_ID": times}, 0))
    for spec in EXTRACTED:
        names = dict(zip(spec.attributes, spec.names))
        parts.append(usage(
            spec.key, spec.table, grouping_set_id(columns, spec.match_columns), dims[spec.table], spec.key,
            {names[a]: a for a in spec.match_columns}, dims.member_counts[spec.table]))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


# Dimensions in the order in which reports show their values.
REPORTED = ("Dim_Area", "Dim_Crime", "Dim_Victim", "Dim_Premis", "Dim_Weapon", "Dim_Status", "Dim_Location")
MEMBER_VALUES = [name for table in REPORTED for spec in EXTRACTED if spec.table == table for name in spec.names]


def joined_members(wh: Warehouse) -> DataFrame:
    """Every fact with its keys and, under MEMBER_VALUES, the values of its extracted members.

    Members join by key alone, so those that hold nulls are found as well.
    """
    wide = wh["Fact_Incidents"]
    for spec in EXTRACTED:
        wide = wide.join(sized_broadcast(wh[spec.table], wh.dimensions.member_counts[spec.table]), spec.key, "left")
    return wide


def with_member_values(wh: Warehouse, first_year: int = DEFAULT_FIRST_YEAR) -> DataFrame:
    """Every fact with the values of its members in place of their keys.  Calendar days follow from their keys."""
    day = lambda key: F.date_add(F.lit(calendar_first_day(first_year)), (F.col(key) - 1).cast("int"))
    return joined_members(wh).join(F.broadcast(wh["Dim_Time"]), "Time_ID", "left").select(
        "Fact_ID", "DR_NO", day("Date_Rptd_ID").alias("Date_Rptd"), day("Date_Occ_ID").alias("Date_Occ"),
        "Hour", "Minute", "Time_Of_Day", *MEMBER_VALUES)


def incident_fact_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reporting table of all facts with their members' values, written anew and read back."""
    target = ParquetTarget(f"{warehouse_dir(spark)}/incident_reporting")
    target.write(WIDE_TABLE, with_member_values(build_warehouse(read_table(spark, data_dir, "incident_reports"))))
    return target.read(spark, WIDE_TABLE)
