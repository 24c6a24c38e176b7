"""Dimension tables: generated (calendar, clock) and extracted from records.

An extracted dimension holds the distinct attribute tuples of the staged
records, numbered 1..N by first appearance (the smallest order value among
the rows holding the tuple).  Nulls compare equal, so a tuple of nulls is a
member of its own.

All extracted dimensions are computed by a single grouping-sets aggregate:
one scan of the staged records, a partial (map-side) aggregate per grouping
set, and one shuffle of the distinct members only.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.clock import day_part
from blotter.functions.dates import (
    DEFAULT_FIRST_YEAR,
    DEFAULT_LAST_YEAR,
    calendar_first_day,
    date_part_columns,
)
from blotter.operators.numbering import Bucketing, sequential_ids
from blotter.session import materialize, shuffle_partitions


@dataclass(frozen=True)
class DimensionSpec:
    """How one dimension is extracted from staged records and joined back.

    ``attributes`` are staged column names, published as ``names``.
    ``match`` lists the attributes the fact joins on; when it is a strict
    subset (a code without its description) one record can match several
    members and so yields several facts.
    """

    table: str
    key: str
    attributes: tuple[str, ...]
    names: tuple[str, ...]
    match: tuple[str, ...] = field(default=())

    @property
    def match_columns(self) -> tuple[str, ...]:
        return self.match or self.attributes


@dataclass
class ExtractedDimensions:
    """Extracted dimension tables plus facts learnt while building them."""

    tables: dict[str, DataFrame]
    member_counts: dict[str, int]
    bucketing: Bucketing
    input_rows: int
    members: DataFrame  # every member of every dimension, with row counts

    def __getitem__(self, table: str) -> DataFrame:
        return self.tables[table]


def grouping_set_id(all_cols: list[str], present: tuple[str, ...]) -> int:
    """Value of ``grouping_id()`` for a grouping set (bit set = column absent)."""
    gid = 0
    for col in all_cols:
        gid = (gid << 1) | (0 if col in present else 1)
    return gid


def _grouped_members(staged: DataFrame, specs: list[DimensionSpec], order_col: str):
    """Distinct attribute tuples of every dimension plus a grand total, in one aggregate.

    Returns the grouped rows (``_first``/``_last``/``_rows`` of ``order_col``
    and the grouping id ``_gid``), the grouping id of each dimension's table
    and that of the total row.
    """
    all_cols: list[str] = []
    for spec in specs:
        for a in spec.attributes:
            if a in all_cols:
                raise ValueError(f"attribute {a} used by two dimensions")
            all_cols.append(a)
    gids = {spec.table: grouping_set_id(all_cols, spec.attributes) for spec in specs}
    sets = [[F.col(a) for a in spec.attributes] for spec in specs] + [[]]
    grouped = staged.groupingSets(sets, *all_cols).agg(
        F.min(order_col).alias("_first"),
        F.max(order_col).alias("_last"),
        F.count(F.lit(1)).alias("_rows"),
        F.grouping_id().alias("_gid"),
    )
    return grouped, gids, grouping_set_id(all_cols, ())


def first_seen_members(
    staged: DataFrame, specs: list[DimensionSpec], order_col: str = "_ord"
) -> dict[str, DataFrame]:
    """Per dimension: its distinct members (warehouse names) with their first ``order_col``.

    One aggregate over ``staged`` serves every dimension; the result holds
    distinct tuples only and is materialized once.
    """
    grouped, gids, _ = _grouped_members(staged, specs, order_col)
    grouped = materialize(grouped)
    return {
        spec.table: grouped.where(F.col("_gid") == gids[spec.table]).select(
            *[F.col(a).alias(n) for a, n in zip(spec.attributes, spec.names)], "_first"
        )
        for spec in specs
    }


def extract_dimensions(
    staged: DataFrame,
    specs: list[DimensionSpec],
    order_col: str = "_ord",
    materialize_members: bool = True,
) -> ExtractedDimensions:
    """Build every dimension in ``specs`` from ``staged`` in one aggregate.

    Members are numbered by ascending first ``order_col``; numbering uses
    value-range buckets of that column so no step funnels all members
    through one task.  The member table is small (distinct tuples only) and
    is checkpointed so later joins read it instead of recomputing it.
    """
    spark = staged.sparkSession
    grouped, gids, total_gid = _grouped_members(staged, specs, order_col)
    grouped = materialize(grouped) if materialize_members else grouped

    total = grouped.where(F.col("_gid") == total_gid).first()
    input_rows = int(total["_rows"]) if total else 0
    bucketing = Bucketing.for_range(
        total["_first"] if total else None,
        total["_last"] if total else None,
        input_rows,
        min_buckets=shuffle_partitions(spark),
    )

    members = grouped.where(F.col("_gid") != total_gid)
    numbered = sequential_ids(
        members, ["_first"], "_member_id", bucketing, group_by=("_gid",)
    )
    numbered = materialize(numbered) if materialize_members else numbered

    counts = {r["_gid"]: r["n"] for r in numbered.groupBy("_gid").agg(F.count(F.lit(1)).alias("n")).collect()}
    tables, member_counts = {}, {}
    for spec in specs:
        gid = gids[spec.table]
        cols = [F.col(a).alias(n) for a, n in zip(spec.attributes, spec.names)]
        tables[spec.table] = numbered.where(F.col("_gid") == gid).select(
            *cols, F.col("_member_id").alias(spec.key)
        )
        member_counts[spec.table] = int(counts.get(gid, 0))

    gid_to_table = F.create_map(
        *[x for spec in specs for x in (F.lit(gids[spec.table]), F.lit(spec.table))]
    )
    members_long = numbered.select(
        gid_to_table[F.col("_gid")].alias("dimension"),
        F.col("_member_id").alias("member_id"),
        F.col("_rows").alias("rows"),
    )
    return ExtractedDimensions(tables, member_counts, bucketing, input_rows, members_long)


def date_dimension(
    spark: SparkSession,
    first_year: int = DEFAULT_FIRST_YEAR,
    last_year: int = DEFAULT_LAST_YEAR,
) -> DataFrame:
    """One row per day of the inclusive year range, ``Date_ID`` 1.. from its first day.

    Columns: Year, Month, Day, Weekday, Quarter, Date_ID.  Its size is fixed
    by the year range (365 or 366 rows per year).
    """
    first = calendar_first_day(first_year)
    days = (_dt.date(last_year, 12, 31) - first).days + 1
    d = F.date_add(F.lit(first), F.col("id").cast("int"))
    parts = date_part_columns(d)
    return spark.range(days, numPartitions=1).select(
        *[parts[k].alias(k) for k in ("Year", "Month", "Day", "Weekday", "Quarter")],
        (F.col("id") + 1).alias("Date_ID"),
    )


def time_dimension(spark: SparkSession) -> DataFrame:
    """One row per minute of the day (1,440 rows): Hour, Minute, Time_Of_Day, Time_ID."""
    hour = (F.col("id") / 60).cast("long")
    return spark.range(24 * 60, numPartitions=1).select(
        hour.alias("Hour"),
        (F.col("id") % 60).alias("Minute"),
        day_part(hour).alias("Time_Of_Day"),
        (F.col("id") + 1).alias("Time_ID"),
    )
