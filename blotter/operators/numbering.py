"""Gap-free sequential ids (1..N) at scale.

A plain ``row_number()`` over an unpartitioned window moves every row into one
task.  Instead rows are split into buckets by value ranges of a numeric order
column: each bucket is numbered independently by a window partitioned on the
bucket, and a small table of per-bucket counts, summed cumulatively, offsets
each bucket's numbers.  Buckets depend only on values, so a retried task
produces the same ids.

The per-bucket counts table has at most ``buckets`` rows per group, a bound
the caller fixes, so broadcasting it is safe at any input size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Keep each bucket around this many rows; more rows per bucket means fewer,
# larger window partitions.
TARGET_ROWS_PER_BUCKET = 1 << 20
# Upper bound on buckets, which bounds the broadcast offsets table.
MAX_BUCKETS = 1 << 18


@dataclass(frozen=True)
class Bucketing:
    """Equal-width value ranges over a numeric order column."""

    low: int
    width: int
    buckets: int

    def bucket_of(self, value: Column) -> Column:
        b = F.floor((value - F.lit(self.low)) / F.lit(self.width)).cast("long")
        return F.least(F.greatest(b, F.lit(0)), F.lit(self.buckets - 1))

    @staticmethod
    def for_range(low, high, rows, min_buckets: int = 1) -> "Bucketing":
        """Bucketing for order values in ``[low, high]`` over ``rows`` rows.

        The bucket count grows with the row count (``TARGET_ROWS_PER_BUCKET``
        per bucket) but never drops below ``min_buckets`` (to keep all cores
        busy) nor exceeds ``MAX_BUCKETS``.
        """
        if low is None or high is None:
            return Bucketing(0, 1, 1)
        low, high, rows = int(low), int(high), int(rows or 0)
        span = high - low + 1
        wanted = max(min_buckets, math.ceil(rows / TARGET_ROWS_PER_BUCKET))
        buckets = max(1, min(wanted, MAX_BUCKETS, span))
        width = max(1, math.ceil(span / buckets))
        buckets = max(1, math.ceil(span / width))
        return Bucketing(low, width, buckets)


def bucketing_for(df: DataFrame, order_col: str, min_buckets: int = 1) -> Bucketing:
    """Measure the range and row count of ``order_col`` with one small aggregate."""
    row = df.agg(
        F.min(order_col).alias("lo"), F.max(order_col).alias("hi"), F.count(F.lit(1)).alias("n")
    ).first()
    return Bucketing.for_range(row["lo"], row["hi"], row["n"], min_buckets)


def weighted_positions(
    df: DataFrame,
    order_by: list[Column | str],
    weight: Column | str,
    position_col: str,
    bucketing: Bucketing,
    bucket_source: Column | str | None = None,
    group_by: tuple[str, ...] = (),
    shared_ties: bool = False,
) -> DataFrame:
    """Add ``position_col``: the total ``weight`` of all rows before each row in ``order_by`` order.

    With a weight of 1 this is a 0-based row number; with a weight of "facts
    this row expands into" it is the number of facts before the row.  Rows
    tied on every ``order_by`` column take distinct positions in arbitrary
    order, unless ``shared_ties``: then tied rows all get the position of the
    first of them, plus ``_ties`` (how many are tied) and ``_tie_index``
    (0-based, arbitrary among them).  See ``sequential_ids`` for the bucketing.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    src = bucket_source if bucket_source is not None else order_cols[0]
    src = F.col(src) if isinstance(src, str) else src
    w = F.col(weight) if isinstance(weight, str) else weight
    groups = list(group_by)

    bucketed = df.withColumn("_bucket", bucketing.bucket_of(src)).withColumn("_w", w.cast("long"))
    ordered = Window.partitionBy(*groups, "_bucket").orderBy(*order_cols)
    if shared_ties:
        # The default frame of an ordered window includes the row's peers.
        peers = Window.partitionBy(*groups, "_bucket", *order_cols)
        within = bucketed.select(
            "*",
            F.sum("_w").over(ordered).alias("_run"),
            F.sum("_w").over(peers).alias("_own"),
            F.count(F.lit(1)).over(peers).alias("_ties"),
            (F.row_number().over(peers.orderBy(*order_cols)) - 1).alias("_tie_index"),
        )
    else:
        earlier = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        # Inclusive running total; the row's own weight is subtracted below.
        within = bucketed.withColumn("_run", F.sum("_w").over(earlier)).withColumn("_own", F.col("_w"))

    # Bucket totals are summed where the rows lie, so only one row per bucket
    # and task moves; totals of the windowed rows would shuffle every row again.
    sizes = bucketed.groupBy(*groups, "_bucket").agg(F.sum("_w").alias("_size"))
    before = (
        Window.partitionBy(*groups)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = sizes.select(
        *groups, "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")
    )
    return (
        within.join(F.broadcast(offsets), [*groups, "_bucket"])
        .withColumn(position_col, (F.col("_offset") + F.col("_run") - F.col("_own")).cast("long"))
        .drop("_bucket", "_w", "_run", "_own", "_offset")
    )


def sequential_ids(
    df: DataFrame,
    order_by: list[Column | str],
    id_col: str,
    bucketing: Bucketing,
    bucket_source: Column | str | None = None,
    group_by: tuple[str, ...] = (),
) -> DataFrame:
    """Add ``id_col`` numbering rows 1..N without gaps in ``order_by`` order.

    ``bucket_source`` is the numeric column whose value ranges define buckets
    (the first ``order_by`` column by default); ordering by it must agree with
    ``order_by``.  With ``group_by`` the numbering restarts in each group.
    Rows tied on every ``order_by`` column get distinct ids in arbitrary
    order, so callers order by enough columns to make ties identical rows.
    """
    positioned = weighted_positions(
        df, order_by, F.lit(1), "_pos", bucketing, bucket_source, group_by
    )
    return positioned.withColumn(id_col, F.col("_pos") + F.lit(1)).drop("_pos")
