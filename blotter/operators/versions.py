"""Deduplication and latest-version selection for re-sent records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def drop_repeat_deliveries(df: DataFrame, delivery_key: list[str]) -> DataFrame:
    """One row per delivery key, for feeds where equal keys mean whole-row copies.

    Shuffles on the key only; partial deduplication before the shuffle drops
    copies that share a partition.
    """
    return df.dropDuplicates(delivery_key)


def latest_per_key(
    df: DataFrame, key: list[str], newest_first: list, rank_col: str = "_version_rank"
) -> DataFrame:
    """The newest row of each key by ``newest_first`` (descending sort expressions).

    Planned as a ``row_number() = 1`` filter, which Spark turns into a
    window group limit: each map task keeps only its newest row per key
    before the shuffle.
    """
    w = Window.partitionBy(*key).orderBy(*newest_first)
    return (
        df.withColumn(rank_col, F.row_number().over(w))
        .where(F.col(rank_col) == 1)
        .drop(rank_col)
    )


def current_incidents(incidents: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """The latest version of each incident number: latest ``received_at``, then larger ``row_seq``.

    ``within`` names columns that all versions of an incident share and by which the rows are dealt out already.
    """
    return latest_per_key(
        incidents, [*within, "dr_no"], [F.col("received_at").desc(), F.col("row_seq").desc()]
    )
