"""Fact assembly: resolve dimension keys for staged records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.dimensions import DimensionSpec

# Dimensions up to this many members are broadcast to the fact rows; larger
# ones are joined by shuffle, where adaptive execution splits skewed keys.
BROADCAST_MAX_MEMBERS = 2_000_000


def sized_broadcast(df: DataFrame, rows: int, max_rows: int = BROADCAST_MAX_MEMBERS) -> DataFrame:
    """Hint a broadcast only when the measured row count is within ``max_rows``."""
    return F.broadcast(df) if rows <= max_rows else df


def attach_key(
    facts: DataFrame,
    dimension: DataFrame,
    spec: DimensionSpec,
    members: int,
    max_broadcast: int = BROADCAST_MAX_MEMBERS,
) -> DataFrame:
    """Left-join ``spec.key`` onto ``facts`` by the spec's match columns.

    Matching is null-safe (null matches null).  When the match columns are a
    strict subset of the dimension's attributes, a record matching several
    members is repeated once per member.
    """
    renamed = {a: n for a, n in zip(spec.attributes, spec.names)}
    lookup = dimension.select(
        *[F.col(renamed[a]).alias(f"_m_{a}") for a in spec.match_columns], spec.key
    )
    lookup = sized_broadcast(lookup, members, max_broadcast)
    cond = None
    for a in spec.match_columns:
        term = facts[a].eqNullSafe(lookup[f"_m_{a}"])
        cond = term if cond is None else cond & term
    joined = facts.join(lookup, cond, "left")
    return joined.drop(*[f"_m_{a}" for a in spec.match_columns])

