"""Victim attribute expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label for a missing age ("unknown").
UNKNOWN_AGE = "Nieznany"

# Exclusive upper age of each band and the band labels the warehouse
# publishes.  The labels are kept as published even where they disagree with
# the edges: "30-40" holds ages 30-44 and "40-59" holds 45-59.  Zero and
# negative ages fall into the first band.
AGE_BAND_EDGES = (18, 30, 45, 60, 75)
AGE_BAND_LABELS = ("0-17", "18-29", "30-40", "40-59", "60-74", "75+")


def age_band(
    age: Column | str,
    edges=AGE_BAND_EDGES,
    labels=AGE_BAND_LABELS,
    unknown: str = UNKNOWN_AGE,
) -> Column:
    """Band label of a victim age; ``unknown`` when the age is null."""
    a = F.col(age) if isinstance(age, str) else age
    if len(labels) != len(edges) + 1:
        raise ValueError("age bands need one more label than edges")
    expr = F.when(a.isNull(), F.lit(unknown))
    for edge, label in zip(edges, labels):
        expr = expr.when(a < edge, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))
