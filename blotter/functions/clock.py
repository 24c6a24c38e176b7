"""Time-of-day expressions for HHMM occurrence times.

Times arrive as integers such as 915 (09:15).  The warehouse clock has one
member per minute of the day, keyed ``hour * 60 + minute + 1``; its labels for
the part of the day are Polish and kept as the warehouse publishes them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Part-of-day labels: night, morning, afternoon, evening.
NIGHT, MORNING, AFTERNOON, EVENING = "Noc", "Poranek", "Popołudnie", "Wieczór"

# Upper hour bounds (exclusive) of the four clock bands and their labels.
FOUR_BAND_EDGES = (6, 12, 18)
FOUR_BAND_LABELS = (NIGHT, MORNING, AFTERNOON, EVENING)

# The three-band variant has no evening: afternoon runs to midnight.
THREE_BAND_EDGES = (6, 12)
THREE_BAND_LABELS = (NIGHT, MORNING, AFTERNOON)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def banded(value: Column, edges, labels) -> Column:
    """Label of the first band whose exclusive upper edge exceeds ``value``.

    ``labels`` has one more entry than ``edges``; the last label takes every
    value at or above the last edge.  Null stays null.
    """
    expr = F.when(value.isNull(), F.lit(None).cast("string"))
    for edge, label in zip(edges, labels):
        expr = expr.when(value < edge, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def hhmm_hour(time_occ: Column | str) -> Column:
    """Hour of an HHMM integer by integer division (2400 gives 24)."""
    return F.try_divide(_col(time_occ).cast("long"), F.lit(100)).cast("long")


def hhmm_minute(time_occ: Column | str) -> Column:
    """Minute of an HHMM integer by remainder (1260 gives 60)."""
    return (_col(time_occ).cast("long") % F.lit(100)).cast("long")


def day_part(hour: Column | str) -> Column:
    """Four-band day part of an hour: Noc, Poranek, Popołudnie, Wieczór."""
    return banded(_col(hour), FOUR_BAND_EDGES, FOUR_BAND_LABELS)


def three_band_day_part(hour: Column | str) -> Column:
    """Three-band day part of an hour, without an evening band."""
    return banded(_col(hour), THREE_BAND_EDGES, THREE_BAND_LABELS)


def _padded_split(time_occ: Column | str) -> tuple[Column, Column, Column]:
    """(valid, hour, minute) from zero-padding to four digits and splitting after two.

    Padding never truncates (12005 stays ``12005``: hour 12, minute 5).
    Null or negative input is not valid.
    """
    t = _col(time_occ).cast("long")
    text = F.format_string("%04d", t)
    hour = F.substring(text, 1, 2).try_cast("long")
    minute = F.substr(text, F.lit(3)).try_cast("long")
    valid = t.isNotNull() & (t >= 0)
    return valid, hour, minute


def clock_label(time_occ: Column | str) -> Column:
    """``HH:MM`` label of an HHMM integer; null for null or negative input."""
    valid, hour, minute = _padded_split(time_occ)
    return F.when(valid, F.format_string("%02d:%02d", hour, minute))


def time_key(time_occ: Column | str) -> Column:
    """Minute-of-day key ``hour * 60 + minute + 1``; null unless hour <= 23 and minute <= 59."""
    valid, hour, minute = _padded_split(time_occ)
    return F.when(
        valid & (hour <= 23) & (minute <= 59),
        (hour * F.lit(60) + minute + F.lit(1)).cast("long"),
    )
