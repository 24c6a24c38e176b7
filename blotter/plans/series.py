"""Series of incidents: one offence, close in place and time, with methods in common."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.addresses import WHITESPACE_RUN_PATTERN
from blotter.operators.components import connected
from blotter.operators.versions import current_incidents
from blotter.plans.patterns import method_codes, placed
from blotter.session import materialize, read_table

SERIES_DISTANCE = 100
SERIES_DAYS = 28
# A block is so many cells long in each direction; any two incidents of a cell are close.
BLOCK_CELLS = 12
# Blocks are compared in so many groups, as most hold only a few incidents.
BLOCK_GROUPS = 2048


def _counted_up(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... for each size, one after the other."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _roots(nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node that each node is connected to by the links (a, b)."""
    root = np.arange(nodes)
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low < high
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root != root[root]).any():
            root = root[root]


def _by_methods(codes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, pair): each row once for every two codes of its list, with a number for these two."""
    sizes = pc.list_value_length(codes).to_numpy(zero_copy_only=False).astype(np.int64)
    known = codes.flatten().dictionary_encode()
    number = known.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    later = np.repeat(sizes, sizes) - 1 - _counted_up(sizes)
    first = np.repeat(np.arange(len(number)), later)
    second = first + 1 + _counted_up(later)
    return np.repeat(np.arange(len(sizes)), sizes)[first], number[first] * len(known.dictionary) + number[second]


def _linked_in_blocks(rows: pa.Table, distance: int, days: int) -> pa.Table:
    """(dr_no, crm_cd, day, root) of the incidents linked to others of their block; the root is the smallest of them.

    All incidents of a cell belong together, so each is linked to the cell's first
    one only.  Two cells side by side are linked once if any of their incidents are
    close; for that, a place in a cell needs only its first and last day.
    """
    rows = rows.sort_by([("x", "ascending"), ("y", "ascending"), ("day", "ascending")])
    column = {name: rows[name].to_numpy() for name in rows.column_names if name != "codes"}
    x, y, day = column["x"], column["y"], column["day"].astype(np.int64)
    row, pair = _by_methods(pc.split_pattern(rows["codes"], " ").combine_chunks())

    # Equal numbers: one block and two codes.  Most stand alone and are left out.
    block = np.unique(np.stack([column[c] for c in ("crm_cd", "t", "i", "j")]), axis=1, return_inverse=True)[1].reshape(-1)
    pair = np.unique(pair, return_inverse=True)[1]
    kind, sizes = np.unique(block[row] * (pair.max(initial=0) + 1) + pair, return_inverse=True, return_counts=True)[1:]
    row, kind = row[sizes[kind] > 1], kind[sizes[kind] > 1]

    side = BLOCK_CELLS + 3  # with an empty cell on either side
    inside = [
        (at - column[c] * BLOCK_CELLS * width) // width + 1
        for at, c, width in ((day, "t", days + 1), (x, "i", distance + 1), (y, "j", distance + 1))]
    cell = kind * side**3 + ((inside[0] * side + inside[1]) * side + inside[2])[row]
    order = np.argsort(cell, kind="stable")  # within a cell by place and day, as the rows are
    row, cell = row[order], cell[order]

    new_cell = np.diff(cell, prepend=-1) != 0
    new_place = new_cell | (np.diff(x[row], prepend=0) != 0) | (np.diff(y[row], prepend=0) != 0)
    cells, firsts = cell[new_cell], row[new_cell]
    links = [(row, firsts[np.cumsum(new_cell) - 1])]
    since, until = day[row[new_place]], day[row[np.append(new_place[1:], True)[:len(row)]]]
    at_x, at_y = x[row[new_place]], y[row[new_place]]
    start = np.flatnonzero(new_cell[new_place])
    places = np.diff(start, append=len(since))
    for step in product((-1, 0, 1), repeat=3):
        ahead = (step[0] * side + step[1]) * side + step[2]
        if ahead <= 0 or not len(cells):
            continue
        other = np.minimum(np.searchsorted(cells, cells + ahead), len(cells) - 1)
        one = np.flatnonzero(cells[other] == cells + ahead)
        other = other[one]
        # Every place of the one cell with every place of the other.
        both = places[one] * places[other]
        met, nth = np.repeat(np.arange(len(one)), both), _counted_up(both)
        p, q = start[one[met]] + nth // places[other[met]], start[other[met]] + nth % places[other[met]]
        close = (
            (np.abs(at_x[p] - at_x[q]) <= distance) & (np.abs(at_y[p] - at_y[q]) <= distance)
            & (since[q] - until[p] <= days) & (since[p] - until[q] <= days))
        met = np.unique(met[close])
        links.append((firsts[one[met]], firsts[other[met]]))

    root = _roots(len(x), *(np.concatenate(ends) for ends in zip(*links)))
    smallest = np.full(len(x), np.iinfo(np.int64).max)
    np.minimum.at(smallest, root, column["dr_no"])
    linked = np.bincount(root, minlength=len(x))[root] > 1
    return rows.select(["dr_no", "crm_cd", "day"]).append_column("root", pa.array(smallest[root])).filter(pa.array(linked))


def linked_in_blocks(incidents: DataFrame, distance: int = SERIES_DISTANCE, days: int = SERIES_DAYS) -> DataFrame:
    """(dr_no, crm_cd, day, root) per incident and block in which it is linked to others.

    A block is an offence and a box of place and time.  An incident goes to each
    block that holds the lowest corner of a box around it and one close to it, so
    close incidents always meet in one.  It is stored once per block, mostly one,
    and not once for every two of its method codes: these are only paired within
    the task that compares a block.
    """
    reach = lambda at, near, cells: F.explode(F.sequence(F.floor((F.col(at) - near) / cells), F.floor(F.col(at) / cells)))
    several = F.col("mocodes").rlike(f".{WHITESPACE_RUN_PATTERN}.")  # all lists of two codes or more
    dealt = (
        incidents.where(F.col("crm_cd").isNotNull() & several)
        .select("dr_no", "crm_cd", "day", "x", "y", F.array_join(method_codes("mocodes"), " ").alias("codes"))
        .withColumn("t", reach("day", days, BLOCK_CELLS * (days + 1)))
        .withColumn("i", reach("x", distance, BLOCK_CELLS * (distance + 1)))
        .withColumn("j", reach("y", distance, BLOCK_CELLS * (distance + 1)))
    )
    return dealt.groupBy(F.pmod(F.hash("crm_cd", "t", "i", "j"), F.lit(BLOCK_GROUPS)).alias("blocks")).applyInArrow(
        lambda rows: _linked_in_blocks(rows, distance, days), "dr_no long, crm_cd long, day int, root long")


def series(incidents: DataFrame, distance: int = SERIES_DISTANCE, days: int = SERIES_DAYS) -> DataFrame:
    """One row per incident that belongs to a series, with the series' size and first and last day.

    Incidents are linked within blocks first.  Only the groups found there are then
    connected, by the incidents that they share, and counted.
    """
    members = materialize(linked_in_blocks(incidents, distance, days).groupBy("dr_no").agg(
        F.first("crm_cd").alias("crm_cd"), F.first("day").alias("day"), F.collect_set("root").alias("roots")
    ).select("dr_no", "crm_cd", "day", F.array_min("roots").alias("root"), "roots"))
    shared = members.where(F.size("roots") > 1).select(F.col("root").alias("a"), F.explode("roots").alias("b"))
    joined = connected(shared).select(F.col("member").alias("root"), F.col("root").alias("series_id"))
    groups = members.groupBy("root").agg(F.count(F.lit(1)).alias("n"), F.min("day").alias("since"), F.max("day").alias("until"))
    groups = materialize(groups.join(joined.hint("merge"), "root", "left").withColumn("series_id", F.coalesce("series_id", "root")))
    sizes = groups.groupBy("series_id").agg(
        F.sum("n").alias("incidents"), F.date_from_unix_date(F.min("since")).alias("first_day"),
        F.date_from_unix_date(F.max("until")).alias("last_day"))
    sized = groups.select("root", "series_id").join(sizes.hint("merge"), "series_id")
    return members.select("dr_no", "crm_cd", "root").join(sized.hint("merge"), "root").select(
        "dr_no", "crm_cd", "series_id", "incidents", "first_day", "last_day")


def incident_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current incidents of one offence linked by place, time and two methods in common."""
    reports = placed(read_table(spark, data_dir, "incident_reports")).select(
        "dr_no", "received_at", "row_seq", "crm_cd", "mocodes", "day", "x", "y")
    return series(current_incidents(reports).where("day is not null and x is not null"))
