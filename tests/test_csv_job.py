"""From CSV files on disk to audited tables, and against known incidents.  All records are made up."""

import os
from blotter.plans.reconciliation import reconciled
from blotter.schema import SOURCE_COLUMNS
from blotter.sources.feed import classify_lines, typed_records
from incidents import DEFAULTS, incidents


def line(**changed):
    """One record as a CSV line."""
    values = ({**DEFAULTS, **changed}[c] for c in SOURCE_COLUMNS)
    return ",".join("" if v is None else str(v) for v in values)


def deliver(folder, name, *lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as file:
        file.write("\n".join(lines) + "\n")


def test_delivered_incidents_are_new_same_or_changed(spark):
    known = incidents(spark, [
        {"dr_no": 1, "mocodes": None}, {"dr_no": 2, "vict_age": 30, "cross_street": "ELM"}, {"dr_no": 3}, {"dr_no": 4}])
    lines = [
        ("b", 1, line(dr_no=1)), ("a", 2, line(dr_no=2, vict_age=31)), ("a", 10, line(dr_no=2, vict_age=32)),
        ("a", 3, line(dr_no=3, status="XX")), ("b", 2, line(dr_no=3)), ("b", 3, line(dr_no=9)), ("b", 4, line(dr_no=None)), ("b", 5, "bad")]
    records = typed_records(classify_lines(spark.createDataFrame(lines, "file_name string, line_no long, line string")))
    found = {r.dr_no: tuple(r)[1:] for r in reconciled(records, known).collect()}
    assert found == {
        1: ("same", [], 1, "b", 1), 2: ("changed", ["cross_street", "vict_age"], 2, "a", 10),
        3: ("same", [], 2, "b", 2), 9: ("new", [], 1, "b", 3)}
