"""Merged tables stay in place: a second run meets the stored rows and changes nothing."""

import datetime as dt

import pytest

from blotter.functions.dates import calendar_day_key_of_text, parse_incident_timestamp
from blotter.plans import status
from blotter.plans.cleaning import victim_age_bands
from blotter.sources.feed import input_order, read_feed_files
from incidents import incidents, write_tables

AT = dt.datetime(2021, 5, 1, 9, 0)
UPDATES = "update_id long, dr_no long, action string, status string, status_desc string, changed_at timestamp"


@pytest.fixture()
def folder(spark, scratch_dir):
    rows = incidents(spark, [{"row_seq": 1, "dr_no": 1, "status": " ic"}, {"row_seq": 2, "dr_no": 2}, {"row_seq": 3, "dr_no": 2, "status": "JA"}])
    updates = spark.createDataFrame(
        [(1, 1, "UPDATE", "aa ", "x", AT), (1, 1, "UPDATE", "aa ", "x", AT), (2, 1, "UPDATE", "AO", "tie, later id", AT),
         (3, 1, "VOID", None, None, dt.datetime(2021, 6, 1)), (4, 9, "UPDATE", "AA", "unknown incident", AT)], UPDATES)
    return write_tables(spark, scratch_dir, incident_reports=rows, status_updates=updates)


def test_present_status_is_merged_once(spark, folder):
    want = [(1, "AO", "tie, later id", AT, 3), (2, "JA", "Adult Arrest", None, 0)]
    for _ in range(2):
        assert sorted(tuple(r) for r in status.status_update_merge(spark, folder).collect()) == want


def test_current_incidents_are_merged_once(spark, folder):
    for _ in range(2):
        found = status.incident_current_upsert(spark, folder).select("dr_no", "row_seq").collect()
        assert sorted(tuple(r) for r in found) == [(1, 1), (2, 3)]


def test_only_incidents_of_the_input_come_back(spark, folder):
    """The stored tables know incident 2 from the delivery before."""
    assert status.incident_current_upsert(spark, folder).count() == status.status_update_merge(spark, folder).count() == 2
    write_tables(spark, folder, incident_reports=incidents(spark, [{"row_seq": 9, "dr_no": 1, "received_at": AT}]))
    assert [r.row_seq for r in status.incident_current_upsert(spark, folder).collect()] == [9]
    assert [r.dr_no for r in status.status_update_merge(spark, folder).collect()] == [1]


def test_age_bands_can_be_written(spark, folder, tmp_path):
    victim_age_bands(spark, folder).write.parquet(str(tmp_path / "bands"))
    assert {r.Age_Band for r in spark.read.parquet(str(tmp_path / "bands")).collect()} == {"30-40"}


def test_a_line_break_after_a_date_makes_it_invalid(spark):
    texts = ["01/02/2021 12:00:00 AM", "01/02/2021 12:00:00 AM\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        parse_incident_timestamp("t").alias("at"), calendar_day_key_of_text("t").alias("day")).collect()
    assert [(r.at is None, r.day) for r in rows] == [(False, 368), (True, None)]


def test_lines_keep_their_numbers_when_splits_change(spark, tmp_path):
    for sub in ("a", "b"):
        (tmp_path / sub).mkdir()
        (tmp_path / sub / "same_name.csv").write_text("".join(f"{sub} line {i}\n" for i in range(1, 3001)))
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "7000")
        lines = read_feed_files(spark, str(tmp_path / "*"))
        spark.conf.set(key, "3000")
        rows = lines.collect()
        assert len(rows) == 6000 and all(r.line.endswith(f"line {r.line_no}") for r in rows)
        numbered = input_order(lines).select("_ord", "line").collect()
        assert sorted(r._ord for r in numbered) == list(range(1, 6001))
    finally:
        spark.conf.set(key, before)
