"""Patterns and caseload on a few made-up rows with results written by hand."""

import datetime as dt

from blotter.plans import caseload, patterns
from incidents import incidents, write_tables


def test_near_repeats_count_only_earlier_days_within_reach(spark):
    place = lambda n, day, lat=34.0, lon=-118.0, **more: {
        "dr_no": n, "date_occ": f"03/{day:02d}/2020 12:00:00 AM", "lat": lat, "lon": lon, **more}
    rows = [
        place(1, 1), place(2, 1), place(3, 15), place(4, 16), place(5, 8, lat=34.005, lon=-118.005), place(6, 8, lat=34.0051),
        place(7, 9, crm_cd=1), place(8, 9, lat=0.0, lon=0.0), place(9, 9, lat=float("nan")), place(10, 9, lat=None), place(11, 9, date_occ="x")]
    found = {tuple(r) for r in patterns.near_repeats(patterns.located(incidents(spark, rows))).collect()}
    assert found == {(3, 510, 3, 7), (4, 510, 2, 1), (5, 510, 2, 7)}


def test_near_repeats_are_joined_without_broadcasts(spark):
    """The rows to join grow with the incidents, and broadcast rows must fit into the driver's memory."""
    repeats = patterns.near_repeats(patterns.located(incidents(spark, [{"dr_no": 1}, {"dr_no": 2, "date_occ": "03/04/2020 12:00:00 AM"}])))
    assert repeats.count() == 1
    assert "Broadcast" not in repeats._jdf.queryExecution().executedPlan().toString()


def test_method_codes_pair_up_once_per_incident(spark, scratch_dir):
    rows = [{"dr_no": i, "mocodes": codes} for i, codes in enumerate(
        ["0100 0200", "0200 0100  0100 ", "0100", "0300 0200", None, "  ", ""])]
    found = {tuple(r) for r in patterns.method_code_pairs(
        spark, write_tables(spark, scratch_dir, incident_reports=incidents(spark, rows))).collect()}
    assert found == {("0100", "0200", 2, 3, 3, 8 / 9), ("0200", "0300", 1, 3, 1, 4 / 3)}


def test_crossings_count_both_orders_of_their_streets(spark, scratch_dir):
    named = [("ELM", "OAK"), ("ELM", "OAK "), ("OAK", " ELM"), ("OAK", "OAK"), ("OAK", None), ("OAK", " "), (None, "ELM")]
    rows = [{"dr_no": i, "location": a, "cross_street": b} for i, (a, b) in enumerate(named)]
    found = {tuple(r) for r in patterns.location_cross_street_pairs(
        spark, write_tables(spark, scratch_dir, incident_reports=incidents(spark, rows))).collect()}
    assert found == {("ELM", "OAK", 2, 3), ("OAK", "ELM", 1, 3), ("OAK", "OAK", 1, 1)}


def test_month_ends_count_each_case_once(spark):
    at = lambda *when: dt.datetime(*when)
    versions = [
        (1, "IC", at(2019, 5, 1), at(2020, 2, 1)),  # since before the first month; left exactly at a month's end
        (1, "AA", at(2020, 2, 1), None),
        (1, "IC", at(2020, 1, 31, 23), at(2020, 1, 31, 23, 30)),  # gone before any month end
        (2, None, at(2020, 11, 30), None), (2, None, at(2021, 1, 1), None)]
    df = spark.createDataFrame(versions, "area long, status string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    found = {(r.month_end.isoformat(), r.area, r.status): (r.incidents, r.entered) for r in caseload.month_end_snapshots(df, 2020, 2020).collect()}
    assert found == {
        ("2020-01-31", 1, "IC"): (1, 0), ("2020-02-29", 1, "AA"): (1, 1),
        **{(f"2020-{m:02d}-{d}", 1, "AA"): (1, 0) for m, d in zip(range(3, 13), (31, 30, 31, 30, 31, 31, 30, 31, 30, 31))},
        ("2020-11-30", 2, None): (1, 1), ("2020-12-31", 2, None): (1, 0)}
