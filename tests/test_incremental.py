"""Incremental refresh: runs over arriving records give the facts of one full build."""

import datetime as dt

from pyspark.sql import functions as F

from blotter.plans.incremental import IncrementalWarehouse
from blotter.plans.warehouse import build_warehouse
from incidents import incidents


def _day(d):
    return dt.datetime(2021, 5, d, 9, 0)


def _rows():
    return [
        {"row_seq": 1, "dr_no": 210000001, "received_at": _day(1)},
        {"row_seq": 2, "dr_no": 210000002, "crm_cd": 624, "crm_cd_desc": "BATTERY", "received_at": _day(1),
         "weapon_used_cd": 400, "weapon_desc": "STRONG-ARM"},
        # A known offence code arrives with a second description: earlier rows
        # with that code gain a fact for the new member.
        {"row_seq": 3, "dr_no": 210000003, "crm_cd_desc": "VEHICLE - STOLEN (AUTO)", "received_at": _day(2),
         "vict_sex": None, "time_occ": None},
        # Nothing new for the code-only dimensions in this arrival.
        {"row_seq": 4, "dr_no": 210000004, "crm_cd": 624, "crm_cd_desc": "BATTERY", "received_at": _day(3),
         "location": "200 W  MAIN  ST"},
        {"row_seq": 5, "dr_no": 210000004, "crm_cd": 624, "crm_cd_desc": "BATTERY", "received_at": _day(3),
         "location": "200 W  MAIN  ST"},
        # Reported outside the calendar: kept out of the facts, its members still extracted.
        {"row_seq": 6, "dr_no": 210000006, "date_rptd": "01/02/2031 12:00:00 AM", "received_at": _day(3)},
    ]


def test_runs_over_arrivals_equal_one_build(spark, scratch_dir):
    all_rows = incidents(spark, _rows())
    wh = IncrementalWarehouse(spark, f"{scratch_dir}/inc")
    runs = [wh.refresh(all_rows.where(F.col("received_at") <= F.lit(_day(d)))) for d in (1, 2, 3)]
    assert runs == [1, 2, 3]
    assert wh.refresh(all_rows) == 3  # nothing new: no run is committed

    got = wh.facts()
    ids = sorted(r.Fact_ID for r in got.collect())
    assert ids == list(range(1, len(ids) + 1))
    want = build_warehouse(all_rows)["Fact_Incidents"]
    key = lambda r: tuple((v is None, str(v)) for v in r)
    cols = [c for c in want.columns if c != "Fact_ID"]
    a = sorted((tuple(r) for r in got.select(*cols).collect()), key=key)
    b = sorted((tuple(r) for r in want.select(*cols).collect()), key=key)
    assert a == b
    assert len(a) == 7  # rows 1 and 3 fan out to both offence members; 2, 4 and 5 once each


def test_high_mark_ignores_the_machine_time_zone(spark, scratch_dir, monkeypatch):
    import time

    rows = incidents(spark, _rows())
    for zone, kind in (("America/New_York", "timestamp"), ("Asia/Tokyo", "timestamp"), ("America/New_York", "timestamp_ntz")):
        arriving = rows.withColumn("received_at", F.expr(f"cast(timestamp'2021-05-01 09:00:00' + make_dt_interval(0, row_seq) as {kind})"))
        monkeypatch.setenv("TZ", zone)
        time.tzset()
        try:
            wh = IncrementalWarehouse(spark, f"{scratch_dir}/{zone[:4]}{kind}")
            for seq in (1, 3, 6):
                wh.refresh(arriving.where(F.col("row_seq") <= seq))
            assert wh.last_run() == 3 and wh.facts().count() == 7
        finally:
            monkeypatch.undo()
            time.tzset()


def test_written_rows_are_measured_without_reading_them(spark, scratch_dir, monkeypatch):
    read = []
    written = IncrementalWarehouse._written
    monkeypatch.setattr(IncrementalWarehouse, "_written", lambda self, name, run: read.append(name) or written(self, name, run))
    wh = IncrementalWarehouse(spark, f"{scratch_dir}/inc")
    outside = {"row_seq": 1, "date_rptd": "01/02/2031 12:00:00 AM", "received_at": _day(1)}
    assert wh.refresh(incidents(spark, [outside])) == 1  # a member of each dimension and no fact
    assert wh.facts().count() == 0 and wh._last_entry()["last_fact_id"] == 0
    later = [{"row_seq": n, "dr_no": n, "received_at": _day(2)} for n in (2, 3)]
    assert wh.refresh(incidents(spark, [outside, *later])) == 2
    assert wh._last_entry()["last_fact_id"] == 2
    assert "facts" not in read
