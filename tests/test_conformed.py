"""One fact for each incident and one description for each code, on made-up rows."""

import datetime as dt

import pytest

from blotter.plans import conformed
from blotter.plans.conformed import conformed_warehouse_publish
from blotter.schema import IGNORED_COLUMNS
from incidents import incidents, write_tables


def test_each_incident_counts_once_with_usual_descriptions(spark, scratch_dir):
    rows = [
        {"dr_no": 1, "row_seq": 1, "crm_cd_desc": "OLD"},
        {"dr_no": 1, "row_seq": 9, "crm_cd_desc": "B", "received_at": dt.datetime(2021, 1, 1), "part_1_2": 2},
        {"dr_no": 2, "row_seq": 2, "crm_cd_desc": "A", "weapon_desc": "NO CODE", "part_1_2": 2},
        {"dr_no": 3, "row_seq": 3, "crm_cd_desc": None, "premis_cd": 5, "premis_desc": None, "status": " ic ", "status_desc": "Open"},
        {"dr_no": 4, "row_seq": 4, "date_occ": "01/01/2019 12:00:00 AM", "crm_cd_desc": "B"}]
    at = dt.datetime(2022, 1, 1)
    updates = spark.createDataFrame(
        [(1, 2, "UPDATE", "IC", "Under way", at), (2, 4, "UPDATE", "IC", "Under way", at), (3, 1, "VOID", "XX", "void", at)],
        "update_id long, dr_no long, action string, status string, status_desc string, changed_at timestamp_ntz")
    folder = write_tables(spark, scratch_dir, incident_reports=incidents(spark, rows), status_updates=updates)
    run = lambda: {r.DR_NO: r for r in conformed_warehouse_publish(spark, folder).collect()}
    found = run()
    assert set(found) == {1, 2, 3}
    assert {(r.Crm_Cd_Desc, r.Part) for r in found.values()} == {("B", 1)}
    assert [(found[n].Status, found[n].Status_Desc) for n in (1, 2, 3)] == [
        ("AA", "Adult Arrest"), ("IC", "Under way"), ("IC", "Under way")]
    assert found[2].Weapon_Desc is None and found[3].Premis_Desc is None and found[1].Premis_Desc == "STREET"
    assert run() == found


def test_columns_without_use_are_left_out_before_the_latest_version_is_chosen(spark, monkeypatch):
    class Chosen(Exception):
        pass

    def choose(rows):
        raise Chosen(*rows.columns)

    monkeypatch.setattr(conformed, "current_incidents", choose)
    with pytest.raises(Chosen) as chosen:
        conformed.publish_conformed(incidents(spark, [{}]), None, None)
    assert {"dr_no", "received_at", "row_seq"} <= set(chosen.value.args)
    assert not set(IGNORED_COLUMNS) & set(chosen.value.args)
