"""Warehouse semantics on small made-up incident tables."""

from pyspark.sql import functions as F

from blotter.plans.warehouse import build_warehouse
from incidents import incidents


def _build(spark, rows):
    wh = build_warehouse(incidents(spark, rows))
    return wh, {n: df.collect() for n, df in wh.tables.items()}


def test_code_with_two_descriptions_doubles_facts(spark):
    wh, t = _build(spark, [
        {"row_seq": 1, "premis_desc": "STREET"},
        {"row_seq": 2, "dr_no": 200000002, "premis_desc": "STREET (PUBLIC)"},
    ])
    assert len(t["Dim_Premis"]) == 2
    assert len(t["Fact_Incidents"]) == 4
    assert sorted(r.Fact_ID for r in t["Fact_Incidents"]) == [1, 2, 3, 4]


def test_rows_without_weapon_share_the_null_member(spark):
    wh, t = _build(spark, [{"row_seq": 1}, {"row_seq": 2, "dr_no": 200000002}])
    assert [(r.Weapon_Used_Cd, r.Weapon_Desc, r.Weapon_ID) for r in t["Dim_Weapon"]] == [(None, None, 1)]
    assert {r.Weapon_ID for r in t["Fact_Incidents"]} == {1}


def test_out_of_calendar_first_row_still_numbers_members(spark):
    wh, t = _build(spark, [
        {"row_seq": 1, "date_occ": "12/31/2019 12:00:00 AM", "rpt_dist_no": 799},
        {"row_seq": 2, "dr_no": 200000002},
    ])
    area = {r.Rpt_Dist_No: r.Area_ID for r in t["Dim_Area"]}
    assert area == {799: 1, 784: 2}
    assert [r.Area_ID for r in t["Fact_Incidents"]] == [2]


def test_repeated_row_gives_two_facts(spark):
    wh, t = _build(spark, [{"row_seq": 5}, {"row_seq": 5}])
    facts = t["Fact_Incidents"]
    assert len(facts) == 2 and {r.Fact_ID for r in facts} == {1, 2}


def test_invalid_time_keeps_row_with_null_key(spark):
    wh, t = _build(spark, [{"row_seq": 1, "time_occ": 2400}, {"row_seq": 2, "time_occ": None}])
    assert [r.Time_ID for r in sorted(t["Fact_Incidents"], key=lambda r: r.Fact_ID)] == [None, None]


def test_fact_ids_follow_input_order(spark):
    rows = [{"row_seq": s, "dr_no": 200000000 + s, "location": f"{s}00 ELM{s % 7} ST"} for s in range(40, 0, -1)]
    wh, t = _build(spark, rows)
    ordered = sorted(t["Fact_Incidents"], key=lambda r: r.Fact_ID)
    assert [r.DR_NO for r in ordered] == [200000000 + s for s in range(1, 41)]
    assert sorted(r.Location_ID for r in t["Dim_Location"]) == list(range(1, len(t["Dim_Location"]) + 1))


def test_fact_count_law(spark, mid_dir):
    """Facts equal the sum over kept rows of the product of code-only match counts."""
    from blotter.plans.warehouse import fact_fanout_rows, fact_incidents, in_calendar_incidents

    facts = fact_incidents(spark, mid_dir).count()
    kept = in_calendar_incidents(spark, mid_dir).count()
    fan = fact_fanout_rows(spark, mid_dir).agg(F.sum(F.col("facts") - 1)).first()[0] or 0
    assert facts == kept + fan


def test_no_python_or_nested_loops_in_fact_plan(spark, small_dir):
    from blotter.plans.warehouse import fact_incidents

    plan = fact_incidents(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "NestedLoopJoin", "CartesianProduct"):
        assert bad not in plan
