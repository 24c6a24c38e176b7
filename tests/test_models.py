"""Models on made-up incidents: held-out accuracy and recovered cluster centres."""

import datetime as dt
import random

import pytest

from blotter.plans.models import closure_model, hotspot_clusters
from incidents import incidents, write_tables

STATUS_SCHEMA = ("update_id long, dr_no long, action string, status string, status_desc string, "
                 "changed_at timestamp_ntz, source_system string, clerk_id string, remark string")


def test_closure_model_learns_a_clear_rule(spark, scratch_dir):
    # Made-up incidents: offence code 510 always ends in an arrest, 330 never.
    rng = random.Random(7)
    rows = []
    for s in range(1, 1201):
        code = rng.choice([510, 330])
        rows.append({"row_seq": s, "dr_no": 300000000 + s, "crm_cd": code, "area": rng.randint(1, 5),
                     "status": "AA" if code == 510 else "IC"})
    folder = write_tables(
        spark, f"{scratch_dir}/model",
        incident_reports=incidents(spark, rows),
        status_updates=spark.createDataFrame([], STATUS_SCHEMA),
    )
    metrics = {r.metric: r.value for r in closure_model(spark, folder).collect()}
    assert metrics["test_rows"] > 100
    assert metrics["accuracy"] > 0.98
    assert metrics["area_under_roc"] > 0.98


def test_hotspots_find_separated_blobs(spark, scratch_dir):
    # Made-up coordinates: three tight blobs in one area, plus 0,0 points to ignore.
    rng = random.Random(3)
    centres = [(45.0, 12.0), (45.5, 12.5), (44.5, 12.9)]
    rows, s = [], 0
    for lat, lon in centres:
        for _ in range(60):
            s += 1
            rows.append({"row_seq": s, "dr_no": 400000000 + s, "area": 3,
                         "lat": lat + rng.uniform(-0.01, 0.01), "lon": lon + rng.uniform(-0.01, 0.01)})
    for _ in range(20):
        s += 1
        rows.append({"row_seq": s, "dr_no": 400000000 + s, "area": 3, "lat": 0.0, "lon": 0.0})
    folder = write_tables(spark, f"{scratch_dir}/hot", incident_reports=incidents(spark, rows))
    found = hotspot_clusters(spark, folder, k=3).collect()
    assert sum(r.incidents for r in found) == 180
    for lat, lon in centres:
        nearest = min(found, key=lambda r: (r.center_lat - lat) ** 2 + (r.center_lon - lon) ** 2)
        assert abs(nearest.center_lat - lat) < 0.01 and abs(nearest.center_lon - lon) < 0.01
        assert nearest.incidents == 60
