"""Area/day delivery counts: repeats across batches count once, restarts do not double count."""

import datetime as dt
import os

from pyspark.sql import functions as F

from blotter.streaming import jobs
from incidents import incidents


def _land(spark, landing, rows):
    df = incidents(spark, rows).withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))
    df.coalesce(1).write.mode("append").parquet(landing)


def test_counts_survive_repeats_and_restarts(spark, scratch_dir):
    landing, root, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/state", f"{scratch_dir}/ckpt"
    day1, day2 = dt.datetime(2021, 6, 1, 8, 0), dt.datetime(2021, 6, 2, 8, 0)
    first = [
        {"row_seq": 1, "dr_no": 1, "area": 3, "received_at": day1},
        {"row_seq": 2, "dr_no": 1, "area": 3, "received_at": day1},  # a re-send of incident 1
        {"row_seq": 3, "dr_no": 2, "area": 4, "received_at": day1},
    ]
    second = [
        {"row_seq": 1, "dr_no": 1, "area": 3, "received_at": day1},  # exact repeat, later batch
        {"row_seq": 4, "dr_no": 5, "area": 3, "received_at": day2},
    ]
    third = [{"row_seq": 5, "dr_no": 5, "area": 3, "received_at": day2}]

    for rows in (first, second, third):
        _land(spark, landing, rows)
        # Each arrival starts the query again from its checkpoint, as after a stop.
        jobs.start_area_day_counts(spark, landing, root, ckpt).awaitTermination()
    # A restart with nothing new changes nothing.
    jobs.start_area_day_counts(spark, landing, root, ckpt).awaitTermination()

    got = sorted(tuple(r) for r in jobs.read_area_day_counts(spark, root).collect())
    assert got == [
        (3, dt.date(2021, 6, 1), 2, 1),
        (3, dt.date(2021, 6, 2), 2, 1),
        (4, dt.date(2021, 6, 1), 1, 1),
    ]


def _batches(checkpoint):
    return len([name for name in os.listdir(f"{checkpoint}/commits") if name.isdigit()])


def test_all_waiting_feed_files_are_one_batch(spark, scratch_dir):
    landing, records, bad, ckpt = (f"{scratch_dir}/{name}" for name in ("landing", "records", "quarantine", "ckpt"))
    for n in range(5):
        lines = [(f"{n}.csv", 1, "made up"), (f"{n}.csv", 2, "," * 27)]
        spark.createDataFrame(lines, jobs.FEED_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    jobs.start_feed_ingest(spark, landing, records, bad, ckpt).awaitTermination()
    assert _batches(ckpt) == 1
    assert jobs.read_batches(spark, records).count() == jobs.read_batches(spark, bad).count() == 5


def test_all_waiting_status_changes_are_merged_once(spark, scratch_dir):
    landing, root, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/state", f"{scratch_dir}/ckpt"
    jobs.load_current_incidents(spark, incidents(spark, [{"dr_no": 1}, {"dr_no": 2}]), root)
    for n in (3, 1, 2):
        change = (n, 1, "UPDATE", f"S{n}", None, dt.datetime(2021, 1, n), "RMS", None, None)
        spark.createDataFrame([change, change], jobs.STATUS_UPDATE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    jobs.start_status_upsert(spark, landing, root, ckpt).awaitTermination()
    assert _batches(ckpt) == 1
    assert sorted((r.dr_no, r.status, r.updates) for r in jobs.read_present_status(spark, root).collect()) == [(1, "S3", 3), (2, "AA", 0)]
