"""Keyed merges: any batching and order gives the same table; re-applying changes nothing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blotter.operators.upsert import KeyedTable
from blotter.operators.versions import current_incidents
from incidents import incidents


def _rows():
    out = []
    for s in range(1, 31):
        out.append({"row_seq": s, "dr_no": 200000000 + s % 7, "status": f"S{s}",
                    "received_at": dt.datetime(2021, 1, 1 + s % 5, 10, 0)})
    out.append(dict(out[3]))  # an exact repeat delivery
    return out


def _merge_all(spark, path, batches):
    schema = incidents(spark, [{}]).schema
    table = KeyedTable(spark, path, ["dr_no"], schema, buckets=4)
    for b in batches:
        table.merge(incidents(spark, b), current_incidents)
    return sorted(tuple(r) for r in table.read().collect())


def test_batches_and_order_do_not_matter(spark, scratch_dir):
    rows = _rows()
    whole = _merge_all(spark, f"{scratch_dir}/a", [rows])
    forward = _merge_all(spark, f"{scratch_dir}/b", [rows[i:i + 7] for i in range(0, len(rows), 7)])
    backward = _merge_all(spark, f"{scratch_dir}/c", [rows[i:i + 5] for i in range(0, len(rows), 5)][::-1])
    again = _merge_all(spark, f"{scratch_dir}/d", [rows, rows[:10], rows])
    expected = sorted(tuple(r) for r in current_incidents(incidents(spark, rows)).collect())
    assert whole == forward == backward == again == expected
    assert len(whole) == 7


def test_touched_partitions_are_pruned_in_the_scan(spark, scratch_dir):
    from pyspark.sql import types as T

    from blotter.operators.upsert import PART_COL

    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("day", T.StringType())])
    table = KeyedTable(spark, f"{scratch_dir}/days", ["k"], schema, partition_by=lambda: F.col("day"))
    stored = spark.createDataFrame(
        [(1, "2021-01-01"), (2, "2021-01-02"), (3, "2021-01-03"), (4, None)], schema
    )
    table.overwrite_partitions(stored.withColumn(PART_COL, table.partition_value()))
    touched = spark.createDataFrame([("2021-01-02",), (None,)], f"{PART_COL} string")

    read = table.read_partitions(touched)
    scan = read._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in scan and "2021-01-02" in scan
    # The partition of a null value is read back as well, so a merge never drops its rows.
    assert sorted(r["k"] for r in read.collect()) == [2, 4]


def test_merges_keep_null_partitions_above_and_below_the_listing_bound(spark, scratch_dir):
    from blotter.operators.upsert import INCOMING_COL

    def newest(rows):
        return rows.groupBy("k").agg(F.max_by(F.struct("k", "day"), INCOMING_COL).alias("r")).select("r.*")

    results = []
    for bound in (0, 100):
        first = spark.createDataFrame([(1, "a"), (2, None), (3, "b"), (4, None)], "k long, day string")
        table = KeyedTable(spark, f"{scratch_dir}/bound{bound}", ["k"], first.schema,
                           partition_by=lambda: F.col("day"), max_listed=bound)
        table.merge(first, newest)
        table.merge(spark.createDataFrame([(5, None), (3, "b")], first.schema), newest)
        results.append(sorted((r.k, r.day) for r in table.read().collect()))
    assert results[0] == results[1] == [(1, "a"), (2, None), (3, "b"), (4, None), (5, None)]


@pytest.mark.parametrize("step", ["rows", "record"])
def test_a_stop_while_merging_loses_nothing(spark, scratch_dir, monkeypatch, step):
    """Stops after the new rows are written, or halfway through the commit record; then the batch comes again."""
    def newest(rows):
        return rows.groupBy("k").agg(F.max("v").alias("v"))

    def stored():
        return sorted(tuple(r) for r in table.read().collect())

    batches = [spark.createDataFrame(rows, "k long, v long") for rows in ([(1, 1), (2, 1), (3, 1)], [(1, 2)], [(2, 3), (4, 3)])]
    table = KeyedTable(spark, f"{scratch_dir}/stopped-{step}", ["k"], batches[0].schema, buckets=2)
    table.merge(batches[0], newest)
    table.merge(batches[1], newest)
    before = stored()
    assert before == [(1, 2), (2, 1), (3, 1)]

    def stop(record, commit):
        if step == "record":
            # What a stopped job leaves: the older record is gone and the new one has no end marker.
            record.limit(0).write.mode("overwrite").option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(table._record_path(commit))
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(table, "_commit", stop)
        with pytest.raises(RuntimeError):
            table.merge(batches[2], newest)
    assert stored() == before
    for _ in range(2):
        table.merge(batches[2], newest)
        assert stored() == [(1, 2), (2, 3), (3, 1), (4, 3)]


def test_merged_rows_move_once(spark, scratch_dir, monkeypatch):
    """Rows are dealt out by partition, resolved there and written, without a checkpoint in between."""
    from blotter.operators import upsert
    from blotter.plans.status import latest_stored

    def no_checkpoint(df):
        raise AssertionError("a merge stored its rows twice")

    monkeypatch.setattr(upsert, "materialize", no_checkpoint)
    rows = incidents(spark, _rows())
    table = KeyedTable(spark, f"{scratch_dir}/once", ["dr_no"], rows.schema, buckets=4)
    for _ in range(2):
        table.merge(rows, latest_stored)
    assert sorted(map(tuple, table.read().collect())) == sorted(map(tuple, current_incidents(rows).collect()))
    dealt = rows.withColumn(upsert.PART_COL, table.partition_value()).repartition(upsert.PART_COL)
    assert latest_stored(dealt)._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_small_merges_are_written_by_many_tasks(spark, scratch_dir):
    from blotter.plans.status import latest_stored

    rows = incidents(spark, [{"dr_no": i, "row_seq": i} for i in range(200)])
    table = KeyedTable(spark, f"{scratch_dir}/spread", ["dr_no"], rows.schema, buckets=64)
    table.merge(rows, latest_stored)
    tasks = {path.rsplit("/", 1)[1].split("-")[1] for path in table.read().inputFiles()}
    assert len(tasks) > 4
