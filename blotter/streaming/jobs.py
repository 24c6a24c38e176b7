"""Structured Streaming jobs for data that keeps arriving.

All three jobs read a file source, so progress (which files each
micro-batch took) is recorded in the query's checkpoint folder and a
restarted query resumes after the last committed batch.  Their sinks are
``foreachBatch`` functions that are idempotent under replay: a batch that
was written but not committed before a stop is simply written again and
leaves the same result.

* Feed ingest: each landing file holds one delivered CSV file's lines; the
  file source never splits a file across micro-batches, so every delivered
  file is parsed whole.  Good records and quarantined lines are appended
  to tables in folders named by batch id, which a replay overwrites.
* Status upsert: distinct status changes are merged into a change log
  keyed by ``update_id`` and partitioned by buckets of ``dr_no``; the
  present status of every incident in a touched bucket is then recomputed
  from its whole log, so a late-arriving older change never overrides a
  newer one.
* Area/day counts: distinct deliveries are kept in a table partitioned by
  arrival day (exact repeats share their arrival time, hence their day), so
  repeats are dropped across batches and each batch rewrites only the days
  it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from blotter.operators.upsert import INCOMING_COL, PART_COL, KeyedTable, bucket_of, dealt_by
from blotter.operators.versions import latest_per_key
from blotter.plans.status import PRESENT_STATUS_COLUMNS, latest_stored, present_status
from blotter.schema import INCIDENT_SCHEMA
from blotter.session import materialize
from blotter.sources.feed import classify_lines, quarantined_lines, typed_records

FEED_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])

STATUS_UPDATE_SCHEMA = T.StructType([
    T.StructField("update_id", T.LongType(), True),
    T.StructField("dr_no", T.LongType(), True),
    T.StructField("action", T.StringType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("status_desc", T.StringType(), True),
    T.StructField("changed_at", T.TimestampNTZType(), True),
    T.StructField("source_system", T.StringType(), True),
    T.StructField("clerk_id", T.StringType(), True),
    T.StructField("remark", T.StringType(), True),
])

INCIDENT_NTZ_SCHEMA = T.StructType(
    [f if f.name != "received_at" else T.StructField("received_at", T.TimestampNTZType(), True)
     for f in INCIDENT_SCHEMA.fields]
)

# Buckets of dr_no shared by the current-incidents table, the status-change
# log and the present-status table, so one incident's rows share a bucket.
STATUS_BUCKETS = 32


def _file_stream(spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int | None):
    """Arriving files; a batch takes all that wait, or at most ``files_per_batch``.

    Every batch has a fixed cost, and merges rewrite what they touch: many small
    batches take far longer than one large one over the same files.
    """
    stream = spark.readStream.schema(schema)
    return (stream.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else stream).parquet(landing)


def _run(query_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# ---------------------------------------------------------------- feed ingest


def feed_batch_writer(records_path: str, quarantine_path: str):
    """foreachBatch sink: parse one batch of whole files into records and quarantine."""

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = materialize(classify_lines(batch))
        folder = f"batch_id={batch_id}"
        typed_records(classified).write.mode("overwrite").parquet(f"{records_path}/{folder}")
        quarantined_lines(classified).write.mode("overwrite").parquet(f"{quarantine_path}/{folder}")

    return write


def start_feed_ingest(
    spark: SparkSession,
    landing: str,
    records_path: str,
    quarantine_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start (or resume) the streaming feed ingest over landing files of feed lines."""
    lines = _file_stream(spark, landing, FEED_LINE_SCHEMA, files_per_batch)
    writer = lines.writeStream.foreachBatch(feed_batch_writer(records_path, quarantine_path))
    return _run(writer, checkpoint, available_now)


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Rows appended by batch-id folders, without the folder column."""
    return spark.read.parquet(path).drop("batch_id")


# -------------------------------------------------------------- status upsert


def _incident_bucket():
    return bucket_of(["dr_no"], STATUS_BUCKETS)


def _arrival_day():
    return F.date_format("day", "yyyy-MM-dd")


def _arrival_month():
    return F.date_format("day", "yyyy-MM")


def _status_tables(spark: SparkSession, root: str):
    by_incident = _incident_bucket
    current = KeyedTable(spark, f"{root}/current_incidents", ["dr_no"], INCIDENT_NTZ_SCHEMA,
                         partition_by=by_incident)
    log = KeyedTable(spark, f"{root}/status_log", ["update_id"], STATUS_UPDATE_SCHEMA,
                     partition_by=by_incident)
    status_schema = T.StructType([
        T.StructField("dr_no", T.LongType()), T.StructField("status", T.StringType()),
        T.StructField("status_desc", T.StringType()),
        T.StructField("status_changed_at", T.TimestampNTZType()),
        T.StructField("updates", T.LongType()),
    ])
    status = KeyedTable(spark, f"{root}/present_status", ["dr_no"], status_schema,
                        partition_by=by_incident)
    return current, log, status


def load_current_incidents(spark: SparkSession, incidents: DataFrame, root: str) -> None:
    """Merge incident deliveries into the current-incidents table and refresh present status."""
    current, log, status = _status_tables(spark, root)
    touched = current.merge(incidents.select(*INCIDENT_NTZ_SCHEMA.fieldNames()), latest_stored)
    _refresh_status(current, log, status, touched)


def _refresh_status(current: KeyedTable, log: KeyedTable, status: KeyedTable, touched: DataFrame,
                    changes: DataFrame | None = None):
    """Recompute present status in the touched buckets (``changes``: their whole log, if at hand)."""
    incidents = current.read_partitions(touched)
    changes = log.read_partitions(touched) if changes is None else changes
    fresh = present_status(incidents, changes).withColumn(PART_COL, status.partition_value())
    status.overwrite_partitions(fresh.select(*PRESENT_STATUS_COLUMNS, PART_COL), touched)


def _distinct_changes(rows: DataFrame) -> DataFrame:
    return rows.dropDuplicates([PART_COL, "update_id"])


def status_batch_writer(root: str):
    """foreachBatch sink: merge one batch of status changes and refresh touched incidents."""

    def write(batch: DataFrame, batch_id: int) -> None:
        current, log, status = _status_tables(batch.sparkSession, root)
        # Changes of incidents not (yet) delivered stay in the log; present
        # status is computed per current incident, so they are ignored there.
        touched, changes = log.merge_rows(batch, _distinct_changes)
        _refresh_status(current, log, status, touched, changes)

    return write


def start_status_upsert(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start (or resume) merging arriving status changes into present incident status."""
    changes = _file_stream(spark, landing, STATUS_UPDATE_SCHEMA, files_per_batch)
    writer = changes.writeStream.foreachBatch(status_batch_writer(root))
    return _run(writer, checkpoint, available_now)


def read_present_status(spark: SparkSession, root: str) -> DataFrame:
    return _status_tables(spark, root)[2].read()


# ----------------------------------------------------------- area/day counts

DELIVERY_SCHEMA = T.StructType([
    T.StructField("row_seq", T.LongType()), T.StructField("area", T.LongType()),
    T.StructField("day", T.DateType()), T.StructField("dr_no", T.LongType()),
])
COUNT_SCHEMA = T.StructType([
    T.StructField("area", T.LongType()), T.StructField("day", T.DateType()),
    T.StructField("rows", T.LongType()), T.StructField("incidents", T.LongType()),
])


def _count_tables(spark: SparkSession, root: str):
    by_day = _arrival_day
    seen = KeyedTable(spark, f"{root}/deliveries", ["row_seq"], DELIVERY_SCHEMA, partition_by=by_day)
    # The counts table is small (areas times days): month folders keep it in few files.
    counts = KeyedTable(spark, f"{root}/area_day_counts", ["area", "day"], COUNT_SCHEMA,
                        partition_by=_arrival_month)
    return seen, counts


def _distinct_deliveries(rows: DataFrame) -> DataFrame:
    return rows.dropDuplicates([PART_COL, "row_seq"])


def _prefer_fresh(rows: DataFrame) -> DataFrame:
    """Recounted days replace their stored counts; other stored days stay."""
    return latest_per_key(rows, [PART_COL, "area", "day"], [F.col(INCOMING_COL).desc()])


def area_day_batch_writer(root: str):
    """foreachBatch sink: add distinct deliveries and recount the touched days."""

    def write(batch: DataFrame, batch_id: int) -> None:
        seen, counts = _count_tables(batch.sparkSession, root)
        rows = batch.select("row_seq", "area", F.to_date("received_at").alias("day"), "dr_no")
        # The merge hands back every distinct delivery of the touched days.
        _, deliveries = seen.merge_rows(rows, _distinct_deliveries)
        recounted = (
            dealt_by(deliveries, "day")
            .groupBy("area", "day")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("dr_no").alias("incidents"))
        )
        counts.merge(recounted, _prefer_fresh)

    return write


def start_area_day_counts(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start (or resume) counting distinct deliveries per area and arrival day."""
    deliveries = _file_stream(spark, landing, INCIDENT_NTZ_SCHEMA, files_per_batch)
    writer = deliveries.writeStream.foreachBatch(area_day_batch_writer(root))
    return _run(writer, checkpoint, available_now)


def read_area_day_counts(spark: SparkSession, root: str) -> DataFrame:
    return _count_tables(spark, root)[1].read()
