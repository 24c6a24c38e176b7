"""Case status upkeep: the status-change log applied to current incidents.

The status log arrives separately from the incident feed and may repeat a
change (same ``update_id``).  The present status of an incident is its
latest non-void change (by ``changed_at``, then ``update_id``), or its
current record's status when it has none.  Status codes are compared and
published trimmed and upper-cased.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators.facts import sized_broadcast
from blotter.operators.upsert import INCOMING_COL, PART_COL, KeyedTable
from blotter.operators.versions import current_incidents, drop_repeat_deliveries, latest_per_key
from blotter.schema import INCIDENT_COLUMNS
from blotter.session import materialize, read_table
from blotter.sources.sinks import warehouse_dir

SETTING_ACTIONS = ("UPDATE", "REOPEN")
VOID = "VOID"

PRESENT_STATUS_COLUMNS = ("dr_no", "status", "status_desc", "status_changed_at", "updates")


def clean_status(c) -> F.Column:
    """Status code as compared: trimmed and upper-cased."""
    return F.upper(F.trim(c))


def distinct_updates(updates: DataFrame) -> DataFrame:
    """One row per ``update_id`` (repeat deliveries are whole-row copies)."""
    return drop_repeat_deliveries(updates, ["update_id"])


def update_summary(updates: DataFrame) -> DataFrame:
    """Per incident: change count and the winning status-setting change.

    One aggregate with partial (map-side) combine; ``max_by`` skips rows whose
    ordering is null, so only UPDATE and REOPEN changes with a status compete.
    """
    sets_status = F.col("action").isin(*SETTING_ACTIONS) & F.col("status").isNotNull()
    order = F.when(sets_status, F.struct("changed_at", "update_id"))
    return updates.groupBy("dr_no").agg(
        F.count(F.lit(1)).alias("updates"),
        F.max_by(F.struct("status", "status_desc", "changed_at"), order).alias("_win"),
    )


def present_status(current: DataFrame, updates: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Present status of each current incident given its distinct status changes.

    Columns of ``current`` named in ``also`` are carried along, so callers need not join them back.
    """
    summary = update_summary(updates)
    joined = current.select("dr_no", "status", "status_desc", *also).join(summary, "dr_no", "left")
    won = F.col("_win").isNotNull()
    return joined.select(
        "dr_no",
        clean_status(F.when(won, F.col("_win.status")).otherwise(F.col("status"))).alias("status"),
        F.when(won, F.col("_win.status_desc")).otherwise(F.col("status_desc")).alias("status_desc"),
        F.col("_win.changed_at").alias("status_changed_at"),
        F.coalesce(F.col("updates"), F.lit(0)).cast("long").alias("updates"),
        *also,
    )


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "incident_reports"), read_table(spark, data_dir, "status_updates")


def status_update_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status log with repeat deliveries removed."""
    return distinct_updates(read_table(spark, data_dir, "status_updates"))


def table_path(spark: SparkSession, name: str, data_dir: str) -> str:
    """Where the merged table ``name`` of one data folder lives: the same place in every run."""
    return f"{warehouse_dir(spark)}/{name}/{hashlib.md5(data_dir.rstrip('/').encode()).hexdigest()}"


def incident_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every incident delivery into the current-incidents table and read it back.

    The table stays below the session's warehouse folder.  The latest version
    wins, so running the merge again over the stored rows changes nothing.
    """
    incidents = read_table(spark, data_dir, "incident_reports").select(*INCIDENT_COLUMNS)
    table = KeyedTable(
        spark, table_path(spark, "current_incidents", data_dir), ["dr_no"], incidents.schema
    )
    table.merge(incidents, latest_stored)
    return _delivered_in(table.read(), incidents)


def status_update_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each incident's status after all status changes into the present-status table and read it back."""
    incidents, updates = _tables(spark, data_dir)
    present = present_status(current_incidents(incidents), distinct_updates(updates))
    table = KeyedTable(spark, table_path(spark, "present_status", data_dir), ["dr_no"], present.schema)
    table.merge(present, latest_merged)
    return _delivered_in(table.read(), incidents)


def _delivered_in(rows: DataFrame, incidents: DataFrame) -> DataFrame:
    """The rows of incidents that ``incidents`` holds; the stored table may know others from earlier deliveries.

    Only incident numbers are compared.  The rows themselves move only if very many are to be left out.
    """
    numbered = rows.where("dr_no is not null")
    others = materialize(numbered.select("dr_no").join(incidents.select("dr_no").hint("merge"), "dr_no", "left_anti"))
    count = others.count()
    return numbered.join(sized_broadcast(others, count), "dr_no", "left_anti").select(*rows.columns) if count else numbered


def latest_stored(rows: DataFrame) -> DataFrame:
    """The latest version of each incident among the rows of a merge."""
    return current_incidents(rows, within=(PART_COL,))


def latest_merged(rows: DataFrame) -> DataFrame:
    """One row per incident: the one just merged, else the stored one."""
    kept = F.max_by(F.struct(*PRESENT_STATUS_COLUMNS), INCOMING_COL)
    return rows.groupBy(PART_COL, "dr_no").agg(kept.alias("row")).select("row.*", PART_COL)


def voided_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents whose latest status change is a VOID, with the status it voided."""
    updates = distinct_updates(read_table(spark, data_dir, "status_updates"))
    w = Window.partitionBy("dr_no").orderBy("changed_at", "update_id")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    # Both window expressions share one ordering, so one sort serves them.
    ranked = updates.select(
        "dr_no", "update_id", "action", "changed_at",
        F.last(F.col("status"), ignorenulls=True).over(earlier).alias("_prior"),
        F.lead(F.lit(1)).over(w).isNull().alias("_is_last"),
    )
    return ranked.where(F.col("_is_last") & (F.col("action") == VOID)).select(
        "dr_no", "update_id", F.col("changed_at").alias("voided_at"),
        clean_status(F.col("_prior")).alias("prior_status"),
    )


def scd2_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 status history: one row per status version with its validity interval.

    Events are the incident's distinct deliveries and its status-setting
    changes, ordered by time, deliveries before changes, then their own id.
    Consecutive equal statuses merge into one version.
    """
    incidents, updates = _tables(spark, data_dir)
    reports = drop_repeat_deliveries(incidents, ["row_seq"]).select(
        "dr_no",
        F.col("received_at").alias("ts"),
        F.lit(0).alias("kind"),
        F.col("row_seq").alias("ord"),
        clean_status(F.col("status")).alias("status"),
        "status_desc",
    )
    known = incidents.select("dr_no").distinct()
    changes = (
        distinct_updates(updates)
        .where(F.col("action").isin(*SETTING_ACTIONS) & F.col("status").isNotNull())
        .join(known, "dr_no", "left_semi")
        .select(
            "dr_no",
            F.col("changed_at").alias("ts"),
            F.lit(1).alias("kind"),
            F.col("update_id").alias("ord"),
            clean_status(F.col("status")).alias("status"),
            "status_desc",
        )
    )
    events = reports.unionByName(changes)
    w = Window.partitionBy("dr_no").orderBy("ts", "kind", "ord")
    first = F.lag(F.lit(1)).over(w).isNull()
    marked = events.withColumn(
        "_starts", first | ~F.lag("status").over(w).eqNullSafe(F.col("status"))
    ).where(F.col("_starts"))
    v = Window.partitionBy("dr_no").orderBy("ts", "kind", "ord")
    return marked.select(
        "dr_no",
        F.row_number().over(v).cast("long").alias("version"),
        "status",
        "status_desc",
        F.col("ts").alias("valid_from"),
        F.lead("ts").over(v).alias("valid_to"),
        F.lead("ts").over(v).isNull().alias("is_current"),
    )


def status_update_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source system: how long after the report date status changes are recorded."""
    from blotter.functions import parse_incident_date

    incidents, updates = _tables(spark, data_dir)
    current = current_incidents(incidents).select(
        "dr_no", F.to_timestamp_ntz(parse_incident_date("date_rptd")).alias("_reported")
    ).where(F.col("_reported").isNotNull())
    lag = F.timestamp_diff("MICROSECOND", F.col("_reported"), F.col("changed_at")) / F.lit(
        86_400_000_000.0
    )
    joined = distinct_updates(updates).join(current, "dr_no").select(
        clean_status(F.col("source_system")).alias("source_system"), lag.alias("_lag")
    )
    return joined.groupBy("source_system").agg(
        F.count(F.lit(1)).alias("updates"),
        F.avg("_lag").alias("mean_lag_days"),
        F.count(F.when(F.col("_lag") < 0, True)).alias("early_updates"),
    )


def clerk_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status changes per clerk and calendar month."""
    updates = distinct_updates(read_table(spark, data_dir, "status_updates"))
    return (
        updates.where(F.col("clerk_id").isNotNull())
        .groupBy("clerk_id", F.trunc(F.to_date("changed_at"), "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("updates"),
            F.count_distinct("dr_no").alias("incidents"),
            F.count(F.when(F.col("action") == VOID, True)).alias("voids"),
        )
    )
