"""Keyed Parquet tables updated by merge (upsert) without rewriting the whole table.

Rows live in partition folders: hash buckets of the key by default, or any
column the caller derives (an arrival day, a bucket of a parent key).  A
merge reads only the partitions its batch touches, resolves each key from
the stored rows plus the batch, checkpoints the result and writes just those
partitions.  Resolution is a pure function of the rows seen (for example,
latest version wins), so re-applying a batch, or applying batches in another
order, leaves the same table.

Every partition has two slots.  A merge fills the slot that readers do not use
and then writes a commit record, which names the slot in use of every partition.
Records alternate between two folders in the same way, and one counts only once it
is complete.  A job that stops at any point thus leaves the table as it was after
the last complete merge, and the table never takes more than twice its size.
One job at a time may merge into a table.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.session import materialize, shuffle_partitions

PART_COL = "_part"
SLOT_COL = "_slot"
INCOMING_COL = "_incoming"
RECORD_SCHEMA = f"commit long, {PART_COL} string, {SLOT_COL} int"
# Above this many touched partitions a merge joins against them instead of listing them;
# both ways read the same rows, those of the null partition included.
MAX_LISTED_PARTITIONS = 100_000


def bucket_of(key_cols: list[str], buckets: int) -> Column:
    """Stable bucket number of a key (Spark's murmur3 ``hash``)."""
    return F.pmod(F.hash(*[F.col(c) for c in key_cols]), F.lit(buckets)).cast("int")


def dealt_by(rows: DataFrame, column: str) -> DataFrame:
    """Deal ``rows`` out by a column to as many tasks as the session names.

    Without the number, Spark puts partitions together until a task reads tens of
    megabytes, and a few tasks would write all folders of a narrow table.
    """
    return rows.repartition(shuffle_partitions(rows.sparkSession), column)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True if a Spark job has written the folder ``path`` to its end."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def _named(names: list[str | None]) -> Column:
    """Whether a row's partition is one of ``names``."""
    named = F.col(PART_COL).isin([name for name in names if name is not None])
    return F.col(PART_COL).isNull() | named if None in names else named


def _in_free_slot(rows: DataFrame, slots: DataFrame) -> DataFrame:
    """Add the slot that the row's partition does not use now."""
    used = slots.select(F.col(PART_COL).alias("_name"), F.col(SLOT_COL).alias("_used"))
    free = F.coalesce(1 - F.col("_used"), F.lit(0)).alias(SLOT_COL)
    return rows.join(used, F.col(PART_COL).eqNullSafe(F.col("_name")), "left").select(*rows.columns, free)


class KeyedTable:
    """A Parquet table holding one resolved row per key, stored in partitions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: list[str],
        schema: T.StructType,
        buckets: int = 64,
        partition_by: Callable[[], Column] | None = None,
        max_listed: int = MAX_LISTED_PARTITIONS,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self.schema = schema
        self.buckets = buckets
        self.max_listed = max_listed
        self._partition_by = partition_by or (lambda: bucket_of(self.key, self.buckets))

    def partition_value(self) -> Column:
        return self._partition_by().cast("string")

    def _record_path(self, commit: int) -> str:
        return f"{self.path}/record{commit % 2}"

    def _complete_records(self) -> list[str]:
        return [path for path in map(self._record_path, (0, 1)) if is_complete(self.spark, path)]

    def exists(self) -> bool:
        return bool(self._complete_records())

    def _last_commit(self) -> tuple[int, int, DataFrame | None]:
        """The last commit's number, how many partitions it names, and their slots (None before the first)."""
        paths = self._complete_records()
        if not paths:
            return 0, 0, None
        record = self.spark.read.schema(RECORD_SCHEMA).parquet
        commit, size = max(map(tuple, record(*paths).groupBy("commit").count().collect()), default=(0, 0))
        # Only this record's folder is read from here on: the next commit replaces the other one.
        return commit, size, record(self._record_path(commit)).drop("commit") if commit else None

    def read(self, with_partition: bool = False, only: list[str | None] | None = None) -> DataFrame:
        """The stored rows, of the partitions ``only`` if given (empty before the first write)."""
        cols = self.schema.fieldNames() + ([PART_COL] if with_partition else [])
        _, size, slots = self._last_commit()
        if not size:
            empty = self.spark.createDataFrame([], self.schema)
            return empty.withColumn(PART_COL, self.partition_value()).select(*cols)
        folders = T.StructType([*self.schema, T.StructField(PART_COL, T.StringType()), T.StructField(SLOT_COL, T.IntegerType())])
        rows = self.spark.read.schema(folders).parquet(f"{self.path}/rows")
        if size > self.max_listed:
            used = materialize(slots).select(F.col(PART_COL).alias("_name"), F.col(SLOT_COL).alias("_used"))
            in_use = F.col(PART_COL).eqNullSafe(F.col("_name")) & (F.col(SLOT_COL) == F.col("_used"))
            rows = rows if only is None else rows.where(_named(only))
            return rows.join(used, in_use, "left_semi").select(*cols)
        listed = (slots if only is None else slots.where(_named(only))).collect()
        first, second = (_named([r[PART_COL] for r in listed if r[SLOT_COL] == slot]) for slot in (0, 1))
        return rows.where(((F.col(SLOT_COL) == 0) & first) | ((F.col(SLOT_COL) == 1) & second)).select(*cols)

    def read_partitions(self, touched: DataFrame) -> DataFrame:
        """Stored rows of the partitions listed in ``touched`` (one ``_part`` column).

        The touched values are partition names, so their number is bounded by
        the partitioning (buckets, arrival days), not by the data; listing them
        on the driver turns them into a static partition filter and the scan
        reads only those folders.  A join against ``touched`` would not prune:
        dynamic pruning needs a selective filter on the small side.
        """
        if touched.count() > self.max_listed:
            stored = self.read(with_partition=True)
            names = touched.select(F.col(PART_COL).alias("_name"))
            return stored.join(names, F.col(PART_COL).eqNullSafe(F.col("_name")), "left_semi")
        return self.read(with_partition=True, only=[row[0] for row in touched.distinct().collect()])

    def _listed(self, names: DataFrame) -> DataFrame:
        """Distinct partition names, computed once for reuse by later reads.

        Within the listing bound they become a local table (free to reuse);
        beyond it they are materialized like any other intermediate.
        """
        if names.count() > self.max_listed:
            return materialize(names)
        return self.spark.createDataFrame(names.collect(), names.schema)

    def overwrite_partitions(self, rows: DataFrame, touched: DataFrame | None = None) -> DataFrame:
        """Replace the partitions present in ``rows`` (which carries ``_part``) with them.

        With their names in ``touched`` (one ``_part`` column, each once) the rows go
        straight to their files, even if they come from this table: its readers use
        the other slot.  Without, they are checkpointed first to find the names.
        Returns the stored rows of these partitions.
        """
        rows = rows.select(*self.schema.fieldNames(), PART_COL)
        if touched is None:
            rows = materialize(rows)
            touched = self._listed(rows.select(PART_COL).distinct())
        commit, _, slots = self._last_commit()
        if slots is None:
            placed, record = rows.withColumn(SLOT_COL, F.lit(0)), touched.withColumn(SLOT_COL, F.lit(0))
        else:
            placed = _in_free_slot(rows, slots)
            untouched = slots.join(
                touched.select(F.col(PART_COL).alias("_name")), F.col(PART_COL).eqNullSafe(F.col("_name")), "left_anti")
            record = untouched.unionByName(_in_free_slot(touched, slots))
        (
            dealt_by(placed, PART_COL)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(SLOT_COL, PART_COL)
            .parquet(f"{self.path}/rows")
        )
        self._commit(record, commit + 1)
        return self.read_partitions(touched)

    def _commit(self, record: DataFrame, commit: int) -> None:
        """Make readers use the slots in ``record``, one row per partition, from now on."""
        (
            record.select(F.lit(commit).cast("long").alias("commit"), PART_COL, SLOT_COL).coalesce(1)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .parquet(self._record_path(commit))
        )

    def merge(self, batch: DataFrame, resolve: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Merge ``batch``: ``resolve`` maps stored-plus-new rows to one row per key.

        Rows reach ``resolve`` with an ``INCOMING_COL`` flag (true for batch
        rows) for resolutions where the batch wins, and with their partition in
        ``_part``.  They are dealt out by partition, so a resolution that groups by
        ``_part`` and the key moves no row again.  Returns the distinct partitions
        touched (a small DataFrame).
        """
        return self.merge_rows(batch, resolve)[0]

    def merge_rows(
        self, batch: DataFrame, resolve: Callable[[DataFrame], DataFrame]
    ) -> tuple[DataFrame, DataFrame]:
        """``merge``, also returning every row now stored in the touched partitions."""
        cols = self.schema.fieldNames()
        incoming = batch.select(*cols).withColumn(PART_COL, self.partition_value())
        touched = self._listed(incoming.select(PART_COL).distinct())
        stored = self.read_partitions(touched).withColumn(INCOMING_COL, F.lit(False))
        combined = stored.unionByName(incoming.withColumn(INCOMING_COL, F.lit(True)))
        resolved = resolve(dealt_by(combined, PART_COL))
        if PART_COL not in resolved.columns:
            resolved = resolved.withColumn(PART_COL, self.partition_value())
        written = self.overwrite_partitions(resolved, touched)
        return touched, written
