"""Incremental warehouse refresh: process only records received since the last run.

State lives in one folder: the extracted dimension members, the kept
(in-calendar) rows and the facts, each written under ``run_id=K``, and a
run log holding each committed run's high mark of ``received_at``.  A run:

1. takes the records received after the last committed high mark;
2. appends dimension members not seen before, numbered after the existing
   ones in order of first appearance (existing ids never change);
3. builds the facts of its kept rows against all members, plus the facts
   that members new to a code-only dimension add to earlier kept rows with
   that code (combinations holding at least one new member);
4. numbers its facts after every existing fact, in input order;
5. writes its folders, then commits by appending its run-log entry, which
   also records the last ``Fact_ID`` so the next run never scans the facts.

A run that stops before committing is redone from the same mark; its
folders are overwritten, so nothing is duplicated.  Readers only see runs
up to the last committed one.  Because delivery sequence numbers grow with
arrival time, numbering members run by run gives the same ids as numbering
all records at once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.operators.dimensions import DimensionSpec, first_seen_members
from blotter.operators.facts import attach_key, sized_broadcast
from blotter.operators.numbering import Bucketing, bucketing_for, sequential_ids
from blotter.plans.warehouse import CODE_ONLY, EXTRACTED, FACT_COLUMNS, FACT_ORDER, in_calendar, stage
from blotter.session import materialize, shuffle_partitions

RUN_COL = "run_id"
KEPT_COLUMNS = (
    "_ord", "DR_NO", "Date_Rptd_ID", "Date_Occ_ID", "Time_ID", "Area_ID", "Victim_ID",
    "Location_ID", "premis_cd", "weapon_used_cd", "status", "crm_cd",
)


def _has_runs(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and any(
        st.getPath().getName().startswith(RUN_COL + "=") for st in fs.listStatus(hpath)
    )


class IncrementalWarehouse:
    """The incremental state folder of one warehouse."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _last_entry(self):
        """The run-log row of the last committed run (the log holds one row per run)."""
        path = self._path("runs")
        if not _has_runs(self.spark, path):
            return None
        return self.spark.read.parquet(path).orderBy(F.col(RUN_COL).desc()).first()

    def last_run(self) -> int:
        """The id of the last committed run; 0 before the first."""
        row = self._last_entry()
        return 0 if row is None else int(row[RUN_COL])

    def _received_after(self, incidents: DataFrame, run: int) -> DataFrame:
        """The rows that arrived after a run's high mark.

        The mark never becomes a Python datetime, which would shift it where the
        machine's time zone is not the session's.
        """
        if not run:
            return incidents
        log = self.spark.read.parquet(self._path("runs")).where(F.col(RUN_COL) == run)
        if isinstance(incidents.schema["received_at"].dataType, T.TimestampType):
            micros = log.select(F.unix_micros("high_mark")).first()[0]
            return incidents.where(F.col("received_at") > F.timestamp_micros(F.lit(micros)))
        text = log.select(F.col("high_mark").cast("string")).first()[0]
        return incidents.where(F.col("received_at") > F.lit(text).cast("timestamp_ntz"))

    def _committed(self, name: str, schema: T.StructType | None, upto: int) -> DataFrame | None:
        path = self._path(name)
        if upto == 0 or not _has_runs(self.spark, path):
            return None
        return self.spark.read.parquet(path).where(F.col(RUN_COL) <= upto).drop(RUN_COL)

    def members(self, spec: DimensionSpec, upto: int | None = None) -> DataFrame | None:
        upto = self.last_run() if upto is None else upto
        return self._committed(f"dims/{spec.table}", None, upto)

    def facts(self, upto: int | None = None) -> DataFrame:
        upto = self.last_run() if upto is None else upto
        df = self._committed("facts", None, upto)
        if df is None:
            schema = ", ".join(f"{c} bigint" for c in FACT_COLUMNS)
            return self.spark.createDataFrame([], schema)
        return df.select(*FACT_COLUMNS)

    def _write(self, name: str, run: int, df: DataFrame, key: str) -> tuple[int, int]:
        """Write one run's rows; returns how many they are and their highest ``key`` (0 without rows).

        Both are taken while the rows are written, so that nothing is read back to measure it.
        """
        written = Observation()
        measured = df.observe(written, F.count(F.lit(1)).alias("rows"), F.max(key).alias("last"))
        measured.write.mode("overwrite").parquet(self._path(name, f"{RUN_COL}={run}"))
        return written.get["rows"], written.get["last"] or 0

    def _written(self, name: str, run: int) -> DataFrame:
        return self.spark.read.parquet(self._path(name, f"{RUN_COL}={run}"))

    def refresh(self, incidents: DataFrame) -> int:
        """Run one refresh over ``incidents``; returns the committed run id (unchanged if nothing new)."""
        spark = self.spark
        last = self.last_run()
        run = last + 1
        staged = materialize(stage(self._received_after(incidents, last), also=("received_at",)))
        if staged.isEmpty():
            return last
        bucketing = bucketing_for(staged, "_ord", min_buckets=shuffle_partitions(spark))

        members, new_members, old_max, new_sizes = {}, {}, {}, {}
        first_seen = first_seen_members(staged, list(EXTRACTED))
        for spec in EXTRACTED:
            existing = self.members(spec, last)
            old_max[spec.table] = 0 if existing is None else (
                existing.agg(F.max(spec.key)).first()[0] or 0
            )
            added = self._new_members(first_seen[spec.table], spec, existing, old_max[spec.table], bucketing)
            new_sizes[spec.table], _ = self._write(f"dims/{spec.table}", run, added, spec.key)
            added = self._written(f"dims/{spec.table}", run)
            new_members[spec.table] = added
            members[spec.table] = added if existing is None else existing.unionByName(added)

        # Members are numbered without gaps, so the highest earlier id counts the earlier ones.
        sizes = {name: old_max[name] + new_sizes[name] for name in members}
        kept = in_calendar(staged)
        for spec in (s for s in EXTRACTED if s not in CODE_ONLY):
            kept = attach_key(kept, members[spec.table], spec, sizes[spec.table])
        self._write("kept", run, kept.select(*KEPT_COLUMNS), "_ord")
        kept = self._written("kept", run)

        facts = self._attach_codes(kept, members, sizes)
        earlier = self._committed("kept", None, last)
        # Earlier rows gain facts only from members new to a code-only
        # dimension; without any, the earlier kept rows are not read at all.
        new_codes = {spec.table: new_sizes[spec.table] for spec in CODE_ONLY}
        if earlier is not None and any(new_codes.values()):
            late = self._late_fanout(earlier, members, new_members, new_codes, old_max, sizes)
            facts = materialize(facts.unionByName(late))
            # Facts added to earlier rows lie outside the new rows' range.
            bucketing = bucketing_for(facts, "_ord", min_buckets=shuffle_partitions(spark))
        previous = self._last_entry()
        fact_offset = 0 if previous is None else (previous["last_fact_id"] or 0)
        numbered = sequential_ids(facts, list(FACT_ORDER), "Fact_ID", bucketing)
        numbered = numbered.withColumn("Fact_ID", F.col("Fact_ID") + F.lit(fact_offset))
        _, highest = self._write("facts", run, numbered.select(*FACT_COLUMNS), "Fact_ID")
        last_fact_id = highest or fact_offset

        commit = staged.agg(F.max("received_at").alias("high_mark")).withColumn(
            "last_fact_id", F.lit(last_fact_id).cast("long"))
        commit.write.mode("overwrite").parquet(self._path("runs", f"{RUN_COL}={run}"))
        return run

    @staticmethod
    def _new_members(seen: DataFrame, spec: DimensionSpec, existing: DataFrame | None,
                     offset: int, bucketing: Bucketing) -> DataFrame:
        """Members in ``seen`` not in ``existing``, numbered after ``offset`` by first appearance."""
        if existing is not None:
            cond = reduce(lambda a, b: a & b, [seen[n].eqNullSafe(existing[n]) for n in spec.names])
            seen = seen.join(existing, cond, "left_anti")
        numbered = sequential_ids(seen, ["_first"], spec.key, bucketing)
        return numbered.select(*spec.names, (F.col(spec.key) + F.lit(offset)).alias(spec.key), "_first")

    @staticmethod
    def _attach_codes(rows: DataFrame, members: dict[str, DataFrame], sizes: dict[str, int]) -> DataFrame:
        for spec in CODE_ONLY:
            rows = attach_key(rows, members[spec.table].drop("_first"), spec, sizes[spec.table])
        return rows.select("_ord", *[c for c in FACT_COLUMNS if c != "Fact_ID"])

    def _late_fanout(self, earlier: DataFrame, members, new_members, new_codes, old_max, sizes) -> DataFrame:
        """Facts that new code-only members add to earlier kept rows."""
        # Flag rows whose code gained a member; repeated rows stay repeated.
        flagged, flags = earlier, []
        for i, spec in enumerate(CODE_ONLY):
            code = spec.match_columns[0]
            name = dict(zip(spec.attributes, spec.names))[code]
            codes = (
                new_members[spec.table].select(F.col(name).alias(f"_code{i}")).distinct()
                .withColumn(f"_hit{i}", F.lit(True))
            )
            codes = sized_broadcast(codes, new_codes[spec.table])
            flagged = flagged.join(
                codes, flagged[code].eqNullSafe(codes[f"_code{i}"]), "left"
            ).drop(f"_code{i}")
            flags.append(F.col(f"_hit{i}").isNotNull())
        affected = flagged.where(reduce(lambda a, b: a | b, flags)).select(*KEPT_COLUMNS)
        combos = self._attach_codes(affected, members, sizes)
        has_new = reduce(
            lambda a, b: a | b,
            [F.col(spec.key) > F.lit(old_max[spec.table]) for spec in CODE_ONLY],
        )
        return combos.where(has_new)


def refresh(spark: SparkSession, incidents: DataFrame, root: str) -> DataFrame:
    """One refresh run of the warehouse kept in ``root``; returns the fact table after it."""
    wh = IncrementalWarehouse(spark, root)
    wh.refresh(incidents)
    return wh.facts()
