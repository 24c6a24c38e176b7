"""Interleave document sources so that every stretch of the mix meets target weights.

Each source's documents are shuffled by hash and cut into blocks of equal size.
A source with weight w may place its k-th block no earlier than slot (k-1)/w and
no later than slot k/w.  Among the blocks released so far, each slot takes the
one with the earliest deadline.  Up to any slot, a source is then less than one
block away from its weight.  The schedule repeats after a fixed number of slots,
so it is worked out once for the sources, whatever the number of documents.

Once a source has run out, the others go on in their own proportions; no document
is dropped or repeated.

Odd input: null is a source like any other; a source whose weight is missing, null
or not positive gets one block per period; repeated rows each take a place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.frames import stored
from blotter.session import read_table

BLOCK_ROWS = 64
# Slots after which the schedule repeats; weights count to the nearest such fraction.
PERIOD = 10_000
# Documents of one source that are numbered in one go.
ROWS_PER_BUCKET = 5_000
# Where no weights are given, a source weighs its number of documents to this power.
SIZE_POWER = 0.5


def weights_by_size(docs: DataFrame, power: float = SIZE_POWER) -> DataFrame:
    """(source, weight): larger sources weigh more, but less than in proportion."""
    return docs.groupBy("source").agg(F.pow(F.count("*").cast("double"), F.lit(power)).alias("weight"))


def _earliest_deadline_first(units: Column) -> Column:
    """Which source has each slot of one period; source i has units[i] of the slots."""
    period = F.aggregate(units, F.lit(0), lambda a, u: a + u)

    def place(state: Column, slot: Column) -> Column:
        deadlines = F.transform(
            state["done"],
            lambda done, i: F.when(
                F.floor(done * state["period"] / F.get(state["units"], i)) <= slot,
                F.struct(F.ceil((done + 1) * state["period"] / F.get(state["units"], i)).alias("deadline"),
                         i.alias("source"))))
        chosen = F.array_min(deadlines)["source"]
        return F.struct(
            state["units"].alias("units"), state["period"].alias("period"),
            F.transform(state["done"], lambda done, i: done + F.when(i == chosen, 1).otherwise(0)).alias("done"),
            F.concat(state["slots"], F.array(chosen)).alias("slots"))

    start = F.struct(units.alias("units"), period.alias("period"), F.transform(units, lambda u: u * 0).alias("done"),
                     F.array().cast("array<int>").alias("slots"))
    return F.aggregate(F.sequence(F.lit(0), period - 1), start, place, lambda s: s["slots"])


def schedule(weights: DataFrame, period: int = PERIOD) -> DataFrame:
    """(source_key, slots, period): the slots of one period that each source takes, in order."""
    positive = F.when(F.col("weight") > 0, F.col("weight"))
    total = weights.select(F.sum(positive).alias("total"))
    units = F.greatest(F.lit(1), F.round(period * F.coalesce(positive, F.lit(0)) / F.coalesce("total", F.lit(1)))).cast("int")
    sources = (
        weights.crossJoin(F.broadcast(total)).groupBy(F.xxhash64("source").alias("key")).agg(F.max(units).alias("units"))
        .agg(F.array_sort(F.collect_list(F.struct("key", "units"))).alias("sources"))
        .where(F.size("sources") > 0)
    )
    slots = _earliest_deadline_first(F.col("sources.units"))
    return (
        sources.select("sources", slots.alias("slots"))
        .select("sources", F.size("slots").alias("period"), F.posexplode("slots").alias("slot", "i"))
        .select(F.get("sources", F.col("i"))["key"].alias("source_key"), "slot", "period")
        .groupBy("source_key", "period").agg(F.array_sort(F.collect_list("slot")).alias("slots"))
    )


def mixed(docs: DataFrame, weights: DataFrame | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(row, source_block, slot): every document with its block and the block's place in the mix.

    ``row`` holds the document's columns.  Sorting by ``slot`` gives the mix;
    slots of sources that have run out stay unused.
    """
    plan = schedule(weights_by_size(docs) if weights is None else weights.select("source", "weight"))
    largest = docs.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    buckets = -(-largest // ROWS_PER_BUCKET) or 1
    drawn = F.xxhash64("doc_id", F.lit("mix"))
    keyed = docs.select(F.xxhash64("source").alias("source_key"), F.pmod(drawn, F.lit(buckets)).alias("bucket"),
                        drawn.alias("drawn"), F.struct("*").alias("row"))
    before = Window.partitionBy("source_key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    places = stored(
        keyed.groupBy("source_key", "bucket").count()
        .withColumn("first", F.coalesce(F.sum("count").over(before), F.lit(0)))
        .select("source_key", "bucket", "first"),
        "mix-places",
    )
    within = Window.partitionBy("source_key", "bucket").orderBy("drawn")
    block = F.floor((F.col("first") + F.col("nth") - 1) / block_rows)
    turns = F.size("slots")
    return (
        keyed.withColumn("nth", F.row_number().over(within)).join(places, ["source_key", "bucket"])
        .join(F.broadcast(plan), "source_key")  # one row a source, one number a slot of the period
        .select("row", "slots", "period", block.alias("source_block"))
        .select("row", "source_block",
                (F.floor(F.col("source_block") / turns) * F.col("period")
                 + F.get("slots", (F.col("source_block") % turns).cast("int"))).alias("slot"))
    )


def in_mixed_order(docs: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """The documents, all columns, written out in the order of the mix."""
    placed = mixed(docs, weights)
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartitionByRange(partitions, "slot").sortWithinPartitions("slot").select("row.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's source, block and slot in the mix."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mixed(docs).select("row.doc_id", "row.source", "source_block", "slot")
