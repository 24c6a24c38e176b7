"""Which rows are connected by links, directly or through others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.session import materialize

SALTS = 16


def spread_join(rows: DataFrame, table: DataFrame, key: str, spread: Column) -> DataFrame:
    """Join many rows to a table with one row per ``key``, each key's rows dealt over several tasks by ``spread``."""
    salted = rows.withColumn("_salt", F.pmod(F.hash(spread), F.lit(SALTS)))
    copies = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(copies, [key, "_salt"]).drop("_salt")


def _all_stars(edges: DataFrame) -> bool:
    """Whether every upper end has one edge only and is no lower end itself."""
    ends = F.array(
        F.struct(F.col("low").alias("end"), F.lit(0).alias("upper")), F.struct(F.col("high").alias("end"), F.lit(1).alias("upper")))
    counted = edges.select(F.inline(ends)).groupBy("end").agg(F.sum("upper").alias("upper"), F.count(F.lit(1)).alias("edges"))
    return counted.where("upper > 0 and edges > 1").isEmpty()


def _to_smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Move the upper neighbours of every end to its smallest neighbour, if that is smaller than itself."""
    nearest = edges.select(F.inline(F.array(
        F.struct("low", F.col("low").alias("near")), F.struct(F.col("high").alias("low"), F.col("low").alias("near")),
    ))).groupBy("low").agg(F.min("near").alias("near"))
    return spread_join(edges, nearest, "low", F.col("high")).select(F.col("near").alias("low"), "high").distinct()


def _to_smallest_below(edges: DataFrame) -> DataFrame:
    """Move every end and its lower neighbours to the smallest of these."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("root"))
    moved = F.inline(F.array(
        F.struct(F.col("root").alias("low"), "high"), F.struct(F.col("root").alias("low"), F.col("low").alias("high"))))
    return spread_join(edges, smallest, "high", F.col("low")).select(moved).where("low != high").distinct()


def connected(links: DataFrame) -> DataFrame:
    """(member, root) for all ends of the links (a, b): the smallest end that each is connected to.

    Edges are moved to smaller ends until each group is a star around its smallest
    one, so no group is ever gathered in one place, and long chains shorten quickly.
    """
    ends = (F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
    edges = materialize(links.where("a != b").select(*ends).distinct())
    while not _all_stars(edges):
        edges = materialize(_to_smallest_below(_to_smallest_neighbour(edges)))
    roots = edges.select(F.col("low").alias("member"), F.col("low").alias("root")).distinct()
    return roots.unionByName(edges.select(F.col("high").alias("member"), F.col("low").alias("root")))
