"""DataFrame helpers shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.session import scratch_path

SALTS = 16


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Cuts the lineage: whatever executor is lost later, the rows are read again
    from shared storage instead of being computed again.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def look_up(
    rows: DataFrame, table: DataFrame, keys: list[str], spread: Column, how: str = "inner"
) -> DataFrame:
    """Join many rows to a narrow table holding at most one row per key.

    A key that a large share of the rows have is dealt over several tasks: each
    row draws one of a fixed number of salts from ``spread`` and the table's rows
    are repeated once for every salt.
    """
    salted = rows.withColumn("_salt", F.pmod(F.hash(spread), F.lit(SALTS)))
    copies = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(copies, [*keys, "_salt"], how).drop("_salt")


def shared_array(spark: SparkSession, values):
    """Broadcast a numpy array whose length is fixed by a parameter, never by the data."""
    return spark.sparkContext.broadcast(values)
