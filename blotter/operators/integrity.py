"""Key audits for warehouse tables, returned as DataFrames of outcomes.

Spark does not enforce keys on Parquet tables, so primary and foreign keys
are checked by jobs instead: every check runs, and each produces one row
``(table_name, column_name, check, violations, passed)``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.facts import BROADCAST_MAX_MEMBERS

OUTCOME_COLUMNS = ("table_name", "column_name", "check", "violations", "passed")


@dataclass(frozen=True)
class ForeignKey:
    column: str  # column of the referencing table
    table: str  # referenced table
    key: str  # referenced key column


def _outcome(df: DataFrame, table: str, column: str, check: str, violations) -> DataFrame:
    return df.agg(violations.cast("long").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.lit(check).alias("check"), "violations",
    )


def not_null_check(df: DataFrame, table: str, key: str) -> DataFrame:
    """Rows whose key is null."""
    return _outcome(df, table, key, "not_null", F.count(F.when(F.col(key).isNull(), True)))


def unique_check(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values held by more than one row (nulls are left to the not-null check)."""
    repeated = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return _outcome(repeated, table, key, "unique", F.count(F.when(F.col("_n") > 1, True)))


def foreign_key_checks(
    table: str,
    df: DataFrame,
    keys: list[ForeignKey],
    referenced: dict[str, DataFrame],
    referenced_rows: dict[str, int] | None = None,
) -> DataFrame:
    """Rows whose non-null foreign key is absent from the referenced key; nulls pass.

    All foreign keys are checked in one pass over ``df``: each referenced key
    set is joined on (broadcast when its measured size allows) and a single
    aggregate counts the misses per column.
    """
    referenced_rows = referenced_rows or {}
    flagged = df
    counts = []
    for i, fk in enumerate(keys):
        present = f"_present_{i}"
        key_set = referenced[fk.table].select(F.col(fk.key).alias(f"_ref_{i}")).distinct()
        key_set = key_set.withColumn(present, F.lit(True))
        if referenced_rows.get(fk.table, BROADCAST_MAX_MEMBERS + 1) <= BROADCAST_MAX_MEMBERS:
            key_set = F.broadcast(key_set)
        flagged = flagged.join(key_set, flagged[fk.column] == key_set[f"_ref_{i}"], "left")
        missing = F.col(fk.column).isNotNull() & F.col(present).isNull()
        counts.append(F.count(F.when(missing, True)).cast("long").alias(f"_v{i}"))
    totals = flagged.agg(*counts)
    rows = [
        F.struct(
            F.lit(table).alias("table_name"), F.lit(fk.column).alias("column_name"),
            F.lit("foreign").alias("check"), F.col(f"_v{i}").alias("violations"),
        )
        for i, fk in enumerate(keys)
    ]
    return totals.select(F.inline(F.array(*rows)))


def integrity_report(
    tables: dict[str, DataFrame],
    primary_keys: dict[str, str],
    foreign_keys: dict[str, list[ForeignKey]],
    table_rows: dict[str, int] | None = None,
) -> DataFrame:
    """Not-null and unique checks of every primary key plus every foreign key check."""
    parts = []
    for table, key in primary_keys.items():
        parts.append(not_null_check(tables[table], table, key))
        parts.append(unique_check(tables[table], table, key))
    for table, fks in foreign_keys.items():
        parts.append(foreign_key_checks(table, tables[table], fks, tables, table_rows))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("passed", F.col("violations") == 0).select(*OUTCOME_COLUMNS)
