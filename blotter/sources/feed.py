"""Delivered CSV incident files, held as one row per text line.

A delivered file is comma-separated with double-quoted fields and the 28
source headers on line 1.  Deliveries are dirty: some files lack the
header or start it with a byte-order mark, some end lines with a carriage
return, and some lines are blank, cut short, carry an extra field or a
stray quote.  Every line is classified as ``blank``, ``header``, ``good``
or ``bad``; good lines become typed records and bad lines go to
quarantine, never both.

Classification and parsing are plain column expressions (one validating
regex, one tokenizing regex, a higher-order unquote), so they run in the
JVM on each partition with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators.facts import sized_broadcast
from blotter.schema import DOUBLE_COLUMNS, LONG_COLUMNS, SOURCE_COLUMNS, SOURCE_HEADERS
from blotter.session import materialize

HEADER_LINE = ",".join(SOURCE_HEADERS)

# One CSV field: wholly quoted (a doubled quote inside stands for one) or
# free of quotes and commas.  Possessive quantifiers keep matching linear.
_TEXT_FIELD = r'(?:"(?:[^"]|"")*+"|[^",]*+)'
# Numeric fields: empty, or an integer / decimal, optionally wholly quoted.
_INTEGER = r"-?[0-9]++"
_DECIMAL = r"-?(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)"


def _numeric_field(number: str) -> str:
    return r'(?:"' + number + r'"|""|(?:' + number + r")?+)"


def _field_pattern(name: str) -> str:
    if name in LONG_COLUMNS:
        return _numeric_field(_INTEGER)
    if name in DOUBLE_COLUMNS:
        return _numeric_field(_DECIMAL)
    return _TEXT_FIELD


# A good record in one pattern: exactly 28 well-formed fields, each numeric
# field empty or a number.  Matching it is the only per-line test of the
# common path, so filters on the line kind stay cheap when pushed down.
RECORD_PATTERN = "^" + ",".join(_field_pattern(n) for n in SOURCE_COLUMNS) + r"\z"
# Fields are extracted from "," + line so that every match consumes a comma.
FIELD_PATTERN = r",(" + _TEXT_FIELD + r")"
# Integers this long may not fit a long; only such lines get a typed check.
LONG_DIGIT_RUN = r"[0-9]{19}"


def clean_line(line: Column, line_no: Column) -> Column:
    """The line without one trailing carriage return and, on line 1, a leading byte-order mark."""
    no_cr = F.regexp_replace(line, r"\r\z", "")
    return F.when(line_no == 1, F.regexp_replace(no_cr, r"^\x{FEFF}", "")).otherwise(no_cr)


def split_fields(text: Column) -> Column:
    """Array of field values of a well-formed line, unquoted; empty values become null."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"')
        inner = F.replace(F.substr(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
        value = F.when(quoted, inner).otherwise(f)
        return F.when(value == "", F.lit(None).cast("string")).otherwise(value)

    return F.transform(raw, unquote)


def _longs_fit(text: Column) -> Column:
    """Every integer field of a record-shaped line fits a long."""
    fields = split_fields(text)
    ok = F.lit(True)
    for i, name in enumerate(SOURCE_COLUMNS):
        if name in LONG_COLUMNS:
            v = F.get(fields, F.lit(i))
            ok = ok & (v.isNull() | v.try_cast("long").isNotNull())
    return ok


def read_feed_files(spark: SparkSession, path: str, max_broadcast_splits: int = 2_000_000) -> DataFrame:
    """Delivered CSV files under ``path`` as feed lines: file_path, file_name, line_no (from 1), line.

    Files are read as text split only at "\\n", so a carriage return stays on
    its line for ``clean_line`` to drop.  Large files are split across tasks,
    and lines are numbered without moving them: within a split, a line's
    number is its position in the task's read order; each split is offset
    by the line counts of the file's earlier splits, taken from a table of
    one row per split (small, and broadcast only when its measured size
    allows).  The files are read once and the lines stored with their split:
    a second read might cut the files elsewhere, as splits depend on the
    number of cores.
    """
    raw = materialize(
        spark.read.option("lineSep", "\n")
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_block_start").alias("_block"),
            # Rows of one split are read in file order by one task, so these
            # ids are consecutive within a split.
            F.monotonically_increasing_id().alias("_pos"),
            F.col("value").alias("line"),
        )
    )
    splits = raw.groupBy("file_path", "_block").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_lines")
    )
    earlier = Window.partitionBy("file_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = materialize(
        splits.select(
            "file_path", "_block", "_first",
            F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"),
        )
    )
    offsets = sized_broadcast(offsets, offsets.count(), max_broadcast_splits)
    return raw.join(offsets, ["file_path", "_block"]).select(
        "file_path",
        "file_name",
        (F.col("_before") + F.col("_pos") - F.col("_first") + F.lit(1)).alias("line_no"),
        "line",
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``_text`` (the cleaned line) and ``_kind`` (blank, header, good, bad) to feed lines."""
    text = F.col("_text")
    good = text.rlike(RECORD_PATTERN) & (~text.rlike(LONG_DIGIT_RUN) | _longs_fit(text))
    kind = (
        F.when(text == "", F.lit("blank"))
        .when(text == HEADER_LINE, F.lit("header"))
        .when(good, F.lit("good"))
        .otherwise(F.lit("bad"))
    )
    return lines.withColumn("_text", clean_line(F.col("line"), F.col("line_no"))).withColumn(
        "_kind", kind
    )


def typed_records(classified: DataFrame) -> DataFrame:
    """Good lines as typed records: file_name, line_no and the 28 fields under incident names."""
    good = classified.where(F.col("_kind") == "good").withColumn(
        "_fields", split_fields(F.col("_text"))
    )
    values = []
    for i, name in enumerate(SOURCE_COLUMNS):
        v = F.get(F.col("_fields"), F.lit(i))
        if name in LONG_COLUMNS:
            v = v.try_cast("long")
        elif name in DOUBLE_COLUMNS:
            v = v.try_cast("double")
        values.append(v.alias(name))
    return good.select(*_file_columns(good), "line_no", *values)


def _file_columns(lines: DataFrame) -> list[str]:
    """What tells files apart: the name, and the path where lines were read from disk."""
    return [c for c in ("file_path", "file_name") if c in lines.columns]


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Lines that are neither blank, header nor a good record, exactly as stored."""
    return classified.where(F.col("_kind") == "bad").select(*_file_columns(classified), "line_no", "line")


def file_summary(classified: DataFrame) -> DataFrame:
    """Per file: lines, whether line 1 is the header, blank lines, good and bad records."""
    kind = F.col("_kind")
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(
            F.max(F.when(F.col("line_no") == 1, F.col("_text") == HEADER_LINE)), F.lit(False)
        ).alias("has_header"),
        F.count(F.when(kind == "blank", True)).alias("blank_lines"),
        F.count(F.when(kind == "good", True)).alias("good_records"),
        F.count(F.when(kind == "bad", True)).alias("bad_records"),
    )


def input_order(records: DataFrame, order_col: str = "_ord") -> DataFrame:
    """Number records in (file_name, file_path, line_no) order as a long ``order_col``.

    Each file gets a base offset: the running total of the line counts of
    the files before it.  The per-file table has one row per delivered file,
    so its single ordered window stays small; records then join it by file
    (broadcast if its measured size allows) and add their line number.
    """
    keys = _file_columns(records)
    files = records.groupBy(*keys).agg(F.max("line_no").alias("_lines"))
    before = Window.orderBy(*reversed(keys)).rowsBetween(Window.unboundedPreceding, -1)
    bases = materialize(
        files.select(*keys, F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_base"))
    )
    return records.join(sized_broadcast(bases, bases.count()), keys).withColumn(
        order_col, F.col("_base") + F.col("line_no")
    ).drop("_base")
