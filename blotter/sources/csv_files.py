"""Write incident records as CSV files in the layout of delivered files, and read their records back.

Fields that hold a comma, a quote or a line break are quoted, all others stand bare.
Every file starts with the header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators.facts import sized_broadcast
from blotter.schema import DOUBLE_COLUMNS, LONG_COLUMNS, SOURCE_COLUMNS
from blotter.session import materialize
from blotter.sources.feed import HEADER_LINE, read_feed_files

# Codes that files write with leading zeros, up to so many digits.
PADDED_DIGITS = {"area": 2, "time_occ": 4, "rpt_dist_no": 4}
# Bits of monotonically_increasing_id that count rows within a partition.
_ROW_BITS = 33
# Lines searched together for records that go on over a line break.
BLOCK_LINES = 10_000


def integer_field(value: Column, digits: int = 0) -> Column:
    """Plain decimal; numbers that are not negative get leading zeros up to ``digits``."""
    text = value.cast("string")
    return F.when((value >= 0) & (F.length(text) < digits), F.lpad(text, digits, "0")).otherwise(text)


def decimal_field(value: Column) -> Column:
    """The shortest decimal without exponent that reads back as an equal double; null if not finite."""
    size = F.abs(value)
    text = size.cast("string")
    # No other decimal of up to 15 digits reads back as the same double, so this text is the shortest.
    short = (F.length(text) <= 16) & ~text.contains("E")
    # 15 to 17 digits tell doubles apart; the fewest that do so are taken.
    forms = [F.format_string(f"%.{n}e", size) for n in (14, 15, 16)]
    shortest = F.coalesce(*[F.when(f.try_cast("double") == size, f) for f in forms])
    digits = F.replace(F.substring_index(shortest, "e", 1), F.lit("."), F.lit(""))
    power = F.substring_index(shortest, "e", -1).try_cast("int")
    padded = F.concat(digits, F.repeat(F.lit("0"), power + 1 - F.length(digits)))
    plain = F.when(power < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)).otherwise(
        F.concat(F.substr(padded, F.lit(1), power + 1), F.lit("."), F.substr(padded, power + 2)))
    bare = F.regexp_replace(F.when(short, text).otherwise(plain), r"\.?0*$", "")
    return F.when(size < float("inf"), F.concat(F.when(value < 0, "-").otherwise(""), bare))


def text_field(value: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(value.rlike('[,"\r\n]'), quoted).otherwise(value)


def record_line(column=F.col) -> Column:
    """One incident as a CSV record of the 28 source fields; nulls are empty."""
    def field(name: str) -> Column:
        if name in LONG_COLUMNS:
            return integer_field(column(name), PADDED_DIGITS.get(name, 0))
        return decimal_field(column(name)) if name in DOUBLE_COLUMNS else text_field(column(name))

    return F.concat_ws(",", *[F.coalesce(field(name), F.lit("")) for name in SOURCE_COLUMNS])


def write_incident_files(incidents: DataFrame, path: str) -> None:
    """Replace the files at ``path`` by the incidents, one file per partition."""
    spark = incidents.sparkSession
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1)) == 0
    lines = incidents.select(record_line().alias("line")).select(
        F.when(first, F.concat(F.lit(HEADER_LINE + "\n"), "line")).otherwise(F.col("line")).alias("line"))
    # A file cut off by a row limit would lack the header.
    write = lambda rows: rows.write.mode("overwrite").option("lineSep", "\n").option("maxRecordsPerFile", 0).text(path)
    write(lines)
    if spark.read.text(path).isEmpty():
        write(spark.range(1).select(F.lit(HEADER_LINE).alias("line")))


def read_records(spark: SparkSession, path: str, block_lines: int = BLOCK_LINES) -> DataFrame:
    """(file_path, line): every record of the files at ``path`` as written, without headers.

    A record goes on over a line break while a quote is open.  Blocks of lines that
    neither hold such a quote nor start within one are returned as they are; only
    the lines of other blocks are moved to look for the records that go on.
    """
    odd = (F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))) % 2
    lines = read_feed_files(spark, path).withColumns({"odd": odd, "block": F.floor(F.col("line_no") / block_lines)})
    earlier_blocks = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    broken = materialize(
        lines.groupBy("file_path", "block").agg(F.sum("odd").alias("odds"))
        .withColumn("base", F.coalesce(F.sum("odds").over(earlier_blocks), F.lit(0)))
        .where("odds > 0 or base % 2 = 1").select("file_path", "block", "base"))
    broken = sized_broadcast(broken, broken.count())
    intact = lines.join(broken, ["file_path", "block"], "left_anti").where("line_no > 1").select("file_path", "line")

    earlier = Window.partitionBy("file_path", "block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    placed = lines.join(broken, ["file_path", "block"]).withColumn(
        "before", F.col("base") + F.coalesce(F.sum("odd").over(earlier), F.lit(0))).where("line_no > 1")
    whole = (F.col("odd") == 0) & (F.col("before") % 2 == 0)
    joined = (
        placed.where(~whole).groupBy("file_path", F.floor(F.col("before") / 2).alias("nth"))
        .agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("parts"))
        .select("file_path", F.array_join("parts.line", "\n").alias("line"))
    )
    return intact.unionByName(placed.where(whole).select("file_path", "line")).unionByName(joined)
