"""Incidents written as CSV files and read back.  All values are made up."""

import os
from decimal import Decimal

from pyspark.sql import functions as F

from blotter.schema import SOURCE_COLUMNS
from blotter.sources.csv_files import decimal_field, read_records, write_incident_files
from blotter.sources.feed import HEADER_LINE, classify_lines, typed_records
from incidents import incidents


def test_decimals_are_short_plain_and_exact(spark):
    values = {
        45.2: "45.2", -0.5: "-0.5", 12.0: "12", 0.0: "0", -0.0: "0", 1e-7: "0.0000001", 1.5e10: "15000000000", 2.0 ** -44: None,
        0.1 + 0.2: "0.30000000000000004", -118.2437: "-118.2437", 100.0: "100", float("nan"): "", float("inf"): "", 123456789.125: "123456789.125"}
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", F.coalesce(decimal_field(F.col("v")), F.lit("")).alias("text")).collect()
    for value, text in rows:
        if text:
            assert float(text) == value and "e" not in text.lower()
    assert [r.text for r in rows if values.get(r.v, "") is not None] == [t for t in values.values() if t is not None]


def test_decimals_of_any_length_are_the_shortest(spark):
    values = [0.001, 0.00099, 9999999.0, 1e7, 0.1234567890123, 0.12345678901234, 12.3456789012345, 12.34567890123456, -118.24370000000001, 1e-300]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", decimal_field(F.col("v")).alias("text")).collect()
    assert [r.text for r in rows] == [f"{Decimal(repr(v)).normalize():f}" for v in values]
    usual = spark.createDataFrame([(45.114,), (None,)], "v double").select(decimal_field(F.col("v")).alias("text"))
    assert [r.text for r in usual.collect()] == ["45.114", None]


def test_files_give_back_every_incident(spark, tmp_path):
    path = str(tmp_path / "export")
    rows = [
        {"dr_no": 1, "area": 7, "time_occ": 5, "rpt_dist_no": 12345, "location": ' 1 "A", ST ', "cross_street": None},
        {"dr_no": 2, "location": 'two\nlines, "quoted"\n\nand more', "cross_street": "a\rb", "area": -3},
        {"dr_no": 3, "location": "\n", "cross_street": '"\n"', "lat": float("nan"), "lon": None},
        {"dr_no": 4, "location": "", "lat": -0.25, "lon": 1e-5}]
    write_incident_files(incidents(spark, rows).repartition(3), path)
    write_incident_files(incidents(spark, rows).repartition(2), path)
    for name in os.listdir(path):
        if name.startswith("part-"):
            with open(os.path.join(path, name), encoding="utf-8", newline="") as file:
                assert file.readline() == HEADER_LINE + "\n"
    lines = read_records(spark, path).select(F.lit("f").alias("file_name"), F.lit(2).cast("long").alias("line_no"), "line")
    assert any(r.line.startswith('1,03/02/2020 12:00:00 AM,03/01/2020 12:00:00 AM,0005,07,Glenrock,12345,1,510,') for r in lines.collect())
    back = {r.dr_no: r for r in typed_records(classify_lines(lines)).collect()}
    given = {r.dr_no: r for r in incidents(spark, rows).collect()}
    assert len(back) == lines.count() == 4
    for number, row in given.items():
        for column in SOURCE_COLUMNS:
            value = row[column]
            assert back[number][column] == (None if value == "" or value != value else value), (number, column)


def test_records_go_on_over_any_number_of_blocks(spark, tmp_path):
    path = str(tmp_path / "export")
    broken = {3: "a\nb", 4: '"\n\n\n\n\n"', 9: "\n"}
    rows = [{"dr_no": n, "location": broken.get(n, "ELM")} for n in range(1, 13)]
    write_incident_files(incidents(spark, rows).coalesce(1), path)
    want = sorted(r.line for r in read_records(spark, path).collect())
    assert len(want) == 12 and sum("\n" in line for line in want) == 3
    for block_lines in (1, 2, 3):
        assert sorted(r.line for r in read_records(spark, path, block_lines).collect()) == want


def test_records_without_line_breaks_are_not_moved(spark, tmp_path):
    path = str(tmp_path / "export")
    write_incident_files(incidents(spark, [{"dr_no": n} for n in range(1, 5)]), path)
    records = read_records(spark, path)
    assert records.count() == 4
    records.collect()
    plan = records._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "Window" not in plan


def test_no_incidents_leave_a_header(spark, tmp_path):
    path = str(tmp_path / "export")
    write_incident_files(incidents(spark, []), path)
    assert read_records(spark, path).count() == 0
    assert [r.value for r in spark.read.text(path).collect()] == [HEADER_LINE]
