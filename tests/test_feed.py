"""The CSV feed parser against a plain-Python statement of the same rules."""

import os

import pyarrow.parquet as pq
import pytest
from blotter.sources.feed import HEADER_LINE, classify_lines, file_summary, read_feed_files, typed_records
from feed_rules import classify


def _check(spark, lines_rows):
    lines = spark.createDataFrame(lines_rows, "file_name string, line_no long, line string")
    classified = classify_lines(lines)
    kinds = {(r.file_name, r.line_no): r._kind for r in classified.collect()}
    records = {(r.file_name, r.line_no): r.asDict() for r in typed_records(classified).collect()}
    for f, n, line in lines_rows:
        kind, rec = classify(line, n)
        assert kinds[(f, n)] == kind, (line, kind, kinds[(f, n)])
        if rec:
            got = records[(f, n)]
            assert {k: got[k] for k in rec} == rec
    return kinds


GOOD = ('191316224,10/01/2019 12:00:00 AM,10/01/2019 12:00:00 AM,1548,11,Kestrel Bay,1112,2,570,'
        '"EMBEZZLEMENT, RESIDENTIAL",0872 1103,0,M,H,102,SIDEWALK,,,IC,Under Investigation,570,,,,'
        '700    YORMONRID                        BL,,45.2021,12.1127')


def test_made_up_lines(spark):
    # Made-up feed lines covering each rule.
    rows = [
        ("f1.csv", 1, "﻿" + HEADER_LINE + "\r"),
        ("f1.csv", 2, GOOD),
        ("f1.csv", 3, GOOD + "\r"),
        ("f1.csv", 4, ""),
        ("f1.csv", 5, "\r"),
        ("f1.csv", 6, GOOD[:60]),
        ("f1.csv", 7, GOOD + ",extra"),
        ("f1.csv", 8, GOOD.replace('"EMBEZZLEMENT, RESIDENTIAL"', 'EMB"EZZ')),
        ("f1.csv", 9, GOOD.replace('"EMBEZZLEMENT, RESIDENTIAL"', '"unclosed')),
        ("f1.csv", 10, GOOD.replace(",1548,", ",15x8,")),
        ("f1.csv", 11, GOOD.replace(",45.2021,", ",-.5,")),
        ("f1.csv", 12, GOOD.replace(",45.2021,", ",4e5,")),
        ("f1.csv", 13, GOOD.replace('"EMBEZZLEMENT, RESIDENTIAL"', '"SAY ""HI"""')),
        ("f1.csv", 14, GOOD.replace(",1548,", ',"0915",')),
        ("f1.csv", 15, GOOD.replace(",1548,", ",99999999999999999999,")),
        ("f1.csv", 16, GOOD + "\r\r"),
        ("f1.csv", 17, HEADER_LINE),
        ("f2.csv", 1, GOOD),
        ("f2.csv", 2, "﻿" + GOOD),
    ]
    kinds = _check(spark, rows)
    assert kinds[("f1.csv", 1)] == "header"
    assert kinds[("f1.csv", 13)] == "good"
    assert kinds[("f1.csv", 15)] == "bad"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_feed_matches_rules(spark, data_root, folder):
    path = os.path.join(data_root, folder, "feed_lines.parquet")
    if not os.path.exists(path):
        pytest.skip("no feed table")
    rows = [(r["file_name"], r["line_no"], r["line"]) for r in pq.read_table(path).to_pylist()]
    _check(spark, rows)


def test_read_files_numbers_lines_across_splits(spark, scratch_dir):
    # Made-up files: one large enough to be read in many splits, with CRLF
    # endings, blank lines, a byte-order mark and no final newline.
    big = [HEADER_LINE] + [GOOD.replace("191316224", str(300000000 + i)) for i in range(3000)]
    big[17], big[900] = "", GOOD[:40]
    files = {
        "incidents_20200101_000001.csv": ("\ufeff" + "\r\n".join(big) + "\r\n").encode("utf-8"),
        "incidents_20200102_000002.csv": (GOOD + "\n\n" + GOOD).encode("utf-8"),
    }
    os.makedirs(f"{scratch_dir}/landing")
    for name, data in files.items():
        with open(f"{scratch_dir}/landing/{name}", "wb") as fh:
            fh.write(data)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        lines = read_feed_files(spark, f"{scratch_dir}/landing")
        got = {(r.file_name, r.line_no): r.line for r in lines.collect()}
        parts = lines.rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert parts > 1
    expected = {}
    for name, data in files.items():
        text = data.decode("utf-8").removeprefix("\ufeff")
        for n, line in enumerate(text.split("\n")[: text.count("\n") + (not text.endswith("\n"))], 1):
            expected[(name, n)] = line
    assert got == expected
    kinds = _check(spark, [(f, n, t) for (f, n), t in got.items()])
    assert kinds[("incidents_20200101_000001.csv", 1)] == "header"
    assert kinds[("incidents_20200101_000001.csv", 18)] == "blank"
    assert kinds[("incidents_20200101_000001.csv", 901)] == "bad"
    assert kinds[("incidents_20200102_000002.csv", 3)] == "good"
