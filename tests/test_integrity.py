"""Integrity checks find planted faults; a correct build passes all 30."""

from pyspark.sql import functions as F

from blotter.operators.integrity import ForeignKey, integrity_report
from blotter.plans.audits import audit_warehouse
from blotter.plans.warehouse import build_warehouse
from incidents import incidents


def test_planted_faults(spark):
    dim = spark.createDataFrame([(1,), (2,), (2,), (None,)], "K long")
    fact = spark.createDataFrame([(1, 1), (2, 9), (3, None)], "F long, K long")
    report = integrity_report(
        {"D": dim, "T": fact}, {"D": "K", "T": "F"}, {"T": [ForeignKey("K", "D", "K")]}
    )
    got = {(r.table_name, r.column_name, r.check): (r.violations, r.passed) for r in report.collect()}
    assert got[("D", "K", "not_null")] == (1, False)
    assert got[("D", "K", "unique")] == (1, False)
    assert got[("T", "F", "not_null")] == (0, True)
    assert got[("T", "F", "unique")] == (0, True)
    assert got[("T", "K", "foreign")] == (1, False)


def test_correct_build_passes(spark):
    rows = [{"row_seq": s, "dr_no": 200000000 + s, "time_occ": 100 * (s % 25)} for s in range(1, 30)]
    report = audit_warehouse(build_warehouse(incidents(spark, rows))).collect()
    assert len(report) == 30
    assert all(r.passed for r in report), [r for r in report if not r.passed]
