"""Approximate queries stay within their stated error of exact answers."""

from pyspark.sql import functions as F

from blotter.functions import street_name
from blotter.plans.reports import approx_distinct_streets, approx_lag_quantiles, report_lag_stats


def test_distinct_streets_within_five_percent(spark, mid_dir):
    exact = (
        spark.read.parquet(f"{mid_dir}/incident_reports.parquet")
        .select("area", street_name("location").alias("s"))
        .where("s IS NOT NULL AND s <> ''")
        .groupBy("area").agg(F.count_distinct("s").alias("n"))
    )
    got = approx_distinct_streets(spark, mid_dir).join(exact, "area").collect()
    assert got
    for r in got:
        assert abs(r.distinct_streets - r.n) <= 0.05 * r.n


def test_lag_quantiles_within_one_percent_rank(spark, mid_dir):
    from blotter.operators.versions import current_incidents
    from blotter.plans.reports import _report_lag

    lags = (
        current_incidents(spark.read.parquet(f"{mid_dir}/incident_reports.parquet"))
        .select("part_1_2", _report_lag().alias("lag")).where("lag IS NOT NULL")
    )
    by_part = {}
    for r in lags.collect():
        by_part.setdefault(r.part_1_2, []).append(r.lag)
    for r in approx_lag_quantiles(spark, mid_dir).collect():
        values = sorted(by_part[r.part_1_2])
        n = len(values)
        assert r.incidents == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i for i, x in enumerate(values) if x == v]
            assert ranks, v
            target = q * n
            assert min(abs(i - target) for i in ranks) <= 0.01 * n + 1
