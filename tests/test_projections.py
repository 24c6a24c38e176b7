"""Late reports are estimated from how older months filled up."""

import datetime as dt

import pytest

from blotter.plans.projections import completed_by_delay


def test_growth_of_older_months_is_carried_over(spark):
    """Four first reports of older months grew to six within a month, so December grows by half as well."""
    reports = [(9, 9), (9, 10), (10, 10), (10, 11)] + [(11, 11)] * 4 + [(0, 0), (1, 0)]
    found = completed_by_delay(spark.createDataFrame(reports, "month int, report_month int"), 2021, 2021).collect()
    rows = {r.month: tuple(r)[1:] for r in found}
    assert len(found) == len(rows) == 12
    growth = (1 + 1 + 2 + 2) / (1 + 1 + 1 + 1)
    assert rows[dt.date(2021, 12, 1)] == (4, pytest.approx(4 * growth), pytest.approx(1 / growth))
    assert rows[dt.date(2021, 11, 1)] == (2, 2.0, 1.0)
    # A report dated before its month counts as one without delay; a month without reports has no share.
    assert rows[dt.date(2021, 2, 1)] == (1, 1.0, 1.0)
    assert rows[dt.date(2021, 3, 1)] == (0, 0.0, None)
