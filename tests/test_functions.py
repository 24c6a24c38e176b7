"""Boundary cases of the cleaning expressions, on rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blotter.functions import (
    age_band,
    calendar_day_key,
    calendar_day_key_of_text,
    clock_label,
    day_part,
    hhmm_hour,
    hhmm_minute,
    parse_incident_timestamp,
    street_name,
    three_band_day_part,
    time_key,
)


def _one_col(spark, values, type_):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_age_bands(spark):
    ages = [None, -1, 0, 17, 18, 29, 30, 41, 44, 45, 59, 60, 74, 75, 120]
    want = ["Nieznany", "0-17", "0-17", "0-17", "18-29", "18-29", "30-40", "30-40", "30-40",
            "40-59", "40-59", "60-74", "60-74", "75+", "75+"]
    rows = _one_col(spark, ages, "long").select(age_band("v")).collect()
    assert [r[0] for r in rows] == want


@pytest.mark.parametrize(
    "address, street",
    [
        ("300 N  CEDAR    AV", "CEDAR AV"),
        ("300    CEDAR    AV", "CEDAR AV"),
        ("CEDAR    AV", "CEDAR AV"),
        ("500    9TH    ST", "9TH ST"),
        ("100 MAIN ST", "IN ST"),
        ("7TH    ST", "ST"),
        (" 100 N OAK", "100 N OAK"),
        ("1200", ""),
        ("1200 W  PINE ST", "PINE ST"),
        ("45 Émile   Zola  AV", "Émile Zola AV"),
        (None, None),
    ],
)
def test_street_name(spark, address, street):
    got = _one_col(spark, [address], "string").select(street_name("v")).first()[0]
    assert got == street


def test_day_parts(spark):
    hours = [5, 6, 11, 12, 17, 18, None]
    rows = _one_col(spark, hours, "long").select(day_part("v"), three_band_day_part("v")).collect()
    assert [r[0] for r in rows] == ["Noc", "Poranek", "Poranek", "Popołudnie", "Popołudnie", "Wieczór", None]
    assert [r[1] for r in rows] == ["Noc", "Poranek", "Poranek", "Popołudnie", "Popołudnie", "Popołudnie", None]


def test_hhmm_parts(spark):
    rows = _one_col(spark, [2130, 2400, 1260, None], "long").select(
        hhmm_hour("v"), hhmm_minute("v")
    ).collect()
    assert [tuple(r) for r in rows] == [(21, 30), (24, 0), (12, 60), (None, None)]


def test_clock_labels_and_keys(spark):
    times = [0, 1, 5, 905, 2359, 12005, 2400, 1260, None, -5]
    rows = _one_col(spark, times, "long").select(clock_label("v"), time_key("v")).collect()
    assert [r[0] for r in rows] == ["00:00", "00:01", "00:05", "09:05", "23:59", "12:05", "24:00",
                                    "12:60", None, None]
    assert [r[1] for r in rows] == [1, 2, 6, 546, 1440, 726, None, None, None, None]


def test_timestamp_parsing(spark):
    texts = ["03/01/2020 12:00:00 AM", "02/29/2020 12:00:00 PM", "2/3/2021 1:30:05 pm",
             "02/30/2021 12:00:00 AM", "2021-06-15", "", None, "01/01/2020 13:00:00 AM",
             "01/01/2020 0:00:00 AM", "01/01/2020 12:00:60 AM", "01/01/2020 12:00:00 AM "]
    want = [dt.datetime(2020, 3, 1), dt.datetime(2020, 2, 29, 12), dt.datetime(2021, 2, 3, 13, 30, 5),
            None, None, None, None, None, None, None, None]
    rows = _one_col(spark, texts, "string").select(parse_incident_timestamp("v")).collect()
    assert [r[0] for r in rows] == want


def test_calendar_keys(spark):
    texts = ["01/01/2020 12:00:00 AM", "02/29/2020 12:00:00 AM", "12/31/2023 12:00:00 AM",
             "12/31/2019 12:00:00 AM", "01/01/2024 12:00:00 AM", "01/05/2021 01:30:00 PM",
             "01/05/2021 12:00:00 PM", None, "02/30/2021 12:00:00 AM"]
    want = [1, 60, 1461, None, None, None, None, None, None]
    df = _one_col(spark, texts, "string")
    from_text = [r[0] for r in df.select(calendar_day_key_of_text("v")).collect()]
    from_ts = [r[0] for r in df.select(calendar_day_key(parse_incident_timestamp("v"))).collect()]
    assert from_text == want
    assert from_ts == want


def test_expressions_use_no_python(spark):
    df = _one_col(spark, ["x"], "string").select(street_name("v"), parse_incident_timestamp("v"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
