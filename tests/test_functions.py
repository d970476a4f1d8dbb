"""Column functions: instants, zones, typed parsing and missing tokens."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from leadflow.functions import (
    elapsed_hours,
    local_instant,
    nullify_missing,
    parse_dmy_date,
    parse_flag,
    parse_number,
    parse_ymd_date,
    utc_instant,
)


def _one(spark, expr, value, ddl="string"):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr(F.col("v")).alias("x")).collect()[0].x


@pytest.mark.parametrize("text", [
    "2024-03-05 14:22:01",
    "2024-03-05T14:22:01Z",
    "2024-03-05 14:22:01 UTC",
    "2024-03-05T14:22:01.000000+00:00",
    "2024-03-05T11:22:01-03:00",
    "2024-03-05T16:22:01+02:00",
])
def test_all_instant_forms_are_the_same_instant(spark, text):
    assert _one(spark, utc_instant, text) == dt.datetime(2024, 3, 5, 14, 22, 1)
    assert _one(spark, local_instant, text) == dt.datetime(2024, 3, 5, 11, 22, 1)


def test_daylight_saving_in_sao_paulo(spark):
    # Summer 2018: UTC-2.  Clocks went back at midnight on 2018-02-18.
    assert _one(spark, local_instant, "2018-01-10 12:00:00") == dt.datetime(2018, 1, 10, 10, 0)
    assert _one(spark, local_instant, "2018-02-18 01:50:00") == dt.datetime(2018, 2, 17, 23, 50)
    assert _one(spark, local_instant, "2018-02-18 02:10:00") == dt.datetime(2018, 2, 17, 23, 10)
    assert _one(spark, local_instant, "2023-01-10 12:00:00") == dt.datetime(2023, 1, 10, 9, 0)


def test_null_instant_stays_null(spark):
    assert _one(spark, utc_instant, None) is None


@pytest.mark.parametrize("bad", ["12:30:00", "2024", "yesterday", "2024-13-05 10:00:00",
                                 "2024-03-05 10:00:00 BRT"])
def test_unparseable_instant_fails(spark, bad):
    with pytest.raises(Exception, match="unparseable"):
        _one(spark, utc_instant, bad)


def test_elapsed_hours_are_real_time(spark):
    df = spark.createDataFrame([("2018-02-18 01:50:00", "2018-02-18 02:10:00")], "a string, b string")
    row = df.select(elapsed_hours(utc_instant("a"), utc_instant("b")).alias("h")).collect()[0]
    assert abs(row.h - 1 / 3) < 1e-9


@pytest.mark.parametrize("text,expected", [(None, False), ("0", False), ("0.0", False), ("1", True),
                                           ("1.0", True), ("2", True), ("-1", True), ("0.5", True)])
def test_flags(spark, text, expected):
    assert _one(spark, parse_flag, text) is expected


def test_bad_flag_fails(spark):
    with pytest.raises(Exception, match="unparseable"):
        _one(spark, parse_flag, "yes")


def test_dates_and_amounts(spark):
    assert _one(spark, parse_ymd_date, "2024-1-5") == dt.date(2024, 1, 5)
    assert _one(spark, parse_ymd_date, "2024-01-05") == dt.date(2024, 1, 5)
    assert _one(spark, parse_dmy_date, "1/2/2024") == dt.date(2024, 2, 1)
    assert _one(spark, parse_dmy_date, "15/02/2024") == dt.date(2024, 2, 15)
    assert _one(spark, parse_number, "12.5") == 12.5
    for fn, bad in ((parse_ymd_date, "2024-02-30"), (parse_dmy_date, "2024-02-01"), (parse_number, "1,5")):
        with pytest.raises(Exception, match="unparseable"):
            _one(spark, fn, bad)


def test_missing_tokens_are_exact(spark):
    values = ["NA", " NA", "Null", "null", "", "n/a", "#N/A", "BR"]
    df = spark.createDataFrame([(v,) for v in values], "v string").select(nullify_missing("v").alias("x"))
    assert [r.x for r in df.collect()] == [None, " NA", "Null", None, None, None, None, "BR"]


@pytest.mark.parametrize("offset", ["-03", "-0300", "-03:00"])
def test_every_offset_form_is_read(spark, offset):
    assert _one(spark, utc_instant, "2024-03-05T11:22:01" + offset) == dt.datetime(2024, 3, 5, 14, 22, 1)
    assert _one(spark, utc_instant, "2024-03-05 11:22:01.5" + offset) == dt.datetime(2024, 3, 5, 14, 22, 1, 500000)


def test_a_bare_date_is_midnight(spark):
    assert _one(spark, utc_instant, "2024-03-05") == dt.datetime(2024, 3, 5)


@pytest.mark.parametrize("tail", [" America/Sao_Paulo", " BRT", "-3", "+25:00", "-0x:00", " x", "+03:00 UTC", "."])
def test_other_text_after_the_seconds_fails(spark, tail):
    with pytest.raises(Exception, match="unparseable"):
        _one(spark, utc_instant, "2024-03-05T11:22:01" + tail)
