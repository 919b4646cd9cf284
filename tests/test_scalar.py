"""Column helpers on hand-built values, including the awkward ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from encore.functions import scalar as S


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {type_}")


def test_null_tokens_become_null(spark):
    df = one_column(spark, list(S.NULL_TOKENS) + ["na", " NA", "0", "none"])
    got = [r[0] for r in df.select(S.null_token("x")).collect()]
    assert got[: len(S.NULL_TOKENS)] == [None] * len(S.NULL_TOKENS)
    assert got[len(S.NULL_TOKENS):] == ["na", " NA", "0", "none"]


def test_plain_numbers_only(spark):
    values = ["55", "70.76", "-3", "+4.", ".5", "1e3", "2E-2", "$1,000.00", "1 000", "unknown", "1d", "0x1p3",
              "NaN", "Infinity", " 5", "5 ", None]
    want = [55.0, 70.76, -3.0, 4.0, 0.5, 1000.0, 0.02] + [None] * 10
    got = [r[0] for r in one_column(spark, values).select(S.coerce_number("x")).collect()]
    assert got == want
    assert [r[0] for r in one_column(spark, ["x", None, "2"]).select(S.number_or_zero("x")).collect()] == [0.0, 0.0, 2.0]


def test_date_time_layout(spark):
    values = ["2000-7-12 0:0:0", "2013-02-18 00:00:00", "1991-02-30 00:00:00", "2010-01-01 10:00:60",
              "2010-01-01 24:00:00", "2016-01-01 00:00:00", "03/01/2010", "2010-01-01", "2010-01-01  1:1:1",
              "19xx", None]
    got = [r[0] for r in one_column(spark, values).select(S.parse_ymd_hms("x")).collect()]
    assert got[0] == dt.datetime(2000, 7, 12) and got[1] == dt.datetime(2013, 2, 18)
    assert got[5] == dt.datetime(2016, 1, 1)
    assert got[2:5] == [None] * 3 and got[6:] == [None] * 5
    years = one_column(spark, ["2016-01-01 00:00:00"]).select(
        S.years_before(2015, F.year(S.parse_ymd_hms("x")))).first()[0]
    assert years == -1


def test_season_parts(spark):
    df = one_column(spark, ["2013-2014", "1990-1991"])
    assert df.select(S.season_part("x", 1), S.season_part("x", 2)).collect() == [(2013, 2014), (1990, 1991)]
    with pytest.raises(Exception, match="malformed season"):
        one_column(spark, ["2013/2014"]).select(S.season_part("x", 2)).collect()


def test_yes_no_exact(spark):
    values = ["yes", "no", "Yes", "YES ", "y", "", None]
    got = [r[0] for r in one_column(spark, values).select(S.yes_no_flag("x")).collect()]
    assert got == [1, 0, None, None, None, None, None]


def test_clip_keeps_missing(spark):
    df = one_column(spark, [-0.2, 0.0, 0.5, 1.0, 2.0, None, float("nan")], "double")
    got = [r[0] for r in df.select(S.clip("x")).collect()]
    assert got == [1e-6, 1e-6, 0.5, 1 - 1e-6, 1 - 1e-6, None, None]


def test_a_final_line_break_is_other_text(spark):
    row = spark.createDataFrame([("5\n", "2001-02-03 4:5:6\n", "2001-2002\n")], "number string, time string, season string")
    found = row.select(S.coerce_number("number"), S.parse_ymd_hms("time")).first()
    assert tuple(found) == (None, None)
    with pytest.raises(Exception, match="malformed season"):
        row.select(S.season_part("season", 1)).collect()
