"""Scalar helpers on small hand-made inputs, odd values included."""

import datetime as dt

from pyspark.sql import functions as F

from tidyfeed.functions import (
    complete_date,
    extract_sections,
    map_with_default,
    month_start,
    normalize_contract_month,
    parse_trade_label,
    period_label,
    period_request_value,
    split_label_unit,
    split_lines,
    strip_symbols,
    strip_whitespace,
    text_between,
    to_number,
    trade_status,
)
from tidyfeed.plans.places import OTHER_PRIORITY, PRIORITY


def one(spark, col, values, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(col.alias("out")).collect()]


def test_text_between(spark):
    assert one(spark, text_between("s", "(", ")"), ["a (b) (c)", "a) (b)", "a (b", None]) == ["b", "", "", ""]


def test_split_label_unit(spark):
    df = spark.createDataFrame([("Coking (km³/d)",), ("Coking",)], "s string")
    label, unit = split_label_unit("s")
    assert [tuple(r) for r in df.select(label, unit).collect()] == [("Coking", "km³/d"), ("Coking", "")]


def test_symbols_and_numbers(spark):
    assert one(spark, to_number(strip_symbols("s")), ["$56.10*"]) == [56.1]
    assert one(spark, to_number("s"), ["+.35", "1e3", "  7 "]) == [0.35, 1000.0, 7.0]
    bad = ["1d", "2f", "45.2B", "UNCH", "-", "1,234", "NaN", "", "inf", None]
    assert one(spark, to_number("s"), bad) == [None] * len(bad)
    assert one(spark, to_number("s", drop=","), ["1,234.5"]) == [1234.5]


def test_strip_whitespace(spark):
    assert one(spark, strip_whitespace("s"), ["\ta ", " b c　", "\x1fd\n"]) == ["a", "b c", "d"]


def test_dates_from_headings(spark):
    df = spark.createDataFrame([("1/5", 2016), ("2/29", 2015), ("12/31", 2019), ("Region", 2016)], "h string, y int")
    got = [r[0] for r in df.select(complete_date("h", "y")).collect()]
    assert got == [dt.date(2016, 1, 5), None, dt.date(2019, 12, 31), None]
    df = spark.createDataFrame([("3/31", 2018)], "h string, y int")
    assert df.select(month_start("h", "y")).first()[0] == dt.date(2018, 3, 1)


def test_trade_label(spark):
    df = spark.createDataFrame([("Friday, 08 Mar 2019 (Final)",), ("Monday, 31 Feb 2019 (Preliminary)",), ("no date",)], "s string")
    got = [tuple(r) for r in df.select(parse_trade_label("s"), trade_status("s")).collect()]
    assert got == [(dt.date(2019, 3, 8), "Final"), (None, "Preliminary"), (None, "")]


def test_contract_month(spark):
    assert one(spark, normalize_contract_month("s"), ["JLY 19", "AUG 19", "JULY JLY"]) == ["JUL_19", "AUG_19", "JULY_JLY"]


def test_period_label(spark):
    df = spark.createDataFrame([("Mar-2019",), ("MAR-2019",), ("Foo-2019",)], "s string")
    got = [tuple(r) for r in df.select(period_label("s").alias("p")).select("p", period_request_value("p")).collect()]
    assert got == [(dt.date(2019, 3, 1), "01/03/2019 12:00:00 AM"), (None, None), (None, None)]


def test_priority(spark):
    assert one(spark, map_with_default("s", PRIORITY, OTHER_PRIORITY), ["CITY", "VILG", None, "city"]) == [2, 6, 6, 6]


def sections_of(spark, text):
    df = spark.createDataFrame([(text,)], "s string")
    return df.select(extract_sections(split_lines("s"), "Comment:")).first()[0]


def test_sections(spark):
    assert sections_of(spark, "Comment:\nToo\nhigh\n\nName") == ["Too high"]
    assert sections_of(spark, "Comment:\nlast\n\n") == []
    assert sections_of(spark, "Comment:\n\nName") == [""]
    assert sections_of(spark, "Comment:\na\nComment:\nb\n\nName") == ["a Comment: b", "b"]
    assert sections_of(spark, "x\r\n  Comment:  \r\nline \r\n\r\nend") == ["line"]
    assert sections_of(spark, "comment:\na\n\n") == []
