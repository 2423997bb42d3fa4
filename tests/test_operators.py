"""Cleaning, calendar and incremental operators on small hand-made tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidyfeed.operators.calendars import business_days, densify_calendar, quarter_range, year_range
from tidyfeed.operators.clean import drop_junk_rows, filter_links, union_by_name, unpivot
from tidyfeed.operators.incremental import after_watermark, align_types, missing_dates, new_rows


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect()) if cols else sorted(tuple(r) for r in df.collect())


def test_new_rows_null_safe_and_copies(spark):
    batch = spark.createDataFrame([(1, None), (2, "b"), (2, "b"), (3, "c"), (3, "c")], "k int, v string")
    store = spark.createDataFrame([(1, None), (3, "c")], "k int, v string")
    assert rows(new_rows(batch, store)) == [(2, "b"), (2, "b")]


def test_new_rows_revision_is_new(spark):
    batch = spark.createDataFrame([("A", 10.5)], "k string, v double")
    store = spark.createDataFrame([("A", 10.0)], "k string, v double")
    assert rows(new_rows(batch, store)) == [("A", 10.5)]


def test_new_rows_in_load_order(spark):
    # Loads 1 and 2 both bring ("x"); only load 1 adds it, with both of its copies.
    batch = spark.createDataFrame([("x", 1), ("x", 1), ("x", 2), ("y", 2), ("z", 3)], "v string, load int")
    store = spark.createDataFrame([("z",)], "v string")
    got = rows(new_rows(batch, store, ["v"], order=["load"]))
    assert got == [("x", 1), ("x", 1), ("y", 2)]


def test_align_types(spark):
    store = spark.createDataFrame([("7",)], "a string")
    batch = spark.createDataFrame([(7,)], "a int")
    assert rows(new_rows(batch, store)) == []
    with pytest.raises(ValueError, match="b"):
        align_types(spark.createDataFrame([(1, 2)], "a int, b int"), batch)


def test_missing_business_days(spark):
    days = business_days(spark, "2019-04-15", "2019-04-23").withColumn("k", F.lit("e"))
    stored = spark.createDataFrame([("e", dt.date(2019, 4, 15)), ("e", dt.date(2019, 4, 17)), ("e", None)], "k string, date date")
    holidays = spark.createDataFrame([(dt.date(2019, 4, 19),), (dt.date(2019, 4, 19),)], "date date")
    got = rows(missing_dates(days, [stored, holidays], "date", keys=["k"]), "date")
    assert got == [(dt.date(2019, 4, 16),), (dt.date(2019, 4, 18),), (dt.date(2019, 4, 22),)]
    assert business_days(spark, "2019-04-23", "2019-04-23").count() == 0
    assert business_days(spark, "2019-05-01", "2019-04-23").count() == 0


def test_quarters_and_years(spark):
    q = rows(quarter_range(spark, "2010-01-01", "2011-02-10"))
    assert q == [(2010, 1), (2010, 2), (2010, 3), (2010, 4), (2011, 1)]
    assert rows(year_range(spark, 2017, "2019-06-30")) == [(2017,), (2018,), (2019,)]


def test_densify(spark):
    keys = spark.createDataFrame([("A",), ("B",)], "k string")
    facts = spark.createDataFrame([("A", dt.date(2019, 3, 8), 1.0), ("A", dt.date(2019, 3, 11), 2.0)], "k string, d date, v double")
    out = densify_calendar(keys.where("k = 'A'"), facts, ["k"], "d", "2019-03-08", "2019-03-11")
    got = rows(out, "d", "v")
    assert got == [(dt.date(2019, 3, 8), 1.0), (dt.date(2019, 3, 9), None), (dt.date(2019, 3, 10), None), (dt.date(2019, 3, 11), 2.0)]


def test_after_watermark(spark):
    periods = spark.createDataFrame([(dt.date(2019, m, 1),) for m in (1, 2, 3, 4)], "p date")
    mark = spark.createDataFrame([(dt.date(2019, 2, 1),)], "mark date")
    assert rows(after_watermark(periods, mark, "p")) == [(dt.date(2019, 3, 1),), (dt.date(2019, 4, 1),)]
    none = spark.createDataFrame([], "mark date")
    assert len(rows(after_watermark(periods, none, "p"))) == 4


def test_junk_rows_and_links(spark):
    df = spark.createDataFrame([("East",), ("Total",), (None,)], "l string")
    assert sorted(r[0] or "" for r in drop_junk_rows(df, "l", ["Total"]).collect()) == ["", "East"]
    links = spark.createDataFrame([("a.csv",), ("a_v2.csv",), ("b.xml",), ("c.CSV",), (None,)], "h string")
    assert rows(filter_links(links, "h", include=["csv"], exclude=["_v"])) == [("a.csv",)]


def test_unpivot_keeps_nulls(spark):
    df = spark.createDataFrame([("r1", "1", None, "3"), ("r2", "4", "5", "6")], "id string, `a.b` string, c string, d string")
    out = unpivot(df, ["id"], None, "var", "val")
    assert out.count() == 6
    assert out.where(F.col("val").isNull()).count() == 1


def test_union_with_drift(spark):
    a = spark.createDataFrame([(1.5,)], "a double")
    b = spark.createDataFrame([("ND", 2)], "a string, b int")
    out = union_by_name([a, b])
    assert dict((f.name, f.dataType.simpleString()) for f in out.schema.fields) == {"a": "string", "b": "int"}
    assert rows(out) == [("1.5", None), ("ND", 2)]
