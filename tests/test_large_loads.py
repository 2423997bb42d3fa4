"""What keeps loads of many pages cheap: rows move once, tasks stay short, files stay small."""

import io
import os
import time
import zipfile

from pyspark.sql import functions as F

from tidyfeed.operators.incremental import new_rows
from tidyfeed.plans import fuel, pump_prices
from tidyfeed.session import spread
from tidyfeed.sources import xlsx
from tidyfeed.sources.fetch import fetch_manifest

# Made up for the test: one weekly report page.
PAGE = "<table><tr><td>x</td></tr><tr><td>x</td></tr><tr><th>City</th><th>1/3</th></tr><tr><td>Arden</td><td>99.5</td></tr></table>"


def _tables(spark):
    pages = spark.range(3).select(
        F.col("id").alias("page_id"), F.concat(F.lit("u"), F.col("id") % 2).alias("url"), F.lit("m").alias("market"), F.lit("Diesel").alias("product"),
        F.lit("Retail").alias("report"), F.lit("Weekly").alias("frequency"), F.lit(2014).alias("year"),
        F.timestamp_seconds("id").cast("timestamp_ntz").alias("fetched_at"), F.lit(200).alias("status"), F.lit(PAGE).alias("html"),
    )
    return pages, spark.createDataFrame([("Arden", None, 1.0, 2014, "Diesel", "Retail", "Weekly", "u0")], fuel.STORE_SCHEMA)


def _moves(df):
    """Shuffles by the values of columns."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_rows_move_once_to_be_compared_with_the_store(spark):
    added = fuel.added_rows(*_tables(spark))
    assert _moves(added) == 1
    assert sorted((r.url, r.page_id) for r in added.collect()) == [("u0", 0), ("u1", 1)]


def test_repair_moves_rows_once(spark):
    pages, store = _tables(spark)
    repaired = fuel.repaired_store(pages, store)
    # The latest page of each url is looked up by a shuffle of its own and a join of page numbers.
    assert "SortMergeJoin" not in repaired._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.url, r.price) for r in repaired.collect()) == [("u0", 99.5), ("u1", 99.5)]


def test_revisions_list_both_sides(spark):
    pages, store = _tables(spark)
    held = store.withColumn("price_date", F.lit("2014-01-03").cast("date"))
    found = fuel.price_revisions(pages, held.unionByName(held.withColumn("price", F.lit(99.5)))).collect()
    assert [(r.url, r.stored_prices, r.fetched_prices) for r in found] == [("u0", [1.0, 99.5], [99.5])]


def test_dealt_rows_are_compared_like_joined_ones(spark):
    batch = spark.createDataFrame([("x", None, 1), ("x", None, 1), ("x", None, 2), ("y", 1, 2), ("z", 2, 3)], "v string, k int, load int")
    store = spark.createDataFrame([("z", 2), ("z", 2)], "v string, k int")
    for order in ([], ["load"]):
        joined, dealt = (sorted(map(str, new_rows(batch, store, ["v", "k"], order=order, together=by).collect())) for by in ([], ["v"]))
        assert dealt == joined


def test_more_pages_get_more_tasks(spark):
    assert spread(spark.range(0, 300, 1, 1), rows_per_task=3).rdd.getNumPartitions() == 100


def test_short_sheets_are_read_once(monkeypatch):
    reads = []

    def sheet_rows(data, sheet):
        reads.append(sheet)
        yield from ([str(i)] for i in range(len(data)))

    monkeypatch.setattr(xlsx, "sheet_rows", sheet_rows)
    for length, times in ((3, 1), (xlsx.ROWS_PER_BATCH, 1), (xlsx.ROWS_PER_BATCH + 1, 2)):
        reads.clear()
        rows, error = xlsx.checked_rows(b"." * length, "Prices")
        assert (len(list(rows)), error, len(reads)) == (length, None, times)


def test_lanes_of_one_task_share_no_pause(spark):
    urls = spark.range(40).select(F.col("id").alias("source_id"), F.concat(F.lit("http://host/"), "id").alias("url"))
    answer = lambda url, timeout: (200, str(time.monotonic()).encode())
    times = [float(r.content) for r in fetch_manifest(urls, pause=0.1, partitions=1, opener=answer, requests_per_host=8).collect()]
    assert max(times) - min(times) < 39 * 0.1 * 0.7


def test_prices_reach_the_folders_of_their_years_without_a_sort(spark, tmp_store, monkeypatch):
    writers = []
    monkeypatch.setattr(fuel, "store_folder", lambda spark, path: writers.append(int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))))
    rows = [("Arden", None, float(year), year, "Diesel", "Retail", "Weekly", "u") for year in (2014, 2013, 2014, 2013)]
    fuel._append_prices(spark.createDataFrame(rows, fuel.STORE_SCHEMA).coalesce(1), tmp_store + "/store")
    # Spark sorts a task's rows by folder unless it may write to as many folders at a time.
    assert writers[0] >= 2 and spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    assert sorted(r.price for r in spark.read.parquet(tmp_store + "/store").collect()) == [2013.0, 2013.0, 2014.0, 2014.0]


def test_compared_rows_fit_the_memory_of_a_task(spark):
    tasks, *_ = fuel.together(spark.range(100_000))
    assert tasks == 400


def test_prices_of_a_region_travel_together_to_be_set_side_by_side(spark):
    _, store = _tables(spark)
    plan = pump_prices.tax_and_margin(store)._jdf.queryExecution().executedPlan().toString()
    moves = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(moves) == 1 and "region" in moves[0] and "price_date" not in moves[0]


def test_short_worksheets_are_parsed_in_one_go(monkeypatch):
    # Made up for the test: a workbook with one sheet, which leaves out a row and a cell.
    main, office = "http://schemas.openxmlformats.org/spreadsheetml/2006/main", "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{main}" xmlns:r="{office}"><sheets><sheet name="Prices" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="a" Target="s.xml"/></Relationships>',
        "xl/sharedStrings.xml": f'<sst xmlns="{main}"><si><t>City</t></si></sst>',
        "xl/s.xml": f'<worksheet xmlns="{main}"><sheetData><row r="1"><c r="A1" t="s"><v>0</v></c></row><row r="3"><c r="B3"><v>5</v></c><c><v>6</v></c></row></sheetData></worksheet>',
    }
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as file:
        for name, text in parts.items():
            file.writestr(name, text)
    with monkeypatch.context() as short:
        short.setattr(xlsx.ET, "iterparse", None)
        rows = list(xlsx.sheet_rows(data.getvalue(), "Prices"))
    assert rows == [["City"], [], [None, "5", "6"]]
    monkeypatch.setattr(xlsx, "SHORT_PART", 0)
    assert list(xlsx.sheet_rows(data.getvalue(), "Prices")) == rows
