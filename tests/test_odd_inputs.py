"""Inputs that real files and pages hold and the landed samples do not. All rows are made up for the tests."""

import csv
import hashlib
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from tidyfeed.operators.heavy_hitters import frequent_terms
from tidyfeed.operators.incremental import new_rows
from tidyfeed.plans import fuel
from tidyfeed.sinks.payloads import scan_files, store_payloads
from tidyfeed.sources.csvtext import csv_fields, csv_records
from tidyfeed.sources.html import html_tables, page_links, row_cells, select_options
from tidyfeed.sources.xlsx import sheet_rows
from tidyfeed.tables import read_table, read_table_stream

TEXTS = [
    "a,b,c\n,7,8\n1,,\n",
    'a,b\n"x, y","say ""hi"""\r\n"two\nlines",3\n\n  \n"",4',
    'a,b\n"' + "long " * 20_000 + '",1\n"' + '""' * 50_000 + '",2\n',
    'a"b,"c"d,e\n"open, to the end\nof the text',
]


@pytest.mark.parametrize("text", TEXTS)
def test_csv_text_parses_like_the_csv_module(spark, text):
    rows = spark.createDataFrame([(text,)], "text string").select(F.explode(csv_records(F.col("text"))).alias("r"))
    got = [list(row.f) for row in rows.select(csv_fields(F.col("r")).alias("f")).collect()]
    assert got == [row for row in csv.reader(io.StringIO(text, newline="")) if "".join(row).strip() or len(row) > 1]


def test_a_quoted_bracket_does_not_end_a_tag(spark):
    page = """<a title="a > b" href="x.csv">X</a><a HREF='y.csv' title='href="no"'>Y</a><a name=z>Z</a>"""
    links = spark.createDataFrame([(page,)], "html string").select(page_links("html").alias("l")).first().l
    assert [(link.href, link.text) for link in links] == [("x.csv", "X"), ("y.csv", "Y"), (None, "Z")]


def test_drop_downs_match_by_whole_id(spark):
    page = '<select id="dateOld"><option>1</option></select><select id="date"><option>2</option></select>'
    options = spark.createDataFrame([(page,)], "html string").select(select_options("html", "date").alias("o")).first().o
    assert [option.label for option in options] == ["2"]


def test_streams_read_tables_kept_as_folders(spark, data_dir, tmp_path):
    letters = read_table(spark, f"{data_dir}/sf0.001", "letters")
    letters.repartition(3).write.parquet(str(tmp_path / "letters.parquet"))
    query = read_table_stream(spark, str(tmp_path), "letters").writeStream.format("memory").queryName("landed").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("landed").count() == letters.count()
    with pytest.raises(FileNotFoundError):
        read_table_stream(spark, str(tmp_path), "fuel_pages")


def test_a_stored_column_missing_from_the_batch_is_an_error(spark):
    batch = spark.createDataFrame([(1,)], "id int")
    with pytest.raises(ValueError, match="grade"):
        new_rows(batch, batch.withColumn("grade", F.lit("a")), ["id"])


def test_html_names_comments_and_wide_cells(spark):
    page = "<!-- <table><tr><td>old</td></tr></table> --><table><tr><td colspan=1500>a&comma;&amp;#39;b&nosuch;</td></tr></table>"
    tables = spark.createDataFrame([(page,)], "html string").select(html_tables("html").alias("t"))
    cells = tables.select(F.size("t").alias("n"), row_cells(F.col("t")[0]).alias("cells")).first()
    assert cells.n == 1
    assert cells.cells == ["a,&#39;b&nosuch;"] * 1500


@pytest.mark.parametrize("repeats", [lambda i: 3, lambda i: 4000 // (i + 1) + 1])
def test_frequent_terms_of_even_and_uneven_vocabularies(spark, repeats):
    counts = {f"term{i:04d}": repeats(i) for i in range(1000)}
    words = spark.createDataFrame(list(counts.items()), "term string, n int").select("term", F.explode(F.sequence(F.lit(1), "n"))).select("term")
    top = sorted(counts.items(), key=lambda item: (-item[1], item[0]))
    for k, buckets in ((100, 64), (100, 1 << 16), (2000, 64)):
        assert sorted(map(tuple, frequent_terms(words, k, buckets).collect())) == sorted(top[:k])


def test_the_fuel_job_refreshes_only_the_latest_year(spark, tmp_path):
    # A made-up site: one price per report, raised between the runs; one product is never there.
    def site(price):
        def answer(url, timeout):
            if "diesel" in url:
                return 404, b""
            cells = "<tr><td>City</td><td>1/2</td></tr>"
            return 200, f"<table>{'<tr><td>-</td></tr>' * 2}{cells}<tr><td>Here</td><td>{price}</td></tr></table>".encode()

        return answer

    markets = spark.createDataFrame([("east",)], "market string")
    run = lambda price: fuel.run_fuel_job(markets, str(tmp_path / "fuel"), 2017, "2018-12-31", pause=0.0, requests_per_host=4, opener=site(price)).toPandas()
    first, second, third = run(1.5), run(2.5), run(2.5)
    assert len(first) == 72 and len(second) == len(third) == 36
    assert (first.status == 404).sum() == 18 and first[first.status == 404].added.sum() == 0
    assert first.added.sum() > 0 and second.added.sum() == first.added.sum() // 2 and third.added.sum() == 0
    stored = fuel.stored_prices(spark, str(tmp_path / "fuel"))
    assert {(row.year, row.price) for row in stored.collect() if row.price} == {(2017, 1.5), (2018, 1.5), (2018, 2.5)}


def test_payloads_with_the_longest_names_are_stored(spark, tmp_path):
    name = "n" * 251 + ".txt"
    rows = spark.createDataFrame([(name, "u", bytearray(b"text"))], "file_name string, url string, content binary")
    assert [row.written for row in store_payloads(rows, str(tmp_path)).collect()] == [True]
    assert (tmp_path / name).read_bytes() == b"text"


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_every_regular_file_is_listed(spark, tmp_path, scheme):
    names = ["a.txt", "empty", "_u.txt", ".h", "é b%20c.gz"]
    rows = [(name, "u", bytearray(b"" if name == "empty" else name.encode())) for name in names] + [("failed", "u", None)]
    payloads = spark.createDataFrame(rows, "file_name string, url string, content binary")
    folder = f"{scheme}{tmp_path}/files"
    assert store_payloads(payloads, folder).where("written").count() == len(names)
    assert store_payloads(payloads, folder).where("written").count() == 0
    (tmp_path / "files" / "below").mkdir()
    want = {(name, len(content), hashlib.md5(content).hexdigest()) for name, _, content in rows[: len(names)]}
    assert set(map(tuple, scan_files(spark, folder).collect())) == want


def test_worksheet_cells_without_references_follow_each_other():
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    office = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{main}" xmlns:r="{office}"><sheets><sheet name="S" sheetId="1" r:id="r1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="r1" Target="worksheets/s.xml"/></Relationships>',
        "xl/worksheets/s.xml": f'<worksheet xmlns="{main}"><sheetData><row><c><v>1</v></c><c r="C1"><v>2</v></c><c><v>3</v></c></row>'
        "<row><c><v>4</v></c></row></sheetData></worksheet>",
    }
    book = io.BytesIO()
    with zipfile.ZipFile(book, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    assert list(sheet_rows(book.getvalue(), "S")) == [["1", None, "2", "3"], ["4"]]
