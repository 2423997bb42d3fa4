"""Tables inside tables, quoted ``>`` and huge spans, as browsers read them. All pages are made up for the tests."""

from html.parser import HTMLParser

import pytest
from pyspark.sql import functions as F

from tidyfeed.sources.html import html_cells, page_date, select_options, table_list

FRAME = '<TABLE title="a > b"><tr><td>%s</td><td>beside</td></tr><tr><td>below</td></tr></TABLE>'
DATA = "<table class='x > y'><tr><th>A</th><th colspan=2> B &amp; <b>C</b></th><th></th></tr><tr><td>1</td></tr></table>"
PAGES = {
    "plain": DATA + "<p>text</p>" + DATA,
    "framed": FRAME % (DATA + DATA),
    "twice": FRAME % (FRAME % DATA) + DATA,
    "hidden": "<!-- " + DATA + " --><script>var t = '<table>';</script><style>table {}</style>" + DATA,
    "unclosed": "<table><tr><td>1</td></tr><table><tr><td>2</td></tr>",
    "open cell": "<table><tr><td>1<table><tr><td>2</table><tr><td>3</table>",
    "empty": "<table></table>",
    "none": "<p>",
}


class Counter(HTMLParser):
    """Depth, rows and position of all tables of a page whose tags are closed."""

    def __init__(self):
        super().__init__()
        self.open, self.found = [], []

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            for table in self.open:
                table["leaf"] = False
            self.found.append(dict(depth=len(self.open), rows=0, leaf=True))
            self.open.append(self.found[-1])
        elif tag == "tr":
            self.open[-1]["rows"] += 1

    def handle_endtag(self, tag):
        if tag == "table":
            self.open.pop()


@pytest.fixture(scope="module")
def listed(spark):
    pages = spark.createDataFrame(list(PAGES.items()) + [("null", None)], "name string, html string")
    rows = table_list(pages, ["name"]).orderBy("name", "table_idx").collect()
    return {name: [(r.table_idx, r.depth, r.row_count, r.heading) for r in rows if r.name == name] for name in [*PAGES, "null"]}


def test_data_tables_are_found_at_any_depth(listed):
    for name in ("plain", "framed", "twice", "hidden", "empty", "none"):
        parser = Counter()
        parser.feed(PAGES[name])
        want = [(i, table["depth"], table["rows"]) for i, table in enumerate(parser.found) if table["leaf"]]
        assert [row[:3] for row in listed[name]] == want, name
    assert listed["framed"][0][3] == ["A", "B & C", None] and listed["empty"][0][3] == [] and listed["null"] == []


def test_missing_end_tags(listed):
    assert listed["unclosed"] == [(0, 0, 1, ["1"]), (1, 0, 1, ["2"])]
    assert listed["open cell"] == [(1, 1, 1, ["2"])]


def test_an_inner_table_does_not_end_the_outer_one(spark):
    page = spark.createDataFrame([(FRAME % "<table><tr><td>in</td></tr></table>",)], "html string")
    values = [(r.header, r.value) for r in html_cells(page).orderBy("row_idx", "col_idx").collect()]
    assert values == [("in", "below"), ("beside", None)]


def test_spans_end_at_the_heading(spark):
    page = "<table><tr><th>a</th><th>b</th><th>c</th></tr><tr><td colspan=2000000000>x</td></tr><tr><td data-colspan='3' colspan='99999999999'>y</td></tr></table>"
    cells = html_cells(spark.createDataFrame([(page,)], "html string"))
    assert [r.value for r in cells.orderBy("row_idx", "col_idx").collect()] == ["x"] * 3 + ["y"] * 3


def test_quoted_tag_ends(spark):
    page = """<select data-id="m" id="other"><option value=1>no</select><select title='a > b' id='m'><option data-x="1>0" value="7">seven
        <option data-value="8">eight</option></select><time class="a > b" datetime="2019-01-02T10:00">now</time><table><tr><td title="x > y">1</td></table>"""
    row = spark.createDataFrame([(page,)], "html string").select(select_options("html", "m").alias("options"), page_date("html").alias("day")).first()
    assert [tuple(option) for option in row.options] == [("7", "seven"), (None, "eight")]
    assert str(row.day) == "2019-01-02"
    cells = html_cells(spark.createDataFrame([(page,)], "html string"), header_row=F.lit(0))
    assert cells.count() == 0
