"""Tables, links, drop-down options and dates from landed HTML pages.

Everything here is a native Spark expression over the page's ``html`` column, so a
page is parsed inside its own row: no Python workers and no shuffle, and the work
spreads over however many partitions the pages are read in. Parsing is tolerant the
way browsers are: a missing ``</td>``, ``</tr>`` or ``</table>`` ends the element at
the next sibling or at the end of the page.

The unit of a parsed table is a *grid*, ``array<array<string>>``: rows of cleaned
cell texts, with ``colspan`` cells repeated over every position they fill. The
*cells* table is the long form of a grid:
``(table_idx, row_idx, col_idx, header, label_header, label, value)``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyfeed.functions.dates import iso_date
from tidyfeed.functions.text import decode_entities, strip_whitespace
from tidyfeed.operators.arrays import explode_array

# Attributes of a tag up to its end; a ``>`` inside a quoted value belongs to the value.
_ATTRIBUTES = r"(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+"
_ATTRIBUTE = r"(?is)(?<![\w-])([\w-]+)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)"
_TABLE_EDGE = r"(?i)(?=<table\b|</table\s*>)"
_TABLE_TAG = rf"(?i)\A<(?:table\b{_ATTRIBUTES}|/table\s*)>"
_PART_TAG = r"(?i)<(/?t(?:[dhr]|body|head|foot))\b"
_TBODY = rf"(?is)<tbody\b{_ATTRIBUTES}>(.*?)(?=</tbody\s*>|<tbody\b|\z)"
_ROW = rf"(?is)<tr\b{_ATTRIBUTES}>(.*?)(?=</tr\s*>|<tr\b|</t(?:head|body|foot)\s*>|\z)"
_CELL = rf"(?is)<t[dh]\b({_ATTRIBUTES})>(.*?)(?=</t[dh]\s*>|<t[dh]\b|\z)"
_MARKUP = rf"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<{_ATTRIBUTES}>"
_ANCHOR = rf"(?is)<a\b{_ATTRIBUTES}>.*?(?:</a\s*>|(?=<a\b)|\z)"
_ANCHOR_OPEN = rf"(?is)^<a\b{_ATTRIBUTES}>"
_ANCHOR_CLOSE = r"(?is)</a\s*>$"
_SELECT = rf"(?is)<select\b({_ATTRIBUTES})>(.*?)(?=</select\s*>|<select\b|\z)"
_OPTION = rf"(?is)<option\b({_ATTRIBUTES})>(.*?)(?=</option\s*>|<option\b|</select\b|\z)"
_TIME = rf"(?is)<time\b({_ATTRIBUTES})>"
_HIDDEN = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)"
# A cell may span as many columns; browsers stop at 1,000.
MOST_COLUMNS = 10_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _unquote(c: Column) -> Column:
    quoted = c.rlike(r"^(\"[^\"]*\"|'[^']*')$")
    return F.when(quoted, F.substr(c, F.lit(2), F.length(c) - 2)).otherwise(c)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def attribute(attributes: Column, name: str) -> Column:
    """An attribute's value without its quotes; null when absent."""
    names = F.transform(F.regexp_extract_all(attributes, F.lit(_ATTRIBUTE), F.lit(1)), F.lower)
    place = F.array_position(names, name).cast("int") - 1
    return _unquote(F.when(place >= 0, F.get(F.regexp_extract_all(attributes, F.lit(_ATTRIBUTE), F.lit(2)), place)))


def fragment_text(fragment: Column) -> Column:
    """Visible text of an HTML fragment: tags, comments and scripts removed, entities
    decoded, white space trimmed at both ends ('' when nothing is left)."""
    bare = F.when(F.instr(fragment, "<") > 0, F.regexp_replace(fragment, _MARKUP, "")).otherwise(fragment)
    return strip_whitespace(decode_entities(bare))


def cell_text(fragment: Column) -> Column:
    """Like :func:`fragment_text`, with empty text as null."""
    return F.nullif(fragment_text(fragment), F.lit(""))


def _is_open(edge: Column) -> Column:
    """Whether a stretch of a page begins with a ``<table>`` tag, not with a ``</table>``."""
    return F.substring(edge, 2, 1) != "/"


def _levels(edges: Column) -> Column:
    """The number of tables open after the tag that begins each stretch.

    A table inside a cell is nested. One that begins outside of any cell ends the table before it, as in browsers."""
    state = "struct<level: int, in_cell: boolean, levels: array<int>>"

    def step(before: Column, edge: Column) -> Column:
        last_tag = F.lower(F.try_element_at(F.regexp_extract_all(edge, F.lit(_PART_TAG), F.lit(1)), F.lit(-1)))
        level = F.when(_is_open(edge), F.when(before["in_cell"], before["level"] + 1).otherwise(F.greatest(before["level"], F.lit(1)))).otherwise(
            F.greatest(before["level"] - 1, F.lit(0))
        )
        in_cell = F.coalesce(last_tag.isin("td", "th"), ~_is_open(edge)) & (level > 0)
        return F.struct(level.alias("level"), in_cell.alias("in_cell"), F.concat(before["levels"], F.array(level)).alias("levels")).cast(state)

    start = F.struct(F.lit(0).alias("level"), F.lit(False).alias("in_cell"), F.array().cast("array<int>").alias("levels")).cast(state)
    return F.aggregate(edges, start, step, lambda end: end["levels"])


def _nested_tables(edges: Column, levels: Column) -> Column:
    """Tables of a page on which some lie inside others; of an inner table the outer one only keeps the text."""
    parts = F.transform(edges, lambda edge, i: F.struct(edge.alias("html"), F.get(levels, i).alias("level"), _is_open(edge).alias("open"), i.alias("at")))

    def table(part: Column, parts: Column) -> Column:
        level = part["level"]
        ends = F.filter(parts, lambda p: (p["at"] > part["at"]) & ((p["level"] < level) | (p["open"] & (p["level"] == level))))
        end = F.coalesce(F.get(ends, 0)["at"], F.size(parts))
        inside = F.slice(parts, part["at"] + 1, end - part["at"])
        text = lambda p: F.regexp_replace(p["html"], F.when(p["level"] == level, _TABLE_TAG).otherwise(_MARKUP), F.lit(""))
        return F.struct(
            (level - 1).alias("depth"), (~F.exists(inside, lambda p: p["level"] > level)).alias("innermost"), F.array_join(F.transform(inside, text), "").alias("html")
        )

    return _let(parts, lambda parts: F.transform(F.filter(parts, lambda part: part["open"]), lambda part: table(part, parts)))


def tables(html: Column | str) -> Column:
    """Every ``<table>`` of the page in order of its opening tag: ``array<struct<depth, innermost, html>>``.

    ``depth`` counts the tables around it, ``innermost`` ones hold no other table, and ``html`` is what lies inside. Tables in
    comments and scripts don't count.
    """
    html = _col(html)
    shown = F.when(html.rlike(r"(?i)<!--|<script\b|<style\b"), F.regexp_replace(html, _HIDDEN, "")).otherwise(html)
    parts = F.split(shown, _TABLE_EDGE)
    edges = F.filter(parts, lambda part: part.rlike(r"(?i)\A</?table\b"))

    def flat(edges: Column) -> Column:
        bare = lambda edge: F.regexp_replace(edge, _TABLE_TAG, "")
        return F.transform(F.filter(edges, _is_open), lambda edge: F.struct(F.lit(0).alias("depth"), F.lit(True).alias("innermost"), bare(edge).alias("html")))

    def found(edges: Column) -> Column:
        nested = F.exists(F.transform(edges, lambda edge, i: _is_open(edge) & F.coalesce(_is_open(F.get(edges, i + 1)), F.lit(False))), lambda both: both)
        return F.when(nested, _let(_levels(edges), lambda levels: _nested_tables(edges, levels))).otherwise(flat(edges))

    return _let(edges, found)


def html_tables(html: Column | str) -> Column:
    """Inner HTML of every ``<table>`` of the page, in order (see :func:`tables`)."""
    return tables(html)["html"]


def table_rows(table: Column) -> Column:
    """Inner HTML of every ``<tr>`` of a table, heading and body rows alike, in order."""
    return F.regexp_extract_all(table, F.lit(_ROW), F.lit(1))


def body_rows(table: Column) -> Column:
    """Rows inside the table's ``<tbody>`` sections; without one, every row after the first."""
    bodies = F.regexp_extract_all(table, F.lit(_TBODY), F.lit(1))
    rows = table_rows(table)
    return F.when(F.size(bodies) > 0, F.flatten(F.transform(bodies, table_rows))).otherwise(
        F.slice(rows, 2, F.greatest(F.size(rows) - 1, F.lit(0)))
    )


def _raw_cells(row: Column) -> Column:
    """Attributes and contents of a row's ``<td>``/``<th>`` cells, from two scans of the row with the same pattern."""
    # Zip first: a lambda that referred to the outer arrays would re-scan the row per cell.
    return F.arrays_zip(
        F.regexp_extract_all(row, F.lit(_CELL), F.lit(1)).alias("a"),
        F.regexp_extract_all(row, F.lit(_CELL), F.lit(2)).alias("c"),
    )


def cell_texts(row: Column) -> Column:
    """Cleaned texts of a row's cells, one for each cell."""
    return F.transform(_raw_cells(row), lambda cell: cell_text(cell["c"]))


def row_cells(row: Column) -> Column:
    """Cleaned texts of a row's cells; a ``colspan=n`` cell fills n positions."""

    def expand(cell: Column) -> Column:
        a = cell.getField("a")
        span = F.when(F.instr(F.lower(a), "colspan") > 0, F.regexp_extract(attribute(a, "colspan"), r"^\s*([0-9]+)", 1).try_cast("double"))
        span = F.least(F.greatest(F.coalesce(span, F.lit(1.0)), F.lit(1.0)), F.lit(float(MOST_COLUMNS))).cast("int")
        return F.array_repeat(cell_text(cell.getField("c")), span)

    # Most rows have no such cell, and one scan is enough for them.
    spanned = F.instr(F.lower(row), "colspan") > 0
    return F.when(spanned, F.flatten(F.transform(_raw_cells(row), expand))).otherwise(F.transform(F.regexp_extract_all(row, F.lit(_CELL), F.lit(2)), cell_text))


def table_grid(table: Column) -> Column:
    """``array<array<string>>``: every row of the table as its cell texts."""
    return F.transform(table_rows(table), row_cells)


def page_grid(html: Column | str, table_idx: int | Column) -> Column:
    """The grid of the page's ``table_idx``-th table (0-based); null when the page has fewer."""
    return table_grid(F.get(html_tables(html), table_idx))


def headed_grid(grid: Column, header_row: Column | int) -> tuple[Column, Column]:
    """Split a grid at its heading row (0-based): the named headings and the rows after it.

    Blank headings are named ``Unnamed: N`` after their position. Rows before the
    heading row are dropped; a grid too short for its heading row gives no rows.
    ``grid`` should be a column reference (see :func:`with_grid`), so that the page
    is parsed once, not once per use.
    """
    h = header_row if isinstance(header_row, Column) else F.lit(header_row)
    raw = F.get(grid, h)
    header = F.transform(raw, lambda x, i: F.coalesce(x, F.concat(F.lit("Unnamed: "), i.cast("string"))))
    body = F.when(raw.isNotNull(), F.slice(grid, h + 2, F.greatest(F.size(grid) - h - 1, F.lit(0))))
    return header, body


def with_grid(pages: DataFrame, html: str = "html", table_idx: int = 0, name: str = "_grid") -> DataFrame:
    """Add the grid of each page's ``table_idx``-th table as column ``name``.

    The grid gets its own projection; Spark does not inline an expensive expression
    that is used more than once, so every later use reads the parsed value.
    """
    return pages.withColumn(name, table_grid(F.get(html_tables(html), table_idx)))


def grid_cells(df: DataFrame, header: Column, body: Column, table_idx: int = 0, keep: list[str] | None = None) -> DataFrame:
    """Explode a headed grid into cells, one per (body row, heading position).

    Short rows give null cells; cells beyond the heading row's width are dropped.
    ``keep`` names input columns carried onto every cell.
    """
    keep = keep or []
    rows = df.select(*keep, header.alias("_header"), body.alias("_body"))
    rows = explode_array(rows, "_body", "_row", *keep, "_header", position="row_idx")
    cells = explode_array(
        rows.select(*keep, "row_idx", "_row", "_header", F.get("_header", 0).alias("label_header"), F.get("_row", 0).alias("label")),
        "_header",
        "header",
        *keep,
        "row_idx",
        "label_header",
        "label",
        "_row",
        position="col_idx",
    )
    return cells.select(
        *keep,
        F.lit(table_idx).cast("int").alias("table_idx"),
        F.col("row_idx").cast("int").alias("row_idx"),
        F.col("col_idx").cast("int").alias("col_idx"),
        "header",
        "label_header",
        "label",
        F.get("_row", F.col("col_idx")).alias("value"),
    )


def html_cells(
    pages: DataFrame,
    html: str = "html",
    table_idx: int = 0,
    header_row: Column | int = 0,
    keep: list[str] | None = None,
) -> DataFrame:
    """Cells of the ``table_idx``-th table of every page, headed at ``header_row``.

    ``header_row`` may be a Column, so each page can choose its own heading row.
    """
    staged = with_grid(pages, html, table_idx)
    header, body = headed_grid(F.col("_grid"), header_row)
    return grid_cells(staged, header, body, table_idx, keep)


def table_list(pages: DataFrame, keep: list[str], html: str = "html") -> DataFrame:
    """Every data table of every page, to choose the one that a job reads: ``table_idx, depth, row_count, heading``.

    Data tables hold no other table. ``table_idx`` counts all tables of the page, ``depth`` those around this one, and
    ``heading`` lists the texts of the first row's cells.
    """
    found = explode_array(pages.select(*keep, tables(html).alias("_tables")), "_tables", "_table", *keep, position="table_idx")
    rows = found.where("_table.innermost").select(*keep, "table_idx", "_table.depth", table_rows(F.col("_table.html")).alias("_rows"))
    first = F.coalesce(cell_texts(F.get("_rows", 0)), F.array().cast("array<string>"))
    return rows.select(*keep, F.col("table_idx").cast("int").alias("table_idx"), "depth", F.size("_rows").alias("row_count"), first.alias("heading"))


def page_links(html: Column | str) -> Column:
    """Every ``<a>`` of the page, in order: ``array<struct<href, text, markup>>``.

    ``href`` is the attribute without its quotes, null when absent; ``text`` the
    anchor's visible text ('' when empty); ``markup`` runs from ``<a`` to ``</a>``.
    """
    anchors = F.regexp_extract_all(_col(html), F.lit(_ANCHOR), F.lit(0))

    def link(a: Column) -> Column:
        tag = F.regexp_extract(a, _ANCHOR_OPEN, 0)
        inner = F.regexp_replace(F.regexp_replace(a, _ANCHOR_OPEN, ""), _ANCHOR_CLOSE, "")
        return F.struct(attribute(tag, "href").alias("href"), fragment_text(inner).alias("text"), a.alias("markup"))

    return F.transform(anchors, link)


def select_options(html: Column | str, select_id: str | None = None, most: int | None = None) -> Column:
    """Options of the drop-down with ``id=select_id`` (all drop-downs when None), in order, the first ``most`` if given:
    ``array<struct<value, label>>`` with the label trimmed."""
    html = _col(html)
    pairs = lambda scope, pattern: F.arrays_zip(
        F.regexp_extract_all(scope, F.lit(pattern), F.lit(1)).alias("a"), F.regexp_extract_all(scope, F.lit(pattern), F.lit(2)).alias("c")
    )
    if select_id is None:
        scope = html
    else:
        named = F.filter(pairs(html, _SELECT), lambda select: attribute(select["a"], "id") == select_id)
        scope = F.coalesce(F.get(named, 0)["c"], F.lit(""))

    def option(o: Column) -> Column:
        return F.struct(decode_entities(attribute(o["a"], "value")).alias("value"), fragment_text(o["c"]).alias("label"))

    found = pairs(scope, _OPTION)
    return F.transform(found if most is None else F.slice(found, 1, most), option)


def page_date(html: Column | str) -> Column:
    """Date part (before the first ``T``) of the first ``<time>`` tag's ``datetime``; null
    when the page has no ``<time>`` tag or the date is impossible."""
    value = attribute(F.regexp_extract(_col(html), _TIME, 1), "datetime")
    return iso_date(F.substring_index(value, "T", 1))
