"""Worksheets of ``.xlsx`` workbooks, read row by row.

A workbook is a zip of XML parts, which Spark cannot open natively, so the decoding runs on the executors with the
standard library. A long sheet is unpacked and parsed as a stream: only its shared strings and a batch of rows are
held at a time, however long it is. Short ones are parsed in one go, which is faster. No row is given before the sheet was read to its end, so a damaged one gives one
row with the error and none of its cells; only sheets longer than a batch are read again for that. Shared strings, inline strings, formula strings and plain values are
read; a cell left out of the sheet is null.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyfeed.functions.text import strip_whitespace
from tidyfeed.operators.arrays import explode_array

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_RELATION = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PACKAGE = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_REF = re.compile(r"^([A-Z]+)([0-9]+)$")
# What unpacking and parsing raise on damaged files.
DAMAGE = (zipfile.BadZipFile, zlib.error, ET.ParseError, KeyError, ValueError, IndexError, EOFError, NotImplementedError)
ROWS_PER_BATCH = 1000
# Unpacked bytes of a part that is parsed in one go.
SHORT_PART = 2 << 20

Row = list[str | None]


@lru_cache(maxsize=1 << 16)
def _column_index(reference: str) -> int | None:
    """0-based column of a cell reference like ``B7``; None if it is none."""
    match = _REF.match(reference)
    if not match:
        return None
    n = 0
    for ch in match.group(1):
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node: ET.Element) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _elements(file: zipfile.ZipFile, part: str, name: str) -> Iterator[ET.Element]:
    """The elements of one name of an XML part, each forgotten once it is used."""
    with file.open(part) as stream:
        if file.getinfo(part).file_size <= SHORT_PART:
            yield from ET.parse(stream).iter(_MAIN + name)
            return
        events = ET.iterparse(stream, events=("start", "end"))
        _, root = next(events)
        parents = [root]
        for event, node in events:
            if event == "start":
                parents.append(node)
            else:
                parents.pop()
                if node.tag == _MAIN + name:
                    yield node
                    parents[-1].clear()


def _sheet_part(file: zipfile.ZipFile, sheet: str) -> str:
    """Name of the part that holds a worksheet."""
    ids = [s.get(f"{_RELATION}id") for s in ET.fromstring(file.read("xl/workbook.xml")).iter(f"{_MAIN}sheet") if s.get("name") == sheet]
    relations = {r.get("Id"): r.get("Target") for r in ET.fromstring(file.read("xl/_rels/workbook.xml.rels")).iter(f"{_PACKAGE}Relationship")}
    if not ids:
        raise KeyError(f"no sheet {sheet}")
    target = relations[ids[-1]]
    return target.lstrip("/") if target.startswith("/") else f"xl/{target}"


def _value(cell: ET.Element, shared: list[str]) -> str | None:
    if cell.get("t") == "inlineStr":
        node = cell.find(f"{_MAIN}is")
        return _text(node) if node is not None else None
    value = cell.find(f"{_MAIN}v")
    if value is None:
        return None
    return shared[int(value.text)] if cell.get("t") == "s" else value.text


def sheet_rows(data: bytes, sheet: str) -> Iterator[Row]:
    """The rows of a worksheet in order, empty ones for those left out. Raises one of ``DAMAGE`` if it can't be read."""
    with zipfile.ZipFile(io.BytesIO(data)) as file:
        part = _sheet_part(file, sheet)
        shared = [_text(item) for item in _elements(file, "xl/sharedStrings.xml", "si")] if "xl/sharedStrings.xml" in file.namelist() else []
        following = 0
        for row in _elements(file, part, "row"):
            # Rows and cells may leave out their reference; they then follow the one before.
            place = int(row.get("r", following + 1)) - 1
            if place < following:
                raise ValueError("rows out of order")
            yield from ([] for _ in range(place - following))
            following = place + 1
            cells: Row = []
            for cell in row.iter(f"{_MAIN}c"):
                column = _column_index(cell.get("r", ""))
                if column is None:
                    column = len(cells)
                cells += [None] * (column + 1 - len(cells))
                cells[column] = _value(cell, shared)
            yield cells


def checked_rows(data: bytes | None, sheet: str) -> tuple[Iterable[Row], str | None]:
    """The rows of a worksheet, and why it can't be read to its end; null if it can."""
    try:
        reader = sheet_rows(data or b"", sheet)
        first = list(islice(reader, ROWS_PER_BATCH))
        longer = sum(1 for _ in reader)
    except DAMAGE as error:
        return [], f"{type(error).__name__}: {error}"
    return sheet_rows(data, sheet) if longer else first, None


def workbook_rows(files: DataFrame, sheet: str, keep: list[str], header_row: Column | int = 0, content: str = "content") -> DataFrame:
    """``keep`` columns with ``row_idx, cells, header, error``: the rows after the heading row of each workbook's named sheet.

    ``header`` is the heading row, which may be chosen by a Column over the kept columns. A workbook that can't be read gives one row, with
    its ``error`` and no cells; a readable one gives rows only.
    """
    heading = header_row if isinstance(header_row, Column) else F.lit(header_row)
    read = files.select(*keep, F.col(content).alias("_content"), heading.cast("int").alias("_heading"))
    added = "row_idx int, cells array<string>, header array<string>, error string"
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in files.select(*keep).schema.fields), added])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int32(), pa.list_(pa.string()), pa.list_(pa.string()), pa.string()]
        for batch in batches:
            for i in range(batch.num_rows):
                data, heading = batch["_content"][i].as_py(), batch["_heading"][i].as_py()

                def out(found: list[tuple]) -> pa.RecordBatch:
                    columns = [batch[name].take(pa.array([i] * len(found), pa.int64())) for name in keep]
                    columns += [pa.array([row[k] for row in found], kind) for k, kind in enumerate(kinds)]
                    return pa.record_batch(columns, [*keep, "row_idx", "cells", "header", "error"])

                sheet_lines, error = checked_rows(data, sheet)
                if error:
                    yield out([(None, None, None, error)])
                    continue
                found, header = [], []
                for place, cells in enumerate(sheet_lines):
                    if place == heading:
                        header = cells
                    elif place > heading:
                        found.append((place - heading - 1, cells, header, None))
                    if len(found) == ROWS_PER_BATCH:
                        yield out(found)
                        found = []
                yield out(found)

    named = lambda header: F.transform(clean_row(header), lambda text, i: F.coalesce(text, F.concat(F.lit("Unnamed: "), i.cast("string"))))
    return read.mapInArrow(rows, schema).withColumns({"cells": clean_row(F.col("cells")), "header": named(F.col("header"))})


def clean_row(row: Column) -> Column:
    """Cell texts trimmed (Unicode white space included), empty as null."""
    return F.transform(row, lambda text: F.nullif(strip_whitespace(text), F.lit("")))


def excel_cells(files: DataFrame, sheet: str, header_row: Column | int, keep: list[str], content: str = "content") -> DataFrame:
    """Cells of a named sheet of every readable workbook, headed at ``header_row`` (may be a Column
    over the kept columns), with the same cell rules as HTML tables."""
    rows = workbook_rows(files, sheet, keep, header_row, content).where("error IS NULL")
    cells = explode_array(rows, "header", "_text", *keep, "row_idx", "cells", "header", position="col_idx")
    return cells.select(
        *keep, F.lit(0).alias("table_idx"), "row_idx", F.col("col_idx").cast("int").alias("col_idx"), F.col("_text").alias("header"),
        F.get("header", 0).alias("label_header"), F.get("cells", 0).alias("label"), F.get("cells", F.col("col_idx")).alias("value"),
    )
