"""Independent, single-machine implementations used only by the tests.

They share no code with the library: tables are read with Python's ``html.parser``,
CSV with the ``csv`` module, and every rule is applied row by row in plain Python.
"""

from __future__ import annotations

import csv
import io
import re
from collections import Counter
from html.parser import HTMLParser

import regex


class _Tables(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables: list[list[list[tuple[str, int]]]] = []
        self.depth_skip = 0
        self.row = None
        self.cell = None

    def _end_cell(self):
        if self.cell is not None and self.row is not None:
            self.row.append(("".join(self.cell[0]), self.cell[1]))
        self.cell = None

    def _end_row(self):
        self._end_cell()
        if self.row is not None and self.tables:
            self.tables[-1].append(self.row)
        self.row = None

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.depth_skip += 1
        elif tag == "table":
            self._end_row()
            self.tables.append([])
        elif tag == "tr":
            self._end_row()
            self.row = []
        elif tag in ("td", "th"):
            self._end_cell()
            if self.row is None:
                self.row = []
            span = 1
            for k, v in attrs:
                if k == "colspan" and v and v.strip().isdigit():
                    span = max(1, min(int(v.strip()), 1000))
            self.cell = ([], span)

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self.depth_skip = max(0, self.depth_skip - 1)
        elif tag in ("td", "th"):
            self._end_cell()
        elif tag in ("tr", "thead", "tbody", "tfoot"):
            self._end_row()
        elif tag == "table":
            self._end_row()

    def handle_data(self, data):
        if self.cell is not None and not self.depth_skip:
            self.cell[0].append(data)

    def close(self):
        super().close()
        self._end_row()


def clean(text: str) -> str | None:
    t = text.strip()
    return t or None


def page_grid(html: str | None, table_idx: int = 0) -> list[list[str | None]] | None:
    if html is None:
        return None
    p = _Tables()
    p.feed(html)
    p.close()
    if len(p.tables) <= table_idx:
        return None
    grid = []
    for row in p.tables[table_idx]:
        cells = []
        for text, span in row:
            cells.extend([clean(text)] * span)
        grid.append(cells)
    return grid


def grid_cells(grid, header_row):
    """Cells as (row_idx, col_idx, header, label_header, label, value)."""
    if grid is None or len(grid) <= header_row:
        return []
    header = [h if h is not None else f"Unnamed: {i}" for i, h in enumerate(grid[header_row])]
    out = []
    for r, row in enumerate(grid[header_row + 1:]):
        label = row[0] if row else None
        for c, h in enumerate(header):
            out.append((r, c, h, header[0] if header else None, label, row[c] if c < len(row) else None))
    return out


NUMBER = re.compile(r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$")


def number(text):
    if text is None:
        return None
    t = text.strip()
    return float(t) if NUMBER.match(t) else None


def fuel_long_form(page):
    """The long rows of one fuel page, following the job's rules literally."""
    import datetime as dt

    h = 0 if page["year"] in (2015, 2016) else 2
    cells = grid_cells(page_grid(page["html"]), h)
    if not cells:
        return []
    width = max(c[1] for c in cells) + 1
    header = {c[1]: c[2] for c in cells}
    rows: dict[int, list] = {}
    for r, c, _, lh, label, value in cells:
        rows.setdefault(r, [None] * width)[c] = value
    label_header = header[0]
    keep_cols = [i for i in range(1, width) if header[i] != "Average"]
    body = [rows[r] for r in sorted(rows)]
    body = [r for r in body if r[0] != label_header and not (r[0] or "").startswith("Legend:") or r[0] is None]
    body = [r for r in body if not (r[0] is not None and (r[0] == label_header or r[0].startswith("Legend:")))]
    report, freq, year = page["report"], page["frequency"], page["year"]
    retail = report in ("Retail", "Retail excl tax") and freq in ("Daily", "Weekly")
    wholesale_daily = report == "Wholesale" and freq == "Daily"
    if retail:
        body = [r for r in body if any(r[i] is not None for i in [0] + keep_cols)]
        keep_cols = [i for i in keep_cols if any(r[i] is not None for r in body)]

    def date_of(text, monthly):
        try:
            if monthly:
                m = re.match(r"^([0-9]{1,2})/", text or "")
                return dt.date(year, int(m.group(1)), 1) if m else None
            m = re.match(r"^([0-9]{1,2})/([0-9]{1,2})$", text or "")
            return dt.date(year, int(m.group(1)), int(m.group(2))) if m else None
        except ValueError:
            return None

    out = []
    for r in body:
        for i in keep_cols:
            if wholesale_daily:
                if r[0] is None or r[i] is None:
                    continue
                m = re.match(r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", r[0])
                try:
                    d = dt.date(int(m.group(3)), int(m.group(1)), int(m.group(2))) if m else None
                except ValueError:
                    d = None
                region = header[i]
            else:
                d = date_of(header[i], freq == "Monthly")
                region = r[0]
            out.append((region, d, number(r[i]), year, page["product"], report, freq, page["url"]))
    return out


def fuel_loads(pages, store_rows):
    """``page, rows extracted, rows added`` of every fetch, in (fetched_at, page_id) order."""
    held = set(store_rows)
    for page in sorted(pages, key=lambda p: (p["fetched_at"], p["page_id"])):
        if page["status"] == 200:
            rows = fuel_long_form(page)
            new = [r for r in rows if r not in held]
            held.update(new)
            yield page, rows, new


def fuel_prices(pages, store_rows):
    """Rows added by all fetches."""
    return [row for _, _, new in fuel_loads(pages, store_rows) for row in new]


def sections(text: str | None) -> list[str]:
    if text is None:
        return []
    lines = [l.strip() for l in re.split(r"\r\n|\r|\n", text.strip())]
    out = []
    for i, l in enumerate(lines):
        if l == "Comment:":
            for j in range(i + 1, len(lines)):
                if lines[j] == "":
                    out.append(" ".join(lines[i + 1:j]))
                    break
    return out


def term_counts(texts, stop):
    c = Counter()
    for t in texts:
        for w in regex.findall(r"\p{L}{2,}", t):
            if w not in stop:
                c[w] += 1
    return c


def csv_records(text: str):
    return list(csv.reader(io.StringIO(text)))
