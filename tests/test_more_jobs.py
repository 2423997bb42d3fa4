"""More jobs held against independent Python implementations over whole test tables."""

import csv
import datetime as dt
import io
import os
import re
from collections import Counter

import pytest

import bruteforce as bf
from tidyfeed.plans import assays, fuel, index, refinery
from tidyfeed.tables import read_table

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_dir):
    path = f"{data_dir}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip("tables absent")
    return path


def bag(rows):
    return Counter(tuple(r) for r in rows)


def first_option(html):
    m = re.search(r'<select[^>]*id="cmeTradeDate"[^>]*>(.*?)(?:</select>|$)', html, re.S)
    if not m:
        return None
    o = re.search(r"<option[^>]*>(.*?)(?:</option>|<option|$)", m.group(1), re.S)
    return o.group(1).strip() if o else None


def trade(label):
    if label is None:
        return None, ""
    m = re.search(r",\s*([0-9]{1,2}) (\w{3}) ([0-9]{4})", label)
    d = None
    if m and m.group(2) in MONTHS:
        try:
            d = dt.date(int(m.group(3)), MONTHS.index(m.group(2)) + 1, int(m.group(1)))
        except ValueError:
            d = None
    i, j = label.find("("), label.find(")")
    status = label[i + 1:j].strip() if i >= 0 and j > i else ""
    return d, status


def parse_csv_file(text):
    lines = [l for l in re.split(r"\r\n|\r|\n", text) if l.strip()]
    return [next(csv.reader(io.StringIO(l))) if l else [""] for l in lines]


def test_refinery_capacity(spark, tables):
    files = read_table(spark, tables, "landed_files").toPandas()
    ids = ["Country", "Latitude", "Longitude", "Facility Name", "Owner Name (Company)", "State / Province / Territory", "Type"]
    expected = []
    for f in files[files.kind == "refineries"].itertuples():
        recs = parse_csv_file(f.text)
        header, rows = recs[0], recs[1:]
        for r in rows:
            def get(name):
                i = header.index(name) if name in header else -1
                return (r[i] or None) if 0 <= i < len(r) else None

            base = [get(n) for n in ids]
            base[1], base[2] = bf.number(base[1]), bf.number(base[2])
            for i, h in enumerate(header):
                if h in ids:
                    continue
                label = h.split("(")[0].strip()
                a, b = h.find("("), h.find(")")
                unit = h[a + 1:b].strip() if a >= 0 and b > a else ""
                v = r[i] if i < len(r) and r[i] != "" else None
                expected.append((*base, label, bf.number(v), unit))
    assert bag(refinery.refinery_capacity(spark, tables).collect()) == bag(expected)
    distilled = [row for row in expected if (row[0], row[6], row[7]) == ("Canada", "Refinery", "Atmospheric Distillation")]
    assert distilled
    assert bag(refinery.refinery_canada_distillation(spark, tables).collect()) == bag(distilled)


def test_assays(spark, tables):
    files = read_table(spark, tables, "landed_files").toPandas()
    for route, measures, job in (("crude", assays.CRUDE_MEASURES, assays.crude_assays), ("condensate", assays.CONDENSATE_MEASURES, assays.condensate_assays)):
        expected = []
        for f in files[files.kind == "assay"].itertuples():
            code = re.sub(r"\.CSV$", "", f.url.rsplit("/", 1)[-1])
            if (code in assays.CONDENSATE_CODES) != (route == "condensate"):
                continue
            recs = parse_csv_file(f.text)
            header = recs[0]
            for r in recs[1:]:
                def get(name):
                    i = header.index(name) if name in header else -1
                    return (r[i] or None) if 0 <= i < len(r) else None

                s = get("Sample Date")
                try:
                    d = dt.date.fromisoformat(s) if s and re.match(r"^\d{4}-\d{2}-\d{2}$", s) else None
                except ValueError:
                    d = None
                expected.append((code, d, *[get(h) for h in measures.values()]))
        assert bag(job(spark, tables).collect()) == bag(expected)


def test_price_revisions(spark, tables):
    pages = read_table(spark, tables, "fuel_pages").toPandas()
    ok = pages[pages.status == 200].sort_values(["fetched_at", "page_id"])
    latest = ok.groupby("url").tail(1)
    fetched, stored = {}, {}
    for p in latest.to_dict("records"):
        for r in bf.fuel_long_form(p):
            if r[0] is None or r[1] is None:
                continue
            key = (r[0], r[1], r[4], r[5], r[6], r[7])
            fetched.setdefault(key, set())
            if r[2] is not None:
                fetched[key].add(r[2])
    for r in read_table(spark, tables, "fuel_store").select(*fuel.STORE_COLUMNS).collect():
        if r[0] is None or r[1] is None:
            continue
        key = (r[0], r[1], r[4], r[5], r[6], r[7])
        stored.setdefault(key, set())
        if r[2] is not None:
            stored[key].add(r[2])
    expected = [(*k, sorted(stored[k]), sorted(fetched[k])) for k in fetched if k in stored and sorted(stored[k]) != sorted(fetched[k])]
    got = [(*r[:6], list(r[6]), list(r[7])) for r in fuel.fuel_price_revisions(spark, tables).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, expected))


def test_index_panel(spark, tables):
    members = index.index_members(spark, tables).toPandas()
    bars = read_table(spark, tables, "quote_bars").toPandas().drop_duplicates()
    bars = bars[(bars.bar_date >= dt.date(2012, 1, 1)) & (bars.bar_date <= dt.date(2019, 12, 31))]
    by_ticker = {}
    for b in bars.itertuples():
        by_ticker.setdefault(b.ticker, {}).setdefault(b.bar_date, []).append(b)
    expected = Counter()
    days = [dt.date(2012, 1, 1) + dt.timedelta(days=i) for i in range((dt.date(2019, 12, 31) - dt.date(2012, 1, 1)).days + 1)]
    for m in members.itertuples():
        t = f"{m.symbol}.TO" if m.symbol is not None else None
        if t not in by_ticker:
            continue
        for d in days:
            for b in by_ticker[t].get(d, [None]):
                vals = (None,) * 6 if b is None else (b.open, b.high, b.low, b.close, b.adj_close, b.volume)
                vals = tuple(None if v is None or v != v else (int(v) if i == 5 else float(v)) for i, v in enumerate(vals))
                expected[(d, t, m.constituent_name, *vals)] += 1
    got = Counter(tuple(r) for r in index.index_prices(spark, tables).collect())
    assert got == expected


class _Anchors(__import__("html.parser").parser.HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.anchors, self.current = [], None

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            if self.current is not None:
                self.anchors.append(self.current)
            self.current = [dict(attrs).get("href"), []]

    def handle_endtag(self, tag):
        if tag == "a" and self.current is not None:
            self.anchors.append(self.current)
            self.current = None

    def handle_data(self, data):
        if self.current is not None:
            self.current[1].append(data)


def anchors(html):
    p = _Anchors()
    p.feed(html)
    p.close()
    if p.current is not None:
        p.anchors.append(p.current)
    return [(h, "".join(t).strip()) for h, t in p.anchors]


def test_place_names(spark, tables):
    import json

    from tidyfeed.plans import places

    resp = read_table(spark, tables, "api_responses").toPandas()
    codes = [d for b in resp[(resp.endpoint == "provinces") & (resp.status == 200)].body for d in json.loads(b).get("definitions") or []]
    prio = {"MUN1": 1, "CITY": 2, "UTM": 3, "LTM": 4, "TOWN": 5}
    expected = []
    for b in resp[(resp.endpoint == "places") & (resp.status == 200)].body:
        for it in json.loads(b).get("items") or []:
            def code(k):
                v = it.get(k)
                return v.get("code") if isinstance(v, dict) else None

            base = (it.get("name"), code("status"), code("concise"), it.get("location"), code("province"),
                    None if it.get("latitude") is None else float(it["latitude"]), None if it.get("longitude") is None else float(it["longitude"]))
            matches = [c for c in codes if c.get("code") is not None and c.get("code") == base[4]]
            for c in matches or [{}]:
                expected.append((*base, c.get("code"), c.get("term"), c.get("description"), prio.get(base[2], 6)))
    assert bag(places.place_names(spark, tables).collect()) == bag(expected)


def month_of(label):
    m = re.match(r"^([A-Z][a-z]{2})-([0-9]{4})$", label or "")
    return dt.date(int(m.group(2)), MONTHS.index(m.group(1)) + 1, 1) if m and m.group(1) in MONTHS else None


def test_place_request_grid(spark, tables):
    import json

    from tidyfeed.plans import places

    resp = read_table(spark, tables, "api_responses").toPandas().sort_values("response_id")
    urls, seen = [], set()
    for b in resp[(resp.endpoint == "provinces") & (resp.status == 200)].body:
        for d in json.loads(b).get("definitions") or []:
            code = d.get("code")
            if code is None:
                continue
            types = [None] if code == "12" else ["CITY", "TOWN", "MUN1", "UTM"]
            for t in types:
                u = f"https://geo.example.gc/api/v2/names?province={code}&num=1000" + (f"&concise={t}" if t else "")
                if u not in seen:
                    seen.add(u)
                    urls.append(u)
    urls += [f"https://geo.example.gc/api/v2/names?q={t}&num=1000" for t in ["Port", "Saint", "Mount", "Fort", "Lake"]]
    got = [r.url for r in places.place_request_grid(spark, tables).orderBy("position").collect()]
    assert got == urls


def test_index_status_and_coverage(spark, tables):
    members = index.index_members(spark, tables).toPandas()
    bars = read_table(spark, tables, "quote_bars").toPandas()
    bars = bars[(bars.bar_date >= dt.date(2012, 1, 1)) & (bars.bar_date <= dt.date(2019, 12, 31))]
    have = set(bars.ticker)
    status = [(m.file_id, f"{m.symbol}.TO" if m.symbol is not None else None, (f"{m.symbol}.TO" in have) if m.symbol is not None else False)
              for m in members.itertuples()]
    assert bag(index.index_fetch_status(spark, tables).collect()) == bag(status)
    per = {}
    for f, _, ok in status:
        a, s = per.get(f, (0, 0))
        per[f] = (a + 1, s + int(ok))
    want = {(f, a, s, s / a) for f, (a, s) in per.items()}
    assert set(tuple(r) for r in index.index_coverage(spark, tables).collect()) == want
