"""Margins, front prices, pass-through, correlations and export values against plain Python versions. Rows are made up for the tests."""

import math
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations, product

import numpy as np
import pytest

from tidyfeed.plans import fuel, index_network, pump_prices
from tidyfeed.tables import SCHEMAS

STORE = "region string, price_date date, price double, year int, product string, report string, frequency string, url string"


def close(a, b):
    return a == b if a is None or b is None else math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def same_rows(got, want):
    """Whether two dictionaries of tuples agree, numbers up to rounding."""
    assert got.keys() == want.keys()
    for key in want:
        assert all(close(a, b) if isinstance(b, float) or b is None else a == b for a, b in zip(got[key], want[key], strict=True)), (key, got[key], want[key])


def test_tax_and_margin_sets_reports_side_by_side(spark):
    day, url = date(2019, 1, 7), "https://x.example/reports/north/2019/a.htm"
    row = lambda report, price, region="R", at=day, where=url: (region, at, price, 2019, "Diesel", report, "Weekly", where)
    rows = [row("Retail", 120.0), row("Retail", 121.5), row("Retail", 121.5), row("Retail excl tax", 90.0), row("Wholesale", None), row("Other", 5.0),
            row("Retail", 99.0, None), row("Retail", 99.0, at=None), row("Wholesale", 70.0, where="https://x.example/none"),
            row("Wholesale", 60.0, where="https://x.example/reports/south/reports/north/a.htm"), row("Retail excl tax", 50.0, where="/reports/south")]
    got = {(r.market, r.region): (r.retail, r.retail_excl_tax, r.wholesale, r.tax, r.margin) for r in pump_prices.tax_and_margin(spark.createDataFrame(rows, STORE)).collect()}
    assert got == {
        ("north", "R"): (121.5, 90.0, None, 31.5, None),
        (None, "R"): (None, None, 70.0, None, None),
        ("south", "R"): (None, 50.0, 60.0, None, -10.0),
    }


def test_pass_through_pairs_weeks_with_futures(spark):
    rng = np.random.default_rng(4)
    start = date(2019, 1, 7)
    weeks = [start + timedelta(7 * i) for i in range(30) if i not in (5, 6, 20)]
    pump = {day: round(float(rng.normal(100, 5)), 1) for day in weeks}
    changes = {start + timedelta(int(i)): round(float(rng.normal(0, 1)), 2) for i in rng.choice(250, 120, replace=False) - 80}
    prices = spark.createDataFrame(
        [(None, "R", day, "Diesel", "Weekly", price) for day, price in pump.items()] + [(None, "R", start, "Diesel", "Daily", 1.0)]
        + [("m", "flat", day, "Diesel", "Weekly", 9.0) for day in weeks], "market string, region string, price_date date, product string, frequency string, retail double")
    front = spark.createDataFrame([("C", day, change) for day, change in changes.items()] + [("C", start, None)], "contract string, trade_date date, change double")
    got = {(r.region, r.lag): (r.weeks, r.slope, r.correlation) for r in pump_prices.pass_through(prices, front).collect()}
    want = {}
    for lag in range(9):
        pairs = []
        for day in weeks:
            inside = [change for at, change in changes.items() if day - timedelta(7 * lag + 7) < at <= day - timedelta(7 * lag)]
            if day - timedelta(7) in pump and inside:
                pairs.append((round(sum(inside), 6), round(pump[day] - pump[day - timedelta(7)], 6)))
        if len(pairs) >= 3:
            x, y = map(np.array, zip(*pairs))
            want["R", lag] = (len(pairs), float(np.polyfit(x, y, 1)[0]), float(np.corrcoef(x, y)[0, 1]))
            want["flat", lag] = (len(pairs), None, None)
    same_rows(got, want)


def test_pass_through_compares_blocks_instead_of_joining_moves(spark, monkeypatch):
    monkeypatch.setattr(pump_prices, "PUMP_BLOCK", 2)
    monkeypatch.setattr(pump_prices, "FUTURES_BLOCK", 1)
    rng = np.random.default_rng(8)
    start = date(2019, 1, 7)
    # Regions move by chance, but R3 rises by the same amount in each of the first 15 weeks, which are all that contract C2 has.
    pump = {f"R{k}": {start + timedelta(7 * i): round(0.3 * i if k == 3 and i < 15 else float(rng.normal(100, 5)), 1) for i in range(30) if i % 11 != k} for k in range(5)}
    changes = {f"C{k}": {start + timedelta(i): round(float(rng.normal(0, 1)), 2) for i in range(1, 95 if k == 2 else 200, k + 1)} for k in range(3)}
    prices = spark.createDataFrame(
        [("m", region, day, "Diesel", "Weekly", price) for region, held in pump.items() for day, price in held.items()],
        "market string, region string, price_date date, product string, frequency string, retail double")
    front = spark.createDataFrame([(name, day, change) for name, held in changes.items() for day, change in held.items()], "contract string, trade_date date, change double")
    found = pump_prices.pass_through(prices, front)
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    want = {}
    for (contract, held), (region, known), lag in product(changes.items(), pump.items(), range(9)):
        pairs = []
        for day in known:
            inside = [change for at, change in held.items() if day - timedelta(7 * lag + 7) < at <= day - timedelta(7 * lag)]
            if day - timedelta(7) in known and inside:
                pairs.append((round(sum(inside), 6), round(known[day] - known[day - timedelta(7)], 6)))
        if len(pairs) >= 3:
            x, y = map(np.array, zip(*pairs))
            still = np.ptp(x) == 0 or np.ptp(y) == 0
            want[contract, region, lag] = (len(pairs), None, None) if still else (len(pairs), float(np.polyfit(x, y, 1)[0]), float(np.corrcoef(x, y)[0, 1]))
    assert want["C2", "R3", 0][1:] == (None, None) and want["C1", "R3", 0][1] is not None
    same_rows({(r.contract, r.region, r.lag): (r.weeks, r.slope, r.correlation) for r in found.collect()}, want)


@pytest.fixture(scope="module")
def quotes():
    """Eleven tickers with gaps, one without movement, one with a zero close, and repeated bars."""
    rng = np.random.default_rng(6)
    rows = []
    for number in range(11):
        for day in sorted(rng.choice(60, 40, replace=False).tolist()):
            price = 5.0 if number == 3 else 0.0 if number == 4 and day % 9 == 0 else round(float(rng.normal(50, 2)), 2)
            rows += [(f"T{number}.TO", date(2018, 1, 1) + timedelta(day), price)] * (1 + (day % 13 == 0))
    return rows + [("T1.TO", date(2018, 1, 1) + timedelta(3), 1.0), ("T1.TO", date(2011, 1, 1), 1.0), ("T0.TO", date(2018, 6, 1), 9.0)]


def correlations(quotes, lists):
    closes = defaultdict(dict)
    for ticker, day, price in quotes:
        if day.year >= 2012:
            closes[ticker][day] = max(price, closes[ticker].get(day, price))
    gains = {}
    for ticker, held in closes.items():
        days = sorted(held)
        gains[ticker] = {b: held[b] / held[a] - 1 for a, b in zip(days, days[1:]) if held[a] != 0}
    want = {}
    for file_id, tickers in lists.items():
        for a, b in combinations(sorted(set(tickers)), 2):
            days = sorted(gains.get(a, {}).keys() & gains.get(b, {}).keys())
            if len(days) >= 2:
                x, y = ([gains[ticker][day] for day in days] for ticker in (a, b))
                still = len(set(x)) == 1 or len(set(y)) == 1
                want[file_id, a, b] = (len(days), None if still else float(np.corrcoef(x, y)[0, 1]))
    return want


@pytest.mark.parametrize("block", [64, 3])
def test_correlations_and_tree(spark, quotes, block, monkeypatch):
    monkeypatch.setattr(index_network, "BLOCK", block)
    lists = {1: [f"T{i}" for i in range(11)] + ["T2", "none"], 2: ["T5", "T6", None], 3: ["T7"]}
    members = spark.createDataFrame([(file_id, symbol) for file_id, symbols in lists.items() for symbol in symbols], "file_id long, symbol string")
    bars = spark.createDataFrame(quotes, "ticker string, bar_date date, close double")
    edges = index_network.return_correlations(members, bars)
    want = correlations(quotes, {file_id: [f"{symbol}.TO" for symbol in symbols if symbol] for file_id, symbols in lists.items()})
    same_rows({(r.file_id, r.ticker_a, r.ticker_b): (r.days, r.correlation) for r in edges.collect()}, want)

    kept, groups = {}, {}
    for (file_id, a, b), (_, value) in sorted(want.items(), key=lambda item: (-round(item[1][1] or 0, 9), item[0][1:])):
        if value is not None:
            left, right = (groups.setdefault((file_id, ticker), {ticker}) for ticker in (a, b))
            if left is not right:
                left |= right
                for ticker in right:
                    groups[file_id, ticker] = left
                kept[file_id, a, b] = None
    got = {(r.file_id, r.ticker_a, r.ticker_b): r.group_ticker for r in index_network.strongest_tree(edges).collect()}
    assert got == {key: min(groups[key[:2]]) for key in kept}


def test_price_history_tells_what_was_known_when(spark):
    """Pages bring, change, blank and leave out prices; two come at one time, and one has no rows at all."""
    rng = np.random.default_rng(11)
    pages, known = [], {}
    for number in range(40):
        url, at = f"u{number % 3}", datetime(2016, 3, 1 + number // 4)
        cells = {(region, day): [None, "100", "101"][rng.integers(0, 3)] for region in "RST" for day in ("1/4", "1/11") if rng.random() < 0.7}
        regions = [region for region in "RST" if any(region == r for r, _ in cells)] if number != 17 else []
        rows = "".join(f"<tr><td>{r}</td>" + "".join(f"<td>{cells.get((r, day)) or ''}</td>" for day in ("1/4", "1/11")) + "</tr>" for r in regions)
        html = f"<table><tr><th>Region</th><th>1/4</th><th>1/11</th></tr>{rows}</table>"
        pages.append((number, url, "m", "Diesel", "Wholesale", "Weekly", 2016, at, 200, html))
        if regions:
            known[url, at] = {(r, date(2016, 1, int(day[2:]))): float(cells[r, day]) if cells.get((r, day)) else None for r in regions for day in ("1/4", "1/11")}
    found = fuel.price_history(spark.createDataFrame(pages, SCHEMAS["fuel_pages"])).collect()
    assert len({(r.url, r.region, r.price_date, r.valid_from) for r in found}) == len(found)
    for moment in (datetime(2016, 3, 1 + i // 2, 12 * (i % 2)) for i in range(24)):
        for url in ("u0", "u1", "u2"):
            latest = max((at for u, at in known if u == url and at <= moment), default=None)
            now = {(r.region, r.price_date): r.price for r in found if r.url == url and r.valid_from <= moment and (r.valid_to is None or moment < r.valid_to)}
            assert now == known.get((url, latest), {}), (url, moment)
    ends = {(r.url, r.region, r.price_date, r.valid_to): r.price for r in found}
    assert not any((r.url, r.region, r.price_date, r.valid_from) in ends and ends[r.url, r.region, r.price_date, r.valid_from] == r.price for r in found)
