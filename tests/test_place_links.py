"""Nearest refineries and places of price regions against plain Python versions. Odd rows are made up for the tests."""

import math
import random
import re
import unicodedata

from tidyfeed.plans import place_links, places, refinery
from tidyfeed.tables import read_table

SITE = "facility_name string, latitude double, longitude double"
PLACE = "name string, province_code string, location string, latitude double, longitude double, priority int"


def km(a, b):
    apart = abs(a[1] - b[1])
    east = math.sin(math.radians(min(apart, 360 - apart)) / 2)
    part = math.sin(math.radians(a[0] - b[0]) / 2) ** 2 + math.cos(math.radians(a[0])) * math.cos(math.radians(b[0])) * east**2
    return 2 * 6371 * math.asin(math.sqrt(min(part, 1)))


def on_earth(latitude, longitude):
    return latitude is not None and longitude is not None and abs(latitude) <= 90 and abs(longitude) <= 180


def check_nearest(named, sites):
    got = {(r.name, r.province_code, r.latitude, r.longitude): r for r in place_links.nearest_sites(named, sites).collect()}
    plants = {(r.latitude, r.longitude, r.facility_name) for r in sites.collect() if on_earth(r.latitude, r.longitude)}
    at = {(r.name, r.province_code, r.latitude, r.longitude) for r in named.collect() if on_earth(r.latitude, r.longitude)}
    assert got.keys() == (at if plants else set())
    for key, row in got.items():
        away, _, name = min((round(km(key[2:], p), 6), p[2] is None, p[2] or "") for p in plants)
        assert (row.facility_name or "") == name and abs(row.distance_km - away) < 1e-5, (key, row, name, away)


def test_nearest_refineries_of_all_places(spark, sf01):
    check_nearest(places.place_names(spark, sf01), refinery.refinery_capacity(spark, sf01).where("type = 'Refinery'"))


def test_nearest_site_across_the_date_line_and_poles(spark):
    draw = random.Random(5)
    anywhere = lambda: (draw.uniform(-90, 90), draw.uniform(-180, 180))
    corners = [(0.0, 180.0), (0.0, -180.0), (90.0, 0.0), (-90.0, 77.0), (0.0, 0.0), (None, 3.0), (91.0, 0.0), (0.0, 180.5)]
    named = [(f"p{i % 90}", None if i % 7 == 0 else "35", "x", *at, 1) for i, at in enumerate(corners * 2 + [anywhere() for _ in range(300)])]
    sites = [(f"s{i}", *at) for i, at in enumerate([anywhere() for _ in range(6)] + [(44 + draw.random(), -80 + draw.random()) for _ in range(40)])]
    sites += [("b", 0.0, 170.0), ("a", 0.0, -170.0), (None, 0.0, -170.0), (None, 10.0, 10.0), ("c", None, 1.0), ("c", 0.0, 181.0)]
    named = spark.createDataFrame(named, PLACE)
    for count in (len(sites), 1, 0):
        check_nearest(named, spark.createDataFrame(sites[-count:] if count else [], SITE))
    check_nearest(named.limit(0), spark.createDataFrame(sites, SITE))


def plain(name):
    bare = "".join(c for c in unicodedata.normalize("NFD", name.lower()) if unicodedata.category(c)[0] != "M")
    return re.sub(r"[-\s]+", " ", bare).strip()


def edits(a, b):
    """0 or 1, or None if more edits are needed."""
    if a == b:
        return 0
    short, long = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return 1 if len(long) - len(short) <= 1 and short[i + (len(short) == len(long)) :] == long[i + 1 :] else None


def check_regions(prices, named):
    got = {(r.market, r.region): r for r in place_links.region_places(prices, named).collect()}
    rows = [r for r in named.select("name", "province_code", "location", "latitude", "longitude", "priority").distinct().collect() if r.name]
    spelled = {}
    for r in rows:
        spelled.setdefault(plain(r.name), []).append(r)
    last = lambda value: (value is None, value or 0 if not isinstance(value, str) else value)
    regions = {(re.split("/reports/", r.url, maxsplit=1)[-1].split("/")[0] if "/reports/" in r.url else None, r.region) for r in prices.select("url", "region").distinct().collect() if r.region is not None}
    assert got.keys() == regions
    for key, row in got.items():
        name = plain(key[1])
        fits = [(n, r) for other, held in spelled.items() if name and other and (n := edits(name, other)) is not None for r in held]
        rank = lambda fit: (fit[0], fit[1].priority, *(last(fit[1][c]) for c in ("province_code", "location", "latitude", "longitude", "name")))
        best = min(fits, key=rank, default=None)
        want = (best[1].name, best[1].province_code, best[1].latitude, best[1].longitude, best[1].priority, best[0]) if best else (None,) * 6
        assert tuple(row)[2:8] == want, (key, row, want)
        assert row.matches == len({(r.name, r.province_code, r.latitude, r.longitude) for _, r in fits})


def test_places_of_all_price_regions(spark, sf01):
    check_regions(read_table(spark, sf01, "fuel_store"), places.place_names(spark, sf01))


def test_region_names_one_edit_apart(spark):
    draw = random.Random(11)
    word = lambda: "".join(draw.choice("abé -") for _ in range(draw.randrange(7)))
    url = "https://x.example/reports/{}/2019/reports/a.htm"
    prices = [(url.format(draw.choice(["north", "south"])), word()) for _ in range(150)]
    prices += [("https://x.example/none", "Montréal"), (url.format("north"), None), (url.format("north"), "Sault Ste--Marie "), (url.format("north"), "x" * 50_000)]
    some = lambda *values: draw.choice([None, *values])
    named = [(word(), some("1", "2"), some("l", "m"), some(0.0, -5.5), some(1.0), draw.choice([1, 2, 6])) for _ in range(400)]
    named += [("montreal", "24", "q", 45.5, -73.5, 1), ("Sault Ste Mari", None, None, None, None, 6), (None, "1", "l", 1.0, 1.0, 1), ("x" * 49_999 + "y", "1", "l", 1.0, 1.0, 1)]
    prices, named = spark.createDataFrame(prices, "url string, region string"), spark.createDataFrame(named, PLACE)
    check_regions(prices, named)
    check_regions(prices, named.limit(0))
    check_regions(prices.limit(0), named)
