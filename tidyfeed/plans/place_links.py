"""What named places tell about other tables: the refinery nearest to each, and where fuel price regions lie.

Neither job compares every pair. Refineries are looked up by cubes of space, names by the half that one slip of the pen leaves whole.
"""

from __future__ import annotations

import re
import unicodedata
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyfeed.plans import places, refinery
from tidyfeed.plans.pump_prices import url_market
from tidyfeed.session import stage
from tidyfeed.tables import read_table

EARTH_KM = 6371.0
PLACE_KEY = ["name", "province_code", "latitude", "longitude"]
# The Earth, with radius 1, lies in nested cubes: one of side 4 at level 0, halved at each level, down to about 100 km.
FINEST = 8
PER_RADIUS = 2**FINEST // 4
CUBE = ["x", "y", "z"]


def on_earth() -> Column:
    """Whether ``latitude`` and ``longitude`` are those of a point; false for null."""
    return F.coalesce(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180), F.lit(False))


def point(latitude: str = "latitude", longitude: str = "longitude") -> list[Column]:
    """A point's three coordinates in space, where neither the poles nor 180 degrees of longitude are special."""
    north, east = F.radians(latitude), F.radians(longitude)
    return [F.cos(north) * F.cos(east), F.cos(north) * F.sin(east), F.sin(north)]


def cube() -> list[Column]:
    """The finest cube of a row's point."""
    return [F.floor((axis + 1) * PER_RADIUS).cast("int").alias(name) for name, axis in zip(CUBE, point())]


def at_level(level: Column) -> list[Column]:
    """The cube of a level that holds a row's finest cube."""
    return [F.call_function("shiftright", F.col(name), F.lit(FINEST) - level).alias(f"_{name}") for name in CUBE]


def great_circle_km(latitude: str, longitude: str, other_latitude: str, other_longitude: str) -> Column:
    apart = F.abs(F.col(longitude) - F.col(other_longitude))
    across = F.sin(F.radians(F.least(apart, 360 - apart)) / 2)
    up = F.sin(F.radians(F.col(latitude) - F.col(other_latitude)) / 2)
    part = up * up + F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * across * across
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def sites_by_cube(cubes: DataFrame, sites: DataFrame) -> DataFrame:
    """For each finest cube, the sites that can be nearest to some point in it.

    The finest level at which a site lies in the same or a neighbouring cube bounds the distance to the nearest one by 3.5 sides.
    Points of the cube differ by 1.8 sides at most, so the neighbours three levels up, of 8 sides each, hold every site that counts.
    """
    levels = F.explode(F.sequence(F.lit(0), F.lit(FINEST)))
    steps = F.array(*(F.struct(*(F.lit(step).alias(name) for name, step in zip(CUBE, offset))) for offset in product((-1, 0, 1), repeat=3)))
    placed = sites.select("*", *cube()).select("*", levels.alias("_level")).select("*", *at_level(F.col("_level")), F.explode(steps).alias("_step"))
    reach = placed.select("site_latitude", "site_longitude", "site", "_level", *((F.col(f"_{name}") + F.col("_step")[name]).alias(f"_{name}") for name in CUBE))
    here = ["_level", *(f"_{name}" for name in CUBE)]

    tried = cubes.select("*", levels.alias("_level")).select("*", *at_level(F.col("_level")))
    finest = tried.join(reach.select(*here).distinct(), here, "left_semi").groupBy(*CUBE).agg(F.max("_level").alias("_level"))
    wide = finest.withColumn("_level", F.greatest(F.col("_level") - 3, F.lit(0)))
    near = wide.select("*", *at_level(F.col("_level"))).join(reach, here)

    middle = [(F.col(name) + 0.5) / PER_RADIUS - 1 for name in CUBE]
    away = F.sqrt(sum(((a - b) * (a - b) for a, b in zip(middle, point("site_latitude", "site_longitude"))), F.lit(0.0)))
    measured = near.withColumn("_away", away).withColumn("_least", F.min("_away").over(Window.partitionBy(*CUBE)))
    diagonal = 3**0.5 / PER_RADIUS
    return measured.where(F.col("_away") <= F.col("_least") + diagonal + 1e-9).select(*CUBE, "site_latitude", "site_longitude", "site")


def nearest_sites(named: DataFrame, sites: DataFrame) -> DataFrame:
    """Each distinct place with the nearest of ``sites`` (``latitude, longitude, facility_name``) and its distance.

    Rows without a point on Earth drop out on both sides. Distances that agree to the millimetre count as equal; then the first name
    wins, a null one last. Without sites there are no rows.
    """
    at = named.select(*PLACE_KEY).where(on_earth()).distinct().select("*", *cube())
    plants = sites.where(on_earth()).groupBy("latitude", "longitude").agg(F.min("facility_name").alias("site"))
    plants = plants.select("*", F.col("latitude").alias("site_latitude"), F.col("longitude").alias("site_longitude"))
    # Once written, the list has a known size: Spark broadcasts it if it is small, as places crowd into few cubes.
    near = stage(sites_by_cube(at.select(*CUBE).distinct(), plants), "sites-by-cube")
    km = great_circle_km("latitude", "longitude", "site_latitude", "site_longitude")
    choice = F.struct(F.round(km, 6).alias("near"), F.isnull("site").alias("unnamed"), "site", km.alias("km"))
    best = at.join(near, CUBE).groupBy(*PLACE_KEY).agg(F.min(choice).alias("_best"))
    return best.select(*PLACE_KEY, F.col("_best.site").alias("facility_name"), F.col("_best.km").alias("distance_km"))


def nearest_refineries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The refinery nearest to every named place, to see which plant is likely to supply it."""
    plants = refinery.refinery_capacity(spark, tables_dir).where("type = 'Refinery'")
    return nearest_sites(places.place_names(spark, tables_dir), plants)


def plain_name(name: Column) -> Column:
    """A name in lower case, without accents, with single spaces for hyphens and white space; null stays null."""

    @F.arrow_udf("string")
    def plain(names: pa.Array) -> pa.Array:
        def write(value: str) -> str:
            bare = "".join(c for c in unicodedata.normalize("NFD", value.lower()) if not unicodedata.category(c).startswith("M"))
            return re.sub(r"[-\s]+", " ", bare).strip(" ")

        return pa.array([None if value is None else write(value) for value in names.to_pylist()], pa.string())

    return plain(name)


def one_edit_apart(names: DataFrame, others: DataFrame) -> DataFrame:
    """``plain, other, edits`` for distinct non-empty names that are equal or one character inserted, deleted or replaced apart.

    One edit leaves the first or the second half of a name whole. So names meet on a half and the length of the name it is from.
    """

    def halves(text: str, length: Column) -> list[Column]:
        first = F.floor(length / 2).cast("int")
        rest = length - first
        ends = (("first", F.left(F.col(text), first)), ("second", F.right(F.col(text), rest)))
        return [F.struct(F.lit(side).alias("side"), length.alias("length"), half.alias("half")) for side, half in ends]

    size = F.length("other")
    left = names.select("plain", F.inline(F.array(*halves("plain", F.length("plain")))))
    right = others.select("other", F.inline(F.array(*(half for by in (-1, 0, 1) for half in halves("other", size + by)))))
    met = left.join(right, ["side", "length", "half"])
    # A pair that shares both halves meets twice and counts once.
    once = (F.col("side") == "first") | ~F.startswith("other", F.left("plain", F.floor(F.col("length") / 2).cast("int")))
    return met.where(once).select("plain", "other", F.levenshtein("plain", "other", 1).alias("edits")).where("edits >= 0")


def region_places(prices: DataFrame, named: DataFrame) -> DataFrame:
    """Each market's price regions with the place that fits the name best, and how many places fit."""
    regions = prices.where("region IS NOT NULL").select(url_market("url").alias("market"), "region").distinct()
    regions = regions.withColumn("plain", plain_name(F.col("region")))

    columns = ["province_code", "location", "latitude", "longitude", "name"]
    nulls_last = [part for name in columns for part in (F.isnull(name).alias(f"no_{name}"), F.col(name))]
    combinations = named.where("name IS NOT NULL").groupBy(*PLACE_KEY).agg(F.min(F.struct("priority", F.isnull("location").alias("no_location"), "location")).alias("_own"))
    combinations = combinations.select(*PLACE_KEY, "_own.priority", "_own.location", plain_name(F.col("name")).alias("other"))
    spelled = combinations.where("other <> ''").groupBy("other").agg(F.min(F.struct("priority", *nulls_last)).alias("_place"), F.count(F.lit(1)).alias("_n"))
    spelled = stage(spelled, "place-spellings")

    pairs = one_edit_apart(regions.where("plain <> ''").select("plain").distinct(), spelled.select("other"))
    found = pairs.join(spelled, "other").groupBy("plain").agg(F.min(F.struct("edits", "_place")).alias("_best"), F.sum("_n").alias("_n"))
    place = F.col("_best._place")
    return regions.join(found, "plain", "left").select(
        "market", "region", place["name"].alias("place"), place["province_code"].alias("province_code"), place["latitude"].alias("latitude"),
        place["longitude"].alias("longitude"), place["priority"].alias("priority"), F.col("_best.edits").alias("edits"), F.coalesce("_n", F.lit(0)).alias("matches"),
    )


def fuel_region_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best matching named place for each price region of the fuel store."""
    return region_places(read_table(spark, tables_dir, "fuel_store"), places.place_names(spark, tables_dir))
