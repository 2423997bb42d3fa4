"""Place names from a geographic names service: province codes, the request grid, places.

The service answers ``provinces`` with ``{"definitions": [{code, term, description}]}``
and each ``places`` request with ``{"items": [...]}``, at most 1,000 items per
response with no paging, so a full response may have been cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyfeed.functions.text import map_with_default
from tidyfeed.operators.clean import flag_truncated, lookup_join
from tidyfeed.operators.manifest import fill_template
from tidyfeed.session import drop_stage, stage
from tidyfeed.sinks.stores import overwrite_csv, write_table
from tidyfeed.sources.json import array_length, json_records
from tidyfeed.tables import read_table

# Type priority of a place's concise code; any other code, or none, ranks 6.
PRIORITY = {"MUN1": 1, "CITY": 2, "UTM": 3, "LTM": 4, "TOWN": 5}
OTHER_PRIORITY = 6
# Place types requested per province, in request order.
REQUEST_TYPES = ["CITY", "TOWN", "MUN1", "UTM"]
# A province requested once without a type.
UNTYPED_PROVINCE = "12"
# Extra name searches appended to the request list.
NAME_SEARCHES = ["Port", "Saint", "Mount", "Fort", "Lake"]
TYPED_URL = "https://geo.example.gc/api/v2/names?province={code}&num=1000&concise={type}"
UNTYPED_URL = "https://geo.example.gc/api/v2/names?province={code}&num=1000"
SEARCH_URL = "https://geo.example.gc/api/v2/names?q={term}&num=1000"
ITEM_CAP = 1000

DEFINITION = "struct<code: string, term: string, description: string>"
PLACE = (
    "struct<name: string, status: struct<code: string>, concise: struct<code: string>, location: string, "
    "province: struct<code: string>, latitude: double, longitude: double>"
)


def answered(responses: DataFrame, endpoint: str) -> DataFrame:
    return responses.where((F.col("endpoint") == endpoint) & (F.col("status") == 200))


def provinces(responses: DataFrame) -> DataFrame:
    return json_records(answered(responses, "provinces"), "body", "definitions", DEFINITION)


def province_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Province code definitions, one row per definition."""
    return provinces(read_table(spark, tables_dir, "api_responses"))


def places(responses: DataFrame) -> DataFrame:
    """Flattened places with province abbreviation, description and type priority.

    The province table is joined on its code; both code columns are kept and places
    without a match get nulls. Places are not deduplicated.
    """
    p = json_records(answered(responses, "places"), "body", "items", PLACE)
    flat = p.select(
        "name",
        F.col("status.code").alias("status"),
        F.col("concise.code").alias("concise"),
        "location",
        F.col("province.code").alias("province_code"),
        "latitude",
        "longitude",
    )
    # Once written, the list has a known size; Spark then broadcasts it if it is small, as the places pile up on a dozen codes.
    codes = stage(provinces(responses).select("code", F.col("term").alias("abbrev"), "description"), "province-codes")
    joined = lookup_join(flat, codes, "province_code", "code")
    return joined.select(
        "name", "status", "concise", "location", "province_code", "latitude", "longitude", "code", "abbrev", "description",
        map_with_default(F.col("concise"), PRIORITY, OTHER_PRIORITY).cast("int").alias("priority"),
    )


def place_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return places(read_table(spark, tables_dir, "api_responses"))


def truncation_flags(responses: DataFrame, cap: int = ITEM_CAP) -> DataFrame:
    """Per answered places response: its item count and whether it reached the cap."""
    counted = answered(responses, "places").select("response_id", "url", array_length(F.col("body"), "items").alias("items"))
    return flag_truncated(counted, F.col("items"), cap)


def place_truncation_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return truncation_flags(read_table(spark, tables_dir, "api_responses"))


def request_grid(responses: DataFrame) -> DataFrame:
    """The place requests: province × type urls in code order, a repeated url keeping its
    first place, then the name searches appended without deduplication.

    The list is numbered with one global ordering; it holds a few urls per province.
    """
    defs = json_records(
        answered(responses, "provinces"), "body", "definitions", DEFINITION, keep=["response_id"], position="_pos"
    )
    types = F.when(F.col("code") == UNTYPED_PROVINCE, F.array(F.lit(None).cast("string"))).otherwise(
        F.array(*[F.lit(t) for t in REQUEST_TYPES])
    )
    # A definition without a code names no request.
    grid = defs.where(F.col("code").isNotNull()).select("response_id", "_pos", "code", F.posexplode(types).alias("_t", "type"))
    url = F.when(F.col("type").isNull(), fill_template(UNTYPED_URL, code=F.col("code"))).otherwise(
        fill_template(TYPED_URL, code=F.col("code"), type=F.col("type"))
    )
    firsts = grid.groupBy(url.alias("url")).agg(F.min(F.struct("response_id", "_pos", "_t")).alias("_o"))

    def order(group: int, rid, pos, t):
        return F.struct(
            F.lit(group).alias("g"), rid.cast("long").alias("rid"), pos.cast("int").alias("pos"), t.cast("int").alias("t")
        ).alias("_order")

    ordered = firsts.select("url", order(0, F.col("_o.response_id"), F.col("_o._pos"), F.col("_o._t")))
    spark = responses.sparkSession
    searches = spark.createDataFrame(list(enumerate(NAME_SEARCHES)), "i int, term string")
    extras = searches.select(
        fill_template(SEARCH_URL, term=F.col("term")).alias("url"), order(1, F.lit(None), F.col("i"), F.lit(0))
    )
    both = ordered.unionByName(extras)
    return both.select((F.row_number().over(Window.orderBy("_order")) - 1).cast("int").alias("position"), "url")


def place_request_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return request_grid(read_table(spark, tables_dir, "api_responses"))


def load_places(responses: DataFrame, table_path: str, csv_path: str) -> DataFrame:
    """The place-name job: replace the stored place table and its CSV copy, and return
    the responses that may have hit the item cap."""
    rows = stage(places(responses), "places")
    if write_table(rows, table_path, mode="replace"):
        overwrite_csv(rows, csv_path)
    drop_stage(rows)
    return truncation_flags(responses).where("truncated")
