"""Index members and their daily price panel.

Member lists are CSV files whose header follows three preamble lines; price bars are
daily rows per ticker (symbol plus ``.TO``) on trading days only. The panel gives
every member with data one row per calendar day of the range, gaps left null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeed.functions.numbers import to_number
from tidyfeed.functions.text import add_suffix
from tidyfeed.operators.arrays import explode_array
from tidyfeed.operators.calendars import densify_calendar
from tidyfeed.operators.clean import success_rate
from tidyfeed.sources.csvtext import csv_fields, field, nonblank_lines
from tidyfeed.tables import read_table

PREAMBLE_LINES = 3
TICKER_SUFFIX = ".TO"
RANGE_START = "2012-01-01"
RANGE_END = "2019-12-31"
BAR_COLUMNS = ["open", "high", "low", "close", "adj_close", "volume"]


def members(files: DataFrame) -> DataFrame:
    """Member records of every ``members`` file: records with more fields than the
    header are skipped, shorter ones padded with nulls."""
    lists = files.where(F.col("kind") == "members").select("file_id", nonblank_lines(F.col("text")).alias("_l"))
    lists = lists.select(
        "file_id",
        F.size(csv_fields(F.get("_l", PREAMBLE_LINES))).alias("_width"),
        F.slice("_l", PREAMBLE_LINES + 2, F.greatest(F.size("_l") - PREAMBLE_LINES - 1, F.lit(0))).alias("_recs"),
    )
    recs = explode_array(lists, "_recs", "_rec", "file_id", "_width")
    recs = recs.select("file_id", "_width", csv_fields(F.col("_rec")).alias("_f")).where(F.size("_f") <= F.col("_width"))
    return recs.select(
        "file_id",
        field("_f", 0).alias("symbol"),
        field("_f", 1).alias("constituent_name"),
        field("_f", 2).alias("sector"),
        to_number(field("_f", 3)).alias("weight"),
    )


def index_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return members(read_table(spark, tables_dir, "landed_files"))


def fetch_status(member_rows: DataFrame, bars: DataFrame, start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    """Per member, whether any bar of its ticker falls in the range."""
    have = (
        bars.where(F.col("bar_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
        .select(F.col("ticker").alias("symbol"))
        .distinct()
        .withColumn("ok", F.lit(True))
    )
    m = member_rows.select("file_id", add_suffix(F.col("symbol"), TICKER_SUFFIX).alias("symbol"))
    return m.join(have, "symbol", "left").select("file_id", "symbol", F.coalesce("ok", F.lit(False)).alias("ok"))


def index_fetch_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = read_table(spark, tables_dir, "landed_files")
    bars = read_table(spark, tables_dir, "quote_bars")
    return fetch_status(members(files), bars)


def index_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of members with price data, per member list: successes over attempts."""
    return success_rate(index_fetch_status(spark, tables_dir), ["file_id"])


def price_panel(member_rows: DataFrame, bars: DataFrame, start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    """Every member with data gets one row per calendar day; bars are left-joined, exact
    copies counted once."""
    status = fetch_status(member_rows, bars, start, end)
    m = member_rows.select("file_id", add_suffix(F.col("symbol"), TICKER_SUFFIX).alias("symbol"), F.col("constituent_name").alias("company"))
    with_data = m.join(status.where("ok").select("file_id", "symbol").distinct(), ["file_id", "symbol"], "left_semi")
    facts = (
        bars.join(with_data.select(F.col("symbol").alias("ticker")).distinct(), "ticker", "left_semi")
        .where(F.col("bar_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
        .distinct()
        .select(F.col("ticker").alias("symbol"), F.col("bar_date").alias("date"), *BAR_COLUMNS)
    )
    panel = densify_calendar(with_data, facts, ["symbol"], "date", start, end)
    return panel.select("date", "symbol", "company", *BAR_COLUMNS)


def index_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = read_table(spark, tables_dir, "landed_files")
    bars = read_table(spark, tables_dir, "quote_bars")
    return price_panel(members(files), bars)
