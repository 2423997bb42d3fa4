"""Values that the report jobs could not type, kept for review beside the typed rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeed.operators.clean import rejected_values as count_rejected
from tidyfeed.plans import bulletin, fuel, futures
from tidyfeed.tables import read_table


def rejected_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``source, page_id, column_name, value, cells``: texts in number columns of all fuel, bulletin and futures pages.

    A job that starts to reject more than the usual blanks and marks reads a page whose layout changed."""
    rows = {
        "fuel_pages": lambda pages: fuel.table_prices(fuel.page_tables(pages), "rejected"),
        "bulletin_pages": lambda pages: bulletin.price_rows(pages, rejected="rejected"),
        "futures_pages": lambda pages: futures.settlement_rows(pages, "rejected"),
    }
    found = [
        count_rejected(read(read_table(spark, tables_dir, source)), ["page_id"]).select(F.lit(source).alias("source"), "*")
        for source, read in rows.items()
    ]
    return reduce(DataFrame.unionByName, found)
