"""Reading the landed input tables.

Every job reads its inputs by table name from a folder of Parquet tables (or from a
DataFrame the caller already holds). Declared schemas keep the readers from
inferring types, so a column that looks numeric stays text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the landed tables the jobs read. Stores keep their own, so that a column too many is noticed.
SCHEMAS = {
    "fuel_pages": "page_id BIGINT, url STRING, market STRING, product STRING, report STRING, "
    "frequency STRING, year INT, fetched_at TIMESTAMP_NTZ, status INT, html STRING",
    "bulletin_pages": "page_id BIGINT, url STRING, fetched_at TIMESTAMP_NTZ, html STRING",
    "market_holidays": "holiday_date DATE, name STRING",
    "futures_pages": "page_id BIGINT, contract STRING, url STRING, fetched_at TIMESTAMP_NTZ, html STRING",
    "export_pages": "page_id BIGINT, terminal STRING, report STRING, product STRING, url STRING, "
    "fetched_at TIMESTAMP_NTZ, html STRING",
    "api_responses": "response_id BIGINT, endpoint STRING, url STRING, requested_at TIMESTAMP_NTZ, "
    "status INT, body STRING",
    "quote_bars": "ticker STRING, bar_date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
    "adj_close DOUBLE, volume BIGINT",
    "landed_files": "file_id BIGINT, kind STRING, url STRING, fetched_at TIMESTAMP_NTZ, text STRING",
    "letters": "doc_id BIGINT, url STRING, file_name STRING, fetched_at TIMESTAMP_NTZ, text STRING",
    "listing_pages": "page_id BIGINT, site STRING, url STRING, fetched_at TIMESTAMP_NTZ, html STRING",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table by name, with its declared schema when one is known."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def read_table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed table as a stream: every file of it that lands becomes new input.

    A table may be a single file, a folder of part files, or a set of ``name*.parquet``
    parts arriving over time. It is an error if none is there yet.
    """
    pattern = f"{tables_dir.rstrip('/')}/{name}*.parquet"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path):
        raise FileNotFoundError(pattern)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)
