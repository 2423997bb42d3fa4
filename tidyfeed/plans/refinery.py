"""Refinery capacity: the wide capacity sheet to one row per facility, process and unit.

The sheet names each facility in seven columns, then gives 18 capacity columns,
``<process> (Mb/d)`` and ``<process> (km³/d)`` for nine processes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeed.functions.numbers import to_number
from tidyfeed.functions.text import split_label_unit
from tidyfeed.operators.arrays import explode_array
from tidyfeed.sources.csvtext import csv_fields, csv_records, field_named
from tidyfeed.tables import read_table

# The facility columns of the sheet and their output names.
FACILITY_COLUMNS = {
    "country": "Country",
    "latitude": "Latitude",
    "longitude": "Longitude",
    "facility_name": "Facility Name",
    "owner_name_company": "Owner Name (Company)",
    "state_province_territory": "State / Province / Territory",
    "type": "Type",
}
OUTPUT_COLUMNS = list(FACILITY_COLUMNS) + ["refining_type", "capacity", "unit"]


def capacity(files: DataFrame) -> DataFrame:
    """One row per facility and capacity column, nulls kept (18 rows per facility)."""
    sheets = files.where(F.col("kind") == "refineries").select("file_id", csv_records(F.col("text")).alias("_l"))
    sheets = sheets.select(
        csv_fields(F.get("_l", 0)).alias("_h"), F.slice("_l", 2, F.greatest(F.size("_l") - 1, F.lit(0))).alias("_recs")
    )
    ids = F.array(*[F.lit(v) for v in FACILITY_COLUMNS.values()])
    measures = F.filter(
        F.sequence(F.lit(0), F.greatest(F.size("_h") - 1, F.lit(0))),
        lambda i: (i < F.size("_h")) & ~F.array_contains(ids, F.get(F.col("_h"), i)),
    )
    sheets = sheets.select("_h", "_recs", measures.alias("_m"))
    recs = explode_array(sheets, "_recs", "_rec")
    recs = recs.select("_h", "_m", csv_fields(F.col("_rec")).alias("_f"))
    facility = {
        k: (to_number(field_named(F.col("_h"), F.col("_f"), v)) if k in ("latitude", "longitude") else field_named(F.col("_h"), F.col("_f"), v))
        for k, v in FACILITY_COLUMNS.items()
    }
    recs = recs.select("_h", "_f", "_m", *[c.alias(k) for k, c in facility.items()])
    pairs = explode_array(recs, "_m", "_i")
    heading = F.get(F.col("_h"), F.col("_i"))
    label, unit = split_label_unit(heading)
    return pairs.select(
        *FACILITY_COLUMNS,
        label.alias("refining_type"),
        to_number(F.nullif(F.get(F.col("_f"), F.col("_i")), F.lit(""))).alias("capacity"),
        unit.alias("unit"),
    )


def refinery_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return capacity(read_table(spark, tables_dir, "landed_files"))


def refinery_canada_distillation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canadian refineries' atmospheric distillation capacity, in both units."""
    c = refinery_capacity(spark, tables_dir)
    return c.where(
        (F.col("country") == "Canada") & (F.col("type") == "Refinery") & (F.col("refining_type") == "Atmospheric Distillation")
    )


def load_capacity(files: DataFrame, csv_path: str) -> int:
    """The refinery job: append to the CSV store only rows it does not hold yet."""
    from tidyfeed.sinks.stores import append_csv

    return append_csv(capacity(files), csv_path, dedupe=True)
