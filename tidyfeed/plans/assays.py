"""Crude and condensate assays: one CSV file per grade, routed and united by column name.

Grade files are named ``<CODE>.CSV``; seven codes are condensates and go to their own
table. Each file starts with ``Sample Date`` and names its own, varying set of
measure columns, so files are united by heading name; a heading a file lacks is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeed.functions.dates import iso_date
from tidyfeed.functions.text import url_basename
from tidyfeed.operators.arrays import explode_array
from tidyfeed.operators.clean import route_rows
from tidyfeed.operators.incremental import skip_fetched
from tidyfeed.session import stage
from tidyfeed.sinks.stores import overwrite_csv, read_csv_store, read_table_store, write_table
from tidyfeed.sources.csvtext import csv_fields, csv_records, field_named
from tidyfeed.tables import read_table

# Grade codes whose files are condensates (exact case).
CONDENSATE_CODES = ["CNA", "CNB", "CNC", "CND", "CNE", "CNF", "CNG"]
# Measure columns of each table: output name and the heading it comes from.
CRUDE_MEASURES = {
    "density_kg_m3": "Density (kg/m3)",
    "gravity_api": "Gravity (API)",
    "sulphur_wt": "Sulphur (wt%)",
    "mcr_wt": "MCR (wt%)",
    "sediment_ppmw": "Sediment (ppmw)",
    "tan_mgkoh_g": "TAN (mgKOH/g)",
    "nickel_mg_kg": "Nickel (mg/kg)",
    "vanadium_mg_kg": "Vanadium (mg/kg)",
    "salt_ptb": "Salt (ptb)",
    "olefins_wt": "Olefins (wt%)",
}
CONDENSATE_MEASURES = {
    "density_kg_m3": "Density (kg/m3)",
    "gravity_api": "Gravity (API)",
    "sulphur_wt": "Sulphur (wt%)",
    "benzene_vol": "Benzene (vol%)",
    "toluene_vol": "Toluene (vol%)",
    "mercaptan_sulphur_ppm": "Mercaptan Sulphur (ppm)",
    "reid_vapour_pressure_kpa": "Reid Vapour Pressure (kPa)",
}
SAMPLE_DATE = "Sample Date"


def file_routes(files: DataFrame, *extra: str) -> DataFrame:
    """Grade code of each assay file (the url's last segment without ``.CSV``), its table and ``extra`` columns."""
    assays = files.where(F.col("kind") == "assay")
    code = F.regexp_replace(url_basename(F.col("url")), r"\.CSV$", "")
    routed = route_rows(assays.withColumn("code", code), "code", CONDENSATE_CODES, "condensate", "crude")
    return routed.select("file_id", "code", "route", *extra)


def assay_file_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_routes(read_table(spark, tables_dir, "landed_files"))


def assay_rows(files: DataFrame, route: str, measures: dict[str, str]) -> DataFrame:
    """Data rows of every file routed to ``route``, measures matched by heading, as text."""
    texts = file_routes(files, "text").where(F.col("route") == route).select("code", csv_records(F.col("text")).alias("_l"))
    texts = texts.select("code", csv_fields(F.get("_l", 0)).alias("_h"), F.slice("_l", 2, F.greatest(F.size("_l") - 1, F.lit(0))).alias("_recs"))
    recs = explode_array(texts, "_recs", "_rec", "code", "_h")
    recs = recs.select("code", "_h", csv_fields(F.col("_rec")).alias("_f"))
    h, f = F.col("_h"), F.col("_f")
    return recs.select(
        "code",
        iso_date(field_named(h, f, SAMPLE_DATE)).alias("sample_date"),
        *[field_named(h, f, heading).alias(name) for name, heading in measures.items()],
    )


def crude_assays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assay_rows(read_table(spark, tables_dir, "landed_files"), "crude", CRUDE_MEASURES)


def condensate_assays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assay_rows(read_table(spark, tables_dir, "landed_files"), "condensate", CONDENSATE_MEASURES)


def load_assays(files: DataFrame, grades_path: str, crude_path: str, condensate_path: str) -> DataFrame:
    """The assay job: add the grades that the saved grade list lacks to the crude and condensate snapshots.

    Of several files of one new grade, the earliest fetched counts. A grade once loaded is held, even if
    its file gave no rows. The grade list is written last, so a run that stopped midway is simply run again.
    Returns the grade list."""
    spark = files.sparkSession
    offered = file_routes(files, "fetched_at")
    known = read_table_store(spark, grades_path, schema=offered.select("file_id", "code", "route").schema)
    fresh = skip_fetched(offered, known, "code").groupBy("code", "route").agg(F.min(F.struct("fetched_at", "file_id")).alias("_f"))
    routes = stage(fresh.select("_f.file_id", "code", "route"), "assay-routes")
    if routes.isEmpty():
        return known
    todo = files.join(routes.select("file_id"), "file_id", "left_semi")
    for route, measures, path in (("crude", CRUDE_MEASURES, crude_path), ("condensate", CONDENSATE_MEASURES, condensate_path)):
        rows = assay_rows(todo, route, measures)
        kept = read_csv_store(spark, path, rows.schema).join(routes.select("code").distinct(), "code", "left_anti")
        overwrite_csv(kept.unionByName(rows), path)
    write_table(routes, grades_path)
    return read_table_store(spark, grades_path, schema=routes.schema)
