"""Fuel price reports: manifest, fetch bookkeeping, table extraction, long form and loading.

A fuel report is one HTML page per (market, year, product, report, frequency) with
a single price table. Retail and wholesale weekly/monthly reports have regions as
rows and ``M/D`` dates as columns; wholesale daily reports have dates as rows and
regions as columns. The heading is the table's 1st row in 2015 and 2016 and its 3rd
row otherwise. The job turns every fetched page into long rows
``(region, price_date, price, year, product, report, frequency, url)`` and appends
the ones the store lacks.

All per-page work (cell extraction, dropping junk rows and empty columns) happens
inside the page's own row with array functions, so it needs no shuffle however
many pages are loaded. Only the comparison with the store shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyfeed.functions.dates import complete_date, month_start, us_date
from tidyfeed.functions.numbers import to_number
from tidyfeed.operators.arrays import explode_array
from tidyfeed.operators.clean import apply_types
from tidyfeed.operators.incremental import high_watermark, mark_new, new_rows, skip_fetched
from tidyfeed.operators.manifest import fill_template, param_grid
from tidyfeed.session import folders_side_by_side, spread, stage
from tidyfeed.sinks.stores import append_csv, empty_frame, read_csv_store, write_table
from tidyfeed.sinks.versions import store_folder
from tidyfeed.sources.fetch import Opener, fetch_manifest
from tidyfeed.sources.html import grid_cells, headed_grid, with_grid
from tidyfeed.sources.xlsx import workbook_rows
from tidyfeed.tables import read_table

# Report parameters, in their natural order.
PRODUCTS = ["Unleaded", "Midgrade", "Premium", "Diesel"]
REPORTS = ["Retail", "Retail excl tax", "Wholesale"]
FREQUENCIES = ["Daily", "Weekly", "Monthly"]
RETAIL_REPORTS = ["Retail", "Retail excl tax"]
# Reports that exist only from this year on: daily retail, and wholesale midgrade.
LATE_START_YEAR = 2016
# Where the site publishes each report.
REPORT_URL = "https://fuelprices.example.org/reports/{market}/{year}/{p}-{r}-{f}-{year}.htm"
# Column dropped from every report, and the prefix of its footnote row.
SUMMARY_COLUMN = "Average"
FOOTNOTE_PREFIX = "Legend:"
# Worksheet of the prices in workbooks.
PRICE_SHEET = "Prices"

STORE_COLUMNS = ["region", "price_date", "price", "year", "product", "report", "frequency", "url"]
STORE_SCHEMA = (
    "region STRING, price_date DATE, price DOUBLE, year INT, product STRING, report STRING, "
    "frequency STRING, url STRING"
)
# Load order of fetches.
FETCH_ORDER = ["fetched_at", "page_id"]
# Pages that one task parses, and pages whose rows it compares, which it sorts in memory.
PAGES_PER_TASK = 1000
PAGES_COMPARED = 250


def header_row(year: Column) -> Column:
    """0-based heading row: the 1st row in 2015 and 2016, the 3rd otherwise."""
    return F.when(year.isin(2015, 2016), F.lit(0)).otherwise(F.lit(2))


def successful(pages: DataFrame, chosen: DataFrame | None = None) -> DataFrame:
    """Status-200 fetches, spread over the cores before their pages are parsed; with ``chosen``, only its page ids."""
    fetched = pages.where(F.col("status") == 200)
    if chosen is not None:
        fetched = fetched.join(chosen.select("page_id"), "page_id", "left_semi")
    return spread(fetched, PAGES_PER_TASK)


def together(pages: DataFrame) -> list[int | str]:
    """How the rows of pages are dealt before they are compared: the number of tasks and the columns.

    A page lists a region's prices side by side, so they travel in long runs that differ in date and price only."""
    tasks = -(-pages.count() // PAGES_COMPARED)
    return [max(tasks, pages.sparkSession.sparkContext.defaultParallelism), "url", "region"]


# ---------------------------------------------------------------- manifest


def report_manifest(markets: DataFrame, first_year: int, as_of: str) -> DataFrame:
    """Every report that should exist per market and year, with its url.

    Daily retail reports and wholesale midgrade exist only from 2016, which gives 25
    reports a year per market before 2016 and 36 from then on.
    """
    years = markets.select("market", F.explode(F.sequence(F.lit(first_year), F.year(F.lit(as_of).cast("date")))).alias("year"))
    late = ((F.col("frequency") == "Daily") & F.col("report").isin(RETAIL_REPORTS)) | (
        (F.col("report") == "Wholesale") & (F.col("product") == "Midgrade")
    )
    grid = param_grid(
        years, {"product": PRODUCTS, "report": REPORTS, "frequency": FREQUENCIES}, ~late | (F.col("year") >= LATE_START_YEAR)
    )
    url = fill_template(
        REPORT_URL,
        market=F.col("market"),
        year=F.col("year"),
        p=F.lower("product"),
        r=F.replace(F.lower("report"), F.lit(" "), F.lit("-")),
        f=F.lower("frequency"),
    )
    return grid.select(url.alias("url"), "market", "product", "report", "frequency", F.col("year").cast("int"))


def fuel_report_manifest(spark: SparkSession, tables_dir: str, first_year: int = 2012, as_of: str = "2019-12-31") -> DataFrame:
    """The report manifest for every market seen in the fetched pages."""
    markets = read_table(spark, tables_dir, "fuel_pages").select("market").distinct()
    return report_manifest(markets, first_year, as_of)


def fuel_manifest_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Trial run: the first ``n`` reports of the manifest in natural order, with their position."""
    m = fuel_report_manifest(spark, tables_dir)
    order = [
        F.col("market"),
        F.col("year"),
        F.array_position(F.array(*map(F.lit, PRODUCTS)), F.col("product")),
        F.array_position(F.array(*map(F.lit, REPORTS)), F.col("report")),
        F.array_position(F.array(*map(F.lit, FREQUENCIES)), F.col("frequency")),
    ]
    top = m.withColumn("_o", F.struct(*order)).orderBy("_o").limit(n)
    pos = (F.row_number().over(Window.orderBy("_o")) - 1).cast("int")
    return top.select(pos.alias("position"), "url", "market", "product", "report", "frequency", "year")


def fuel_pending_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest reports with no successful fetch of their url yet (filtered before any fetch)."""
    pages = read_table(spark, tables_dir, "fuel_pages")
    return skip_fetched(fuel_report_manifest(spark, tables_dir), successful(pages), "url")


# ---------------------------------------------------------------- fetch bookkeeping


def latest_fetches(pages: DataFrame) -> DataFrame:
    """Per url with a successful fetch: its latest successful fetch (ties: larger page_id) and
    how often the url was fetched. One aggregation, combined map-side."""
    best = F.max(F.when(F.col("status") == 200, F.struct("fetched_at", "page_id")))
    agg = pages.groupBy("url").agg(best.alias("_best"), F.count(F.lit(1)).alias("fetches"))
    return agg.where(F.col("_best").isNotNull()).select(
        "url", F.col("_best.page_id").alias("page_id"), F.col("_best.fetched_at").alias("fetched_at"), "fetches"
    )


def fuel_latest_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_fetches(read_table(spark, tables_dir, "fuel_pages"))


def fuel_fetch_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed fetches as rows, with whether a strictly later fetch of the url succeeded."""
    pages = read_table(spark, tables_dir, "fuel_pages")
    last_ok = pages.groupBy("url").agg(F.max(F.when(F.col("status") == 200, F.col("fetched_at"))).alias("_last_ok"))
    errors = pages.where(F.col("status") != 200).select("page_id", "url", "status", "fetched_at")
    return errors.join(last_ok, "url", "left").select(
        "page_id", "url", "status", "fetched_at", F.coalesce(F.col("_last_ok") > F.col("fetched_at"), F.lit(False)).alias("recovered")
    )


# ---------------------------------------------------------------- extraction


def page_tables(pages: DataFrame, chosen: DataFrame | None = None) -> DataFrame:
    """Successful pages with the heading and body rows of their first table."""
    header, body = headed_grid(F.col("_grid"), header_row(F.col("year")))
    return with_grid(successful(pages, chosen)).select(
        "page_id", "url", "fetched_at", "year", "product", "report", "frequency", header.alias("header"), body.alias("body")
    )


def cells(pages: DataFrame) -> DataFrame:
    """One row per cell of the first table of every successful page."""
    header, body = headed_grid(F.col("_grid"), header_row(F.col("year")))
    return grid_cells(with_grid(successful(pages)), header, body, 0, keep=["page_id"])


def fuel_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cells(read_table(spark, tables_dir, "fuel_pages"))


def long_form(pages: DataFrame, chosen: DataFrame | None = None) -> DataFrame:
    """Clean, melt and type every successful page into ``(page_id, fetched_at, *STORE_COLUMNS)``.

    Per page: the ``Average`` column, repeated heading rows and the legend row go. For
    retail daily and weekly reports, rows with every cell null and then columns empty
    in that page go too. Wholesale daily reports have dates as rows; their pairs with
    a null date or price cell are dropped. Everything else keeps its null prices.
    With ``chosen``, only pages with its ``page_id`` values are parsed.
    """
    return table_prices(page_tables(pages, chosen))


def table_prices(t: DataFrame, rejected: str | None = None) -> DataFrame:
    """The long rows of price tables, given as ``header`` and ``body`` beside their report's parameters.

    ``rejected`` names a column for the texts that are no price."""
    hdr, body = F.col("header"), F.col("body")
    label_header = F.get(hdr, 0)
    width = F.size(hdr)
    value_cols = F.filter(
        F.when(width > 1, F.sequence(F.lit(1), width - 1)).otherwise(F.array().cast("array<int>")),
        lambda i: F.get(hdr, i) != SUMMARY_COLUMN,
    )

    def label(r: Column) -> Column:
        return F.get(r, 0)

    rows = F.filter(
        body,
        lambda r: ~label(r).eqNullSafe(label_header) & ~F.coalesce(label(r).startswith(FOOTNOTE_PREFIX), F.lit(False)),
    )
    all_cols = F.concat(F.array(F.lit(0)), F.col("_cols"))
    filled_rows = F.filter(F.col("_rows"), lambda r: F.exists(all_cols, lambda i: F.get(r, i).isNotNull()))
    filled_cols = F.filter(F.col("_cols"), lambda i: F.exists(F.col("_filled"), lambda r: F.get(r, i).isNotNull()))

    retail = F.col("report").isin(RETAIL_REPORTS) & F.col("frequency").isin("Daily", "Weekly")
    wholesale_daily = (F.col("report") == "Wholesale") & (F.col("frequency") == "Daily")

    t = t.select("*", rows.alias("_rows"), value_cols.alias("_cols"))
    t = t.withColumn("_filled", filled_rows)
    t = t.select(
        "page_id", "fetched_at", "url", "year", "product", "report", "frequency", "header",
        F.when(retail, F.col("_filled")).otherwise(F.col("_rows")).alias("_rows"),
        F.when(retail, filled_cols).otherwise(F.col("_cols")).alias("_cols"),
    )
    pairs = explode_array(explode_array(t, "_rows", "_r"), "_cols", "_i")
    heading = F.get(F.col("header"), F.col("_i"))
    cell = F.get(F.col("_r"), F.col("_i"))
    lab = F.get(F.col("_r"), 0)
    pairs = pairs.where(~wholesale_daily | (lab.isNotNull() & cell.isNotNull()))
    region = F.when(wholesale_daily, heading).otherwise(lab)
    price_date = (
        F.when(wholesale_daily, us_date(lab))
        .when(F.col("frequency") == "Monthly", month_start(heading, F.col("year")))
        .otherwise(complete_date(heading, F.col("year")))
    )
    texts = pairs.select(
        "page_id",
        "fetched_at",
        region.alias("region"),
        price_date.alias("price_date"),
        cell.alias("price"),
        F.col("year").cast("int").alias("year"),
        "product",
        "report",
        "frequency",
        "url",
    )
    return apply_types(texts, {"price": to_number}, rejected)


def file_prices(files: DataFrame) -> DataFrame:
    """``(page_id, fetched_at, *STORE_COLUMNS, failed)`` of report files as the site serves them: web pages, and workbooks since 2015.

    Files come with their report's parameters and their bytes as ``content``; workbooks are told by theirs. One that can't be
    read to its end gives a single row with ``failed`` and no price, and leaves other files alone. A report covers a year at most, so
    its table fits one row.
    """
    params = ["page_id", "url", "fetched_at", "year", "product", "report", "frequency"]
    is_workbook = F.coalesce(F.substring("content", 1, 2) == F.lit(b"PK"), F.lit(False))
    pages = files.where(~is_workbook).select(*params, F.lit(200).alias("status"), F.decode("content", "UTF-8").alias("html"))
    rows = stage(workbook_rows(files.where(is_workbook), PRICE_SHEET, params, header_row(F.col("year"))), "workbook-rows")
    read = rows.where("error IS NULL").groupBy(*params, "header").agg(F.array_sort(F.collect_list(F.struct("row_idx", "cells"))).alias("_rows"))
    tables = read.select(*params, "header", F.col("_rows.cells").alias("body"))
    prices = long_form(pages).unionByName(table_prices(tables)).withColumn("failed", F.lit(False))
    return prices.unionByName(rows.where("error IS NOT NULL").select(*params, F.lit(True).alias("failed")), allowMissingColumns=True)


def fuel_long_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    return long_form(read_table(spark, tables_dir, "fuel_pages")).drop("fetched_at")


# ---------------------------------------------------------------- loading


def added_rows(pages: DataFrame, store: DataFrame) -> DataFrame:
    """Long rows not yet stored, fetch by fetch in load order, with their ``page_id``.

    A row is new when neither the store nor an earlier fetch holds an equal row
    (all eight columns, null matching null); every copy within its fetch is added.
    """
    return new_rows(long_form(pages), _of_years(store, pages), STORE_COLUMNS, order=FETCH_ORDER, together=together(pages))


def fuel_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows the fuel job appends to the store from all fetched pages."""
    pages = read_table(spark, tables_dir, "fuel_pages")
    store = read_table(spark, tables_dir, "fuel_store")
    return added_rows(pages, store).select(*STORE_COLUMNS)


def fuel_load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per successful fetch: rows extracted, already stored and added."""
    pages = read_table(spark, tables_dir, "fuel_pages")
    store = read_table(spark, tables_dir, "fuel_store")
    rows = mark_new(long_form(pages), _of_years(store, pages), STORE_COLUMNS, together(pages), FETCH_ORDER)
    counts = rows.groupBy("page_id").agg(F.count(F.lit(1)).alias("extracted"), F.count_if("_new").alias("added"))
    out = pages.where("status = 200").select("page_id", "url").join(counts, "page_id", "left")
    e = F.coalesce(F.col("extracted"), F.lit(0)).cast("long")
    a = F.coalesce(F.col("added"), F.lit(0)).cast("long")
    return out.select("page_id", "url", e.alias("extracted"), (e - a).alias("already_stored"), a.alias("added"))


def stored_years(store: DataFrame) -> DataFrame:
    return store.select("year").distinct()


def fuel_stored_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct report years held in the store (null counts as one value)."""
    return stored_years(read_table(spark, tables_dir, "fuel_store"))


def fuel_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest stored price date with mode ``append``, or 1990-01-01 with mode ``replace``."""
    return high_watermark(read_table(spark, tables_dir, "fuel_store"), "price_date", "1990-01-01")


def load_plan(store: DataFrame, first_year: int, as_of: str) -> DataFrame:
    """One row: ``backfill`` of every year without comparison when the store is empty,
    else ``refresh`` of the year of ``as_of`` with comparison. Decided before any fetch;
    reading stops at the first stored row."""
    held = store.limit(1).agg(F.count(F.lit(1)).alias("_n"))
    refresh = F.col("_n") > 0
    last = F.year(F.lit(as_of).cast("date"))
    return held.select(
        F.when(refresh, F.lit("refresh")).otherwise(F.lit("backfill")).alias("mode"),
        F.when(refresh, last).otherwise(F.lit(first_year)).cast("int").alias("first_year"),
        last.cast("int").alias("last_year"),
        refresh.alias("dedupe"),
    )


def fuel_load_plan(spark: SparkSession, tables_dir: str, first_year: int = 2012, as_of: str = "2019-12-31") -> DataFrame:
    return load_plan(read_table(spark, tables_dir, "fuel_store"), first_year, as_of)


def planned_reports(manifest: DataFrame, plan: DataFrame) -> DataFrame:
    """The manifest's reports in the years of a one-row load plan."""
    first, last = (plan.select(name).scalar() for name in ("first_year", "last_year"))
    return manifest.where(F.col("year").between(first, last))


def fuel_refresh_plan_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reports that the next run of the fuel job requests."""
    return planned_reports(fuel_report_manifest(spark, tables_dir), fuel_load_plan(spark, tables_dir))


def fuel_store_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows held more than once (all eight columns equal, null matching null)."""
    store = read_table(spark, tables_dir, "fuel_store")
    g = store.groupBy(*STORE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return g.where(F.col("copies") > 1)


def repaired_store(pages: DataFrame, store: DataFrame) -> DataFrame:
    """The store with every report's rows replaced by those of its latest fetch, and equal rows kept once.

    A report whose latest fetch gives no rows keeps its stored ones. All rows move once, report by report."""
    current = long_form(pages, latest_fetches(pages)).select(*STORE_COLUMNS, F.lit(1).alias("_current"))
    both = current.unionByName(store.select(*STORE_COLUMNS, F.lit(0).alias("_current")))
    once = both.repartition(*together(pages)[:2]).groupBy(*STORE_COLUMNS).agg(F.max("_current").alias("_current"))
    fetched = F.max("_current").over(Window.partitionBy("url"))
    # Neighbouring rows differ little, which keeps them small wherever they go next.
    once = once.sortWithinPartitions("url", "region", "price_date")
    return once.withColumn("_fetched", fetched).where("_current = _fetched").select(*STORE_COLUMNS)


def fuel_store_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fuel store after a repair from all fetched pages."""
    return repaired_store(read_table(spark, tables_dir, "fuel_pages"), read_table(spark, tables_dir, "fuel_store"))


def repair_fuel_store(pages: DataFrame, store_path: str) -> DataFrame:
    """Repair a stored table in place; returns ``url, removed, added`` for every report whose rows changed.

    Readers see the old rows until the repaired ones are complete."""
    stored = stored_prices(pages.sparkSession, store_path)
    repaired = stage(repaired_store(pages, stored), "fuel-repaired")
    sides = stored.select(*STORE_COLUMNS, F.lit(1).alias("_before"), F.lit(0).alias("_after")).unionByName(
        repaired.select(*STORE_COLUMNS, F.lit(0).alias("_before"), F.lit(1).alias("_after"))
    )
    change = sides.groupBy(*STORE_COLUMNS).agg((F.sum("_after") - F.sum("_before")).alias("_n"))
    counts = change.where(F.col("_n") != 0).groupBy("url").agg(
        F.sum(F.greatest(-F.col("_n"), F.lit(0))).alias("removed"), F.sum(F.greatest(F.col("_n"), F.lit(0))).alias("added")
    )
    counts = stage(counts, "fuel-repair-counts")
    write_table(repaired, store_path, mode="replace", partition_by=["year"])
    return counts


def price_history(pages: DataFrame) -> DataFrame:
    """``url, region, price_date, price, valid_from, valid_to``: every value that each price has had over successive fetches.

    A version begins with the page that brings it and ends with the next page of its url that changes it or leaves it out,
    which needs each page's successor and each price's predecessor: two windows, over a url's pages and over a
    price's values. The versions valid at any moment are the prices of each url's latest page until then.
    """
    key = ["url", "region", "price_date"]
    rows = long_form(pages).where("region IS NOT NULL AND price_date IS NOT NULL")
    values = rows.repartition(*together(pages)).groupBy(*key, "fetched_at", "page_id").agg(F.max("price").alias("price"))
    values = stage(values, "fetched-prices")
    # One page a moment: the largest page_id. Its place among the url's pages tells whether a price skipped one.
    chosen = values.groupBy("url", "fetched_at").agg(F.max("page_id").alias("page_id"))
    line = Window.partitionBy("url").orderBy("fetched_at")
    placed = chosen.select("page_id", F.row_number().over(line).alias("_place"), F.lead("fetched_at").over(line).alias("_next"))
    held = values.join(placed, "page_id").repartition(*together(pages))
    own = Window.partitionBy(*key).orderBy("_place")
    goes_on = (F.lag("_place").over(own) == F.col("_place") - 1) & F.lag("price").over(own).eqNullSafe(F.col("price"))
    versions = held.withColumn("_version", F.sum(F.when(goes_on, 0).otherwise(1)).over(own))
    return versions.groupBy(*key, "_version").agg(
        F.max("price").alias("price"), F.min("fetched_at").alias("valid_from"), F.max_by("_next", "_place").alias("valid_to")
    ).drop("_version")


def fuel_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every fuel price, with the time it held."""
    return price_history(read_table(spark, tables_dir, "fuel_pages"))


def price_revisions(pages: DataFrame, store: DataFrame) -> DataFrame:
    """Keys whose latest fetched prices differ from the stored ones (distinct, non-null, sorted).

    Both sides are tagged and dealt by report and region. There each price is marked with the sides that hold it, and lists are only
    made for keys with a price that one side lacks.
    """
    key = ["region", "price_date", "product", "report", "frequency", "url"]
    fetched = long_form(pages, latest_fetches(pages)).select(*key, "price", F.lit(0).alias("_s"), F.lit(1).alias("_f"))
    both = fetched.unionByName(store.select(*key, "price", F.lit(1).alias("_s"), F.lit(0).alias("_f")))
    known = both.where("region IS NOT NULL AND price_date IS NOT NULL").repartition(*together(pages))
    prices = known.groupBy(*key, "price").agg(F.max("_s").alias("_s"), F.max("_f").alias("_f"))
    of_key = Window.partitionBy(*key)
    one_sided = F.when(F.col("price").isNotNull() & (F.col("_s") != F.col("_f")), 1).otherwise(0)
    sides = {"_stored": F.col("_s"), "_fetched": F.col("_f"), "_differ": one_sided}
    differing = prices.withColumns({name: F.max(side).over(of_key) for name, side in sides.items()}).where("_stored + _fetched + _differ = 3")
    return differing.groupBy(*key).agg(
        F.array_sort(F.collect_list(F.when(F.col("_s") == 1, F.col("price")))).alias("stored_prices"),
        F.array_sort(F.collect_list(F.when(F.col("_f") == 1, F.col("price")))).alias("fetched_prices"),
    )


def fuel_price_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = read_table(spark, tables_dir, "fuel_pages")
    store = read_table(spark, tables_dir, "fuel_store")
    return price_revisions(pages, store)


def stored_prices(spark: SparkSession, store_path: str) -> DataFrame:
    """The fuel store, kept in one folder per year; a missing store has no rows."""
    folder = store_folder(spark, store_path)
    if folder is None:
        return empty_frame(spark, STORE_SCHEMA)
    stored = spark.read.parquet(folder)
    return stored.withColumn("year", F.col("year").cast("int"))


def _append_prices(added: DataFrame, store_path: str) -> None:
    """Append staged rows to the store; nothing is written when there are none."""
    spark = added.sparkSession
    if not added.isEmpty():
        with folders_side_by_side(spark):
            added.select(*STORE_COLUMNS).write.mode("append").partitionBy("year").parquet(store_folder(spark, store_path) or store_path)


def _row_counts(reports: DataFrame, rows: DataFrame, added: DataFrame) -> DataFrame:
    """``reports`` with the rows extracted from each page, how many were stored already and how many were added."""
    counted = lambda df, name: df.groupBy("page_id").agg(F.count(F.lit(1)).alias(name))
    out = reports.join(counted(rows, "_e"), "page_id", "left").join(counted(added, "_a"), "page_id", "left")
    e, a = (F.coalesce(F.col(name), F.lit(0)).cast("long") for name in ("_e", "_a"))
    return out.select(*reports.columns, e.alias("extracted"), (e - a).alias("already_stored"), a.alias("added"))


def load_fuel_prices(pages: DataFrame, store_path: str, fmt: str = "parquet") -> DataFrame:
    """Append the new rows of landed pages to a store, fetch by fetch in load order.

    Parsed rows and the rows to add are staged under the checkpoint folder before
    anything is appended, so the comparison never reads the store while it is being
    written, and a lost executor re-reads staged files instead of re-parsing pages.
    Stored rows are never rewritten; nothing is written when no row is new. Returns,
    per successful fetch, the rows extracted, already stored and added.
    """
    spark = pages.sparkSession
    stored = read_csv_store(spark, store_path, STORE_SCHEMA) if fmt == "csv" else stored_prices(spark, store_path)
    rows = stage(long_form(pages), "fuel-long-form")
    added = stage(new_rows(rows, _of_years(stored, pages), STORE_COLUMNS, order=FETCH_ORDER, together=together(pages)), "fuel-added")
    if fmt == "parquet":
        _append_prices(added, store_path)
    elif not added.isEmpty():
        append_csv(added.select(*STORE_COLUMNS), store_path)
    return _row_counts(successful(pages).select("page_id", "url"), rows, added)


def _of_years(stored: DataFrame, pages: DataFrame) -> DataFrame:
    """Stored rows between the first and the last year of ``pages``, or without a year; other years' folders stay unread."""
    first, last = pages.agg(F.min("year"), F.max("year")).first()
    return stored.where(F.col("year").isNull() | F.col("year").between(F.lit(first), F.lit(last)))


def run_fuel_job(
    markets: DataFrame,
    store_path: str,
    first_year: int = 2012,
    as_of: str = "2019-12-31",
    pause: float = 2.0,
    requests_per_host: int = 1,
    opener: Opener | None = None,
) -> DataFrame:
    """The whole fuel job: plan, list the reports, fetch them, parse their pages and append what is new.

    An empty store gets every year; a filled one gets the latest year again, compared only with
    what it holds of that year. Requests to one host wait ``pause`` seconds for each other, in as many lanes
    as ``requests_per_host``. Returns one row per requested report: ``url, status, error`` and the rows
    extracted, already stored and added. Failed requests stay in it.
    """
    spark = markets.sparkSession
    stored = stored_prices(spark, store_path)
    plan = load_plan(stored, first_year, as_of).first()
    years = F.col("year").between(plan.first_year, plan.last_year)
    reports = stage(report_manifest(markets, first_year, as_of).where(years), "fuel-reports")
    requests = reports.select(F.col("url").alias("source_id"), "url")
    fetched = stage(fetch_manifest(requests, pause, opener=opener, requests_per_host=requests_per_host), "fuel-fetched")
    pages = fetched.join(reports, "url").select(
        F.xxhash64("url").alias("page_id"), "url", "product", "report", "frequency", "year", "status", "error",
        F.current_timestamp().cast("timestamp_ntz").alias("fetched_at"), F.decode("content", "UTF-8").alias("html"),
    )
    rows = stage(long_form(pages), "fuel-long-form")
    added = stage(new_rows(rows, stored.where(years), STORE_COLUMNS, together=together(pages)), "fuel-added") if plan.dedupe else rows
    _append_prices(added, store_path)
    return _row_counts(pages.select("page_id", "url", "status", "error"), rows, added).drop("page_id")


def report_coverage(manifest: DataFrame, pages: DataFrame) -> DataFrame:
    """Per market and year: reports expected, held (a successful fetch exists), tried but
    only failed, never fetched, and the held share."""
    fetched = pages.groupBy("url").agg(F.max((F.col("status") == 200).cast("int")).alias("_ok"))
    m = manifest.join(fetched, "url", "left")
    g = m.groupBy("market", "year").agg(
        F.count(F.lit(1)).alias("expected"),
        F.count_if(F.col("_ok") == 1).alias("held"),
        F.count_if(F.col("_ok") == 0).alias("failed_only"),
        F.count_if(F.col("_ok").isNull()).alias("never_fetched"),
    )
    return g.select(
        "market", "year",
        *[F.col(c).cast("long").alias(c) for c in ("expected", "held", "failed_only", "never_fetched")],
        F.try_divide(F.col("held").cast("double"), F.col("expected")).alias("coverage"),
    )


def fuel_report_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How complete the held fuel reports are, per market and year of the manifest."""
    return report_coverage(fuel_report_manifest(spark, tables_dir), read_table(spark, tables_dir, "fuel_pages"))
