"""Streams: fuel prices and their board, daily bulletin prices and running comment-term counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidyfeed.operators.incremental import new_rows
from tidyfeed.operators.terms import term_counts, top_terms
from tidyfeed.plans import bulletin, fuel, letters
from tidyfeed.session import drop_stage, scratch_path, stage
from tidyfeed.sinks.stores import create_table, path_exists, read_table_store, write_table
from tidyfeed.sinks.versions import store_folder
from tidyfeed.tables import read_table, read_table_stream


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool, output_mode: str = "append") -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).outputMode(output_mode)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def fuel_prices_stream(pages: DataFrame, base_store: DataFrame, added_path: str, checkpoint: str,
                       available_now: bool = False) -> StreamingQuery:
    """Append each micro-batch's new price rows to ``added_path``.

    A row is new when neither ``base_store`` (the store at the start), nor a row
    already appended, nor an earlier fetch of the same batch holds it; so the
    appended rows equal the batch job's whatever the micro-batch boundaries.
    """
    spark = pages.sparkSession

    def handle(batch: DataFrame, epoch: int) -> None:
        ok = stage(batch.where(F.col("status") == 200), "fuel-stream-batch")
        stored = base_store.select(*fuel.STORE_COLUMNS)
        if path_exists(spark, added_path):
            stored = stored.unionByName(read_table_store(spark, added_path).select(*fuel.STORE_COLUMNS))
        added = stage(fuel.added_rows(ok, stored).select(*fuel.STORE_COLUMNS), "fuel-stream-added")
        if not added.isEmpty():
            added.write.mode("append").parquet(added_path)

    return _start(pages, handle, checkpoint, available_now)


def daily_prices_stream(pages: DataFrame, store_path: str, urls_path: str, checkpoint: str,
                        available_now: bool = False) -> StreamingQuery:
    """Append each newly arriving bulletin url's first page of prices to ``store_path``.

    ``urls_path`` records every url taken, so a later fetch of it is skipped even when
    its first page gave no rows.
    """
    spark = pages.sparkSession

    def handle(batch: DataFrame, epoch: int) -> None:
        staged = stage(batch, "bulletin-stream-batch")
        fresh = staged
        taken_before = []
        if path_exists(spark, urls_path):
            taken_before.append(spark.read.parquet(urls_path).select("url"))
        if path_exists(spark, store_path):
            taken_before.append(spark.read.parquet(store_path).select("url"))
        for held in taken_before:
            fresh = fresh.join(held.distinct(), "url", "left_anti")
        first = bulletin.first_fetches(fresh)
        taken = stage(fresh.join(first, "page_id", "left_semi"), "bulletin-stream-taken")
        if taken.isEmpty():
            return
        rows = bulletin.price_rows(taken).select(*bulletin.OUTPUT_COLUMNS)
        rows.write.mode("append").parquet(store_path)
        taken.select("url").write.mode("append").parquet(urls_path)

    return _start(pages, handle, checkpoint, available_now)


TERMS_SCHEMA = "term string, n bigint, rank int"


def _start_table(spark: SparkSession, path: str, schema: str) -> None:
    """An empty table for a stream that has none yet, so that it can be read before the first rows arrive."""
    if store_folder(spark, path) is None:
        create_table(spark, path, schema)


def comment_terms_stream(letter_rows: DataFrame, result_path: str, checkpoint: str, k: int = letters.TOP_TERMS,
                         available_now: bool = False) -> StreamingQuery:
    """Keep running term counts in the stream's state store and the top ``k`` in a table that every micro-batch brings up to date.

    Only terms that a micro-batch changed leave the state. As counts never fall, the new top lies among these and the
    old top, so the whole vocabulary is never sorted again. The state is checkpointed and a repeated
    micro-batch gives the same table, so a restart neither loses nor double-counts a letter."""
    spark = letter_rows.sparkSession
    _start_table(spark, result_path, TERMS_SCHEMA)
    counts = term_counts(letters.comment_text(letter_rows), "text", letters.STOP_WORDS)

    def handle(batch: DataFrame, epoch: int) -> None:
        changed = stage(batch, "changed-terms")
        held = read_table_store(spark, result_path).select("term", "n")
        candidates = held.join(changed.select("term"), "term", "left_anti").unionByName(changed)
        write_table(top_terms(candidates, k), result_path, mode="replace")
        drop_stage(changed)

    return _start(counts, handle, checkpoint, available_now, output_mode="update")


BOARD_KEY = ["market", "region", "product", "report", "frequency"]
BOARD_SCHEMA = (
    "market string, region string, product string, report string, frequency string, "
    "price_date date, fetched_at timestamp_ntz, page_id bigint, price double, url string"
)


def latest_prices(prices: DataFrame) -> DataFrame:
    """The current price per market, region, product, report and frequency: that of the latest date, from the last page with a
    price for it. The answer for two tables together is that for their two answers, so it can be kept up to date."""
    order = F.struct("price_date", "fetched_at", "page_id", "price", "url")
    return prices.groupBy(*BOARD_KEY).agg(F.max(order).alias("_top")).select(*BOARD_KEY, "_top.*")


def latest_fuel_prices_stream(pages: DataFrame, board_path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep a board of current fuel prices up to date as report pages land (see :func:`latest_prices`).

    The board is replaced as a whole after every micro-batch, so readers never see half of one. It is all the
    state there is, and meeting a page twice changes nothing, so a restart neither loses nor repeats one."""
    spark = pages.sparkSession
    _start_table(spark, board_path, BOARD_SCHEMA)

    def handle(batch: DataFrame, epoch: int) -> None:
        landed = stage(batch, "board-pages")
        rows = fuel.long_form(landed).where("region IS NOT NULL AND price_date IS NOT NULL AND price IS NOT NULL")
        fresh = rows.join(landed.select("page_id", "market"), "page_id").select(*BOARD_KEY, "price_date", "fetched_at", "page_id", "price", "url")
        held = read_table_store(spark, board_path)
        write_table(latest_prices(held.unionByName(fresh)), board_path, mode="replace")
        drop_stage(landed)

    return _start(pages, handle, checkpoint, available_now)


def latest_fuel_prices_stream_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the board's stream over the landed pages until they are all processed; the board."""
    board = scratch_path(spark, "price-board")
    pages = read_table_stream(spark, tables_dir, "fuel_pages")
    run_to_end(latest_fuel_prices_stream(pages, board, scratch_path(spark, "price-board-checkpoint"), available_now=True))
    return read_table_store(spark, board).select(*BOARD_KEY, "price_date", "price", "url", "fetched_at")


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def fuel_prices_stream_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the fuel stream over the landed pages until they are all processed; the appended rows."""
    added = scratch_path(spark, "fuel-stream-added")
    q = fuel_prices_stream(read_table_stream(spark, tables_dir, "fuel_pages"), read_table(spark, tables_dir, "fuel_store"),
                           added, scratch_path(spark, "fuel-stream-checkpoint"), available_now=True)
    run_to_end(q)
    if not path_exists(spark, added):
        return spark.createDataFrame([], fuel.STORE_SCHEMA)
    return spark.read.parquet(added)


def daily_prices_stream_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = scratch_path(spark, "bulletin-stream-store")
    q = daily_prices_stream(read_table_stream(spark, tables_dir, "bulletin_pages"), store,
                            scratch_path(spark, "bulletin-stream-urls"), scratch_path(spark, "bulletin-stream-checkpoint"),
                            available_now=True)
    run_to_end(q)
    if not path_exists(spark, store):
        return spark.createDataFrame([], "close_last_trade_day string, price double, units string, implied_values double, price_date date, url string")
    return spark.read.parquet(store)


def comment_terms_stream_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = scratch_path(spark, "terms-stream-result")
    q = comment_terms_stream(read_table_stream(spark, tables_dir, "letters"), result,
                             scratch_path(spark, "terms-stream-checkpoint"), available_now=True)
    run_to_end(q)
    return read_table_store(spark, result)
