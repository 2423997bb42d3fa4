"""How the stocks of an index move together: return correlations, and the network of the strongest ones.

Pairs of tickers are compared block by block. Each ticker's returns are one row, a few thousand days at most; a block of tickers
meets every other block once, and one task multiplies the two blocks' returns as matrices. So no join carries a row for
each pair of bars.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyfeed.functions.text import add_suffix
from tidyfeed.plans.index import RANGE_END, RANGE_START, TICKER_SUFFIX, members
from tidyfeed.tables import read_table

# Tickers to a block.
BLOCK = 64
EDGES = "file_id bigint, ticker_a string, ticker_b string, days bigint, correlation double"
TREE = f"{EDGES}, group_ticker string"


def daily_returns(bars: DataFrame, start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    """``ticker, day, gain`` of every bar whose previous bar closed above or below zero; of several closes a day the highest counts."""
    dated = bars.where(F.col("bar_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    closes = dated.groupBy("ticker", "bar_date").agg(F.max("close").alias("close"))
    before = F.lag("close").over(Window.partitionBy("ticker").orderBy("bar_date"))
    gains = closes.withColumn("_before", before).where("_before <> 0")
    return gains.select("ticker", F.unix_date("bar_date").alias("day"), (F.col("close") / F.col("_before") - 1).alias("gain"))


def pair_statistics(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Common days and correlations of all columns of ``a`` with all of ``b``; missing returns are NaN.

    A correlation is NaN where one side is constant over the common days."""
    has_a, has_b = ~np.isnan(a), ~np.isnan(b)
    # Sums of values near zero lose no digits; correlations don't depend on the shift.
    a, b = (np.where(has, side - np.nan_to_num(np.nanmean(np.where(has.any(0), side, 0), axis=0)), 0) for has, side in ((has_a, a), (has_b, b)))
    ma, mb = has_a.astype(float), has_b.astype(float)
    n = ma.T @ mb
    with np.errstate(divide="ignore", invalid="ignore"):
        mean_a, mean_b = a.T @ mb / n, ma.T @ b / n
        var_a, var_b = (a * a).T @ mb / n - mean_a**2, ma.T @ (b * b) / n - mean_b**2
        found = (a.T @ b / n - mean_a * mean_b) / np.sqrt(var_a * var_b)
        # Rounding hides whether a tiny variance is none at all.
        doubtful = (n >= 2) & ~((var_a > 1e-9 * (a * a).T @ mb / n) & (var_b > 1e-9 * (ma.T @ (b * b)) / n))
    for i, j in zip(*np.nonzero(doubtful)):
        both = has_a[:, i] & has_b[:, j]
        x, y = a[both, i], b[both, j]
        found[i, j] = np.nan if np.ptp(x) == 0 or np.ptp(y) == 0 else np.corrcoef(x, y)[0, 1]
    return n.astype(np.int64), np.clip(found, -1, 1)


def _matrix(rows: list[dict], first: int, last: int) -> np.ndarray:
    """Returns by day and ticker."""
    out = np.full((last - first + 1, len(rows)), np.nan)
    for column, row in enumerate(rows):
        out[np.array(row["days"], dtype=int) - first, column] = row["gains"]
    return out


def _block_pairs(table: pa.Table) -> pa.Table:
    """The edges between the tickers of two blocks, or within one."""
    rows = table.to_pylist()
    first, last = min(min(row["days"]) for row in rows), max(max(row["days"]) for row in rows)
    low, high = rows[0]["low"], rows[0]["high"]
    left, right = ([row for row in rows if row["block"] == block] for block in (low, high))
    found: list[tuple] = []
    if left and right:
        days, correlations = pair_statistics(_matrix(left, first, last), _matrix(right, first, last))
        for i, j in zip(*np.nonzero(days >= 2)):
            a, b = left[i]["ticker"], right[j]["ticker"]
            if a < b or (low != high and a != b):
                value = float(correlations[i, j])
                found.append((rows[0]["file_id"], min(a, b), max(a, b), int(days[i, j]), None if np.isnan(value) else value))
    names = ["file_id", "ticker_a", "ticker_b", "days", "correlation"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.float64()]
    return pa.table([pa.array([row[i] for row in found], kind) for i, kind in enumerate(kinds)], names)


def return_correlations(member_rows: DataFrame, bars: DataFrame) -> DataFrame:
    """One row per member list and pair of its tickers that have returns on two days or more in common."""
    listed = member_rows.where(F.col("symbol").isNotNull()).select("file_id", add_suffix(F.col("symbol"), TICKER_SUFFIX).alias("ticker")).distinct()
    gains = daily_returns(bars.join(listed.select("ticker").distinct(), "ticker", "left_semi"))
    series = gains.groupBy("ticker").agg(F.collect_list(F.struct("day", "gain")).alias("_s"))
    series = series.select("ticker", F.col("_s.day").alias("days"), F.col("_s.gain").alias("gains"))
    sizes = listed.groupBy("file_id").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("_blocks"))
    dealt = listed.join(sizes, "file_id").withColumn("block", F.pmod(F.xxhash64("ticker"), F.col("_blocks")).cast("int"))
    met = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    met = met.select("file_id", F.least("block", "_other").alias("low"), F.greatest("block", "_other").alias("high"), "block", "ticker")
    return met.join(series, "ticker").groupBy("file_id", "low", "high").applyInArrow(_block_pairs, EDGES)


def index_return_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How closely the daily returns of each pair of index members move together."""
    return return_correlations(members(read_table(spark, tables_dir, "landed_files")), read_table(spark, tables_dir, "quote_bars"))


def _strongest(table: pa.Table) -> pa.Table:
    """The edges of one member list that Kruskal's rule keeps, with the first ticker of their group."""
    rows = sorted(table.to_pylist(), key=lambda row: (-round(row["correlation"], 9), row["ticker_a"], row["ticker_b"]))
    parent: dict[str, str] = {}

    def group(ticker: str) -> str:
        while parent.setdefault(ticker, ticker) != ticker:
            parent[ticker] = ticker = parent[parent[ticker]]
        return ticker

    kept = []
    for row in rows:
        a, b = sorted((group(row["ticker_a"]), group(row["ticker_b"])))
        if a != b:
            parent[b] = a
            kept.append(row)
    groups = pa.array([group(row["ticker_a"]) for row in kept], pa.string())
    return pa.Table.from_pylist(kept, table.schema).append_column("group_ticker", groups)


def strongest_tree(edges: DataFrame) -> DataFrame:
    """Per member list, the strongest correlations that connect its tickers without circles.

    An edge that closes a circle among some of the edges does so among all of them. So each share of a list's edges is thinned by itself
    first, and the last step only meets a few edges a ticker and share."""
    known = edges.where(F.col("correlation").isNotNull())
    share = F.pmod(F.xxhash64("ticker_a"), F.lit(BLOCK)).alias("_share")
    thinned = known.groupBy("file_id", share).applyInArrow(lambda table: _strongest(table), TREE).drop("group_ticker")
    return thinned.groupBy("file_id").applyInArrow(lambda table: _strongest(table), TREE)


def index_stock_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The network of an index's stocks, one tree for each group of connected tickers."""
    return strongest_tree(index_return_correlations(spark, tables_dir))
