"""What makes up pump prices, and how they follow crude futures.

The retail, tax-free and wholesale reports of the fuel store are set side by side: tax is what lies between the first two, the
retailer's margin what lies between the last two.

Pump prices and futures are compared block by block. The moves of a region's product are one row, and so are those of a contract. One
task multiplies the moves of a block of each as matrices, so no join carries a row for each pair of moves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyfeed.plans import fuel, futures
from tidyfeed.session import stage_counted
from tidyfeed.tables import read_table

PRICE_REPORTS = {"retail": "Retail", "retail_excl_tax": "Retail excl tax", "wholesale": "Wholesale"}
PRICE_KEY = ["market", "region", "price_date", "product", "frequency"]
# Weeks by which pump prices may trail the futures.
LAGS = range(9)
LEAST_PAIRS = 3
# Regions' products, and contracts, to a block.
PUMP_BLOCK = 256
FUTURES_BLOCK = 32
FOUND = "contract string, market string, region string, product string, lag int, weeks bigint, slope double, correlation double"


def url_market(url: Column | str) -> Column:
    """The path segment right after the first ``/reports/`` of a report's url; null if there is none."""
    return F.nullif(F.regexp_extract(url, r"(?s)^.*?/reports/([^/?#]*)", 1), F.lit(""))


def tax_and_margin(prices: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per market, region, date, product and frequency, from stored prices of all reports.

    All reports are set side by side in one aggregation, so every price moves once at most. Prices are dealt to ``tasks`` by what the
    rows of a region in a report share, so that these travel side by side and compress well. Of several prices the highest counts.
    """
    known = prices.where("region IS NOT NULL AND price_date IS NOT NULL AND price IS NOT NULL").where(F.col("report").isin(*PRICE_REPORTS.values()))
    of_report = [F.max(F.when(F.col("report") == report, F.col("price"))).alias(name) for name, report in PRICE_REPORTS.items()]
    dealt_by = [name for name in PRICE_KEY if name != "price_date"]
    placed = known.select(url_market("url").alias("market"), *PRICE_KEY[1:], "report", "price")
    sides = placed.repartition(*([tasks] if tasks else []), *dealt_by).groupBy(*PRICE_KEY).agg(*of_report)
    tax, margin = F.col("retail") - F.col("retail_excl_tax"), F.col("retail_excl_tax") - F.col("wholesale")
    return sides.select("*", tax.alias("tax"), margin.alias("margin"))


def fuel_tax_and_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pump price of the repaired fuel store, split into wholesale price, margin and tax."""
    tasks, *_ = fuel.together(read_table(spark, tables_dir, "fuel_pages"))
    return tax_and_margin(fuel.fuel_store_repair(spark, tables_dir), tasks)


def weekly_moves(prices: DataFrame) -> DataFrame:
    """``market, region, product, price_date, pump_move``: the change of weekly retail prices since exactly 7 days before."""
    weekly = prices.where("frequency = 'Weekly' AND retail IS NOT NULL").withColumn("_day", F.unix_date("price_date"))
    week_before = Window.partitionBy("market", "region", "product").orderBy("_day").rangeBetween(-7, -7)
    moved = weekly.withColumn("_before", F.max("retail").over(week_before)).where("_before IS NOT NULL")
    return moved.select("market", "region", "product", "price_date", F.round(F.col("retail") - F.col("_before"), 6).alias("pump_move"))


def futures_moves(front: DataFrame) -> DataFrame:
    """``contract, week_end, futures_move``: the sum of front price changes over the 7 days up to each day that has any.

    Each change counts for the seven weeks that hold its day, so there is no join of dates with ranges of dates."""
    days = front.where("change IS NOT NULL").select("contract", "change", F.explode(F.sequence("trade_date", F.date_add("trade_date", 6))).alias("week_end"))
    return days.groupBy("contract", "week_end").agg(F.round(F.sum("change"), 6).alias("futures_move"))


def _exact_moments(x: np.ndarray, y: np.ndarray, has_y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Variances of ``x`` and of every column of ``y``, and their covariances, over the days that a column has; a variance is 0 only
    where all values are equal."""
    n, x = has_y.sum(0), x[:, None]
    from_mean = [np.where(has_y, side - np.where(has_y, side, 0).sum(0) / n, 0) for side in (x, y)]
    still = [np.where(has_y, side, np.inf).min(0) == np.where(has_y, side, -np.inf).max(0) for side in (x, y)]
    var_x, var_y = (np.where(same, 0, (side * side).sum(0) / n) for same, side in zip(still, from_mean))
    return var_x, var_y, (from_mean[0] * from_mean[1]).sum(0) / n


def paired_moments(x: np.ndarray, has_x: np.ndarray, y: np.ndarray, has_y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Common days of all columns of ``x`` with all of ``y``, and over these days both variances and the covariance.

    ``has_x`` and ``has_y`` tell which days a column has. A variance is 0 only where all values are equal."""
    mx, my = has_x.astype(float), has_y.astype(float)
    raw_x, raw_y = x, y
    with np.errstate(divide="ignore", invalid="ignore"):
        # Sums of values near zero lose few digits; the results don't depend on the shift.
        x, y = (np.where(has, side - np.where(has, side, 0).sum(0) / np.maximum(has.sum(0), 1), 0) for side, has in ((x, has_x), (y, has_y)))
        n = mx.T @ my
        mean_x, mean_y = x.T @ my / n, mx.T @ y / n
        square_x, square_y = (x * x).T @ my / n, mx.T @ (y * y) / n
        var_x, var_y, both = square_x - mean_x**2, square_y - mean_y**2, x.T @ y / n - mean_x * mean_y
        # Small differences of large squares are mostly rounding, so these few are taken again from the moves themselves.
        doubtful = (n >= LEAST_PAIRS) & ~((var_x > 1e-3 * square_x) & (var_y > 1e-3 * square_y))
        for i in np.nonzero(doubtful.any(1))[0]:
            j, days = np.nonzero(doubtful[i])[0], has_x[:, i]
            var_x[i, j], var_y[i, j], both[i, j] = _exact_moments(raw_x[days, i], raw_y[np.ix_(days, j)], has_y[np.ix_(days, j)])
    return n.astype(np.int64), var_x, var_y, both


def _by_day(series: pa.Table, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The moves of every row of ``series`` as columns over the given sorted days, and which days each has."""
    moves, has = np.zeros((len(days), len(series))), np.zeros((len(days), len(series)), dtype=bool)
    for column, (at, values) in enumerate(zip(series["days"], series["moves"])):
        at, values = at.values.to_numpy(), values.values.to_numpy()
        row = np.minimum(np.searchsorted(days, at), len(days) - 1)
        known = days[row] == at
        moves[row[known], column], has[row[known], column] = values[known], True
    return moves, has


def _block_pass_through(pump: pa.Table, crude: pa.Table) -> pa.Table:
    """What :func:`pass_through` finds between a block of pump prices and a block of contracts."""
    schema = pa.schema([(name, pa.string()) for name in ("contract", "market", "region", "product")]
                       + [("lag", pa.int32()), ("weeks", pa.int64()), ("slope", pa.float64()), ("correlation", pa.float64())])
    if not len(pump) or not len(crude):
        return schema.empty_table()
    dates = np.unique(np.concatenate([row.values.to_numpy() for row in pump["days"]]))
    y, has_y = _by_day(pump, dates)
    week_ends = np.unique(np.concatenate([dates - 7 * lag for lag in LAGS]))
    x, has_x = _by_day(crude, week_ends)
    found = []
    for lag in LAGS:
        at = np.searchsorted(week_ends, dates - 7 * lag)
        weeks, var_x, var_y, both = paired_moments(x[at], has_x[at], y, has_y)
        i, j = np.nonzero(weeks >= LEAST_PAIRS)
        var_x, var_y, both = var_x[i, j], var_y[i, j], both[i, j]
        still = (var_x == 0) | (var_y == 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            slope, correlation = both / var_x, both / (np.sqrt(var_x) * np.sqrt(var_y))
        found.append(pa.table([
            crude["contract"].take(pa.array(i)), *[pump[name].take(pa.array(j)) for name in ("market", "region", "product")],
            pa.array(np.full(len(i), lag, np.int32)), pa.array(weeks[i, j]), pa.array(slope, mask=still), pa.array(correlation, mask=still),
        ], schema=schema))
    return pa.concat_tables(found)


def _series(moves: DataFrame, keys: list[str], day: str, move: str) -> tuple[DataFrame, int]:
    """One row per key with its ``days`` and ``moves``, staged, and the number of rows."""
    listed = moves.groupBy(*keys).agg(F.collect_list(F.struct(F.unix_date(day).alias("day"), F.col(move).alias("move"))).alias("_s"))
    return stage_counted(listed.select(*keys, F.col("_s.day").alias("days"), F.col("_s.move").alias("moves")), f"{move}s".replace("_", "-"))


def pass_through(prices: DataFrame, front: DataFrame) -> DataFrame:
    """How pump price moves follow futures moves, per contract, market, region, product and lag in weeks.

    Slope and correlation are null where one side never moves differently. Combinations of fewer than three pairs are left out.
    """
    pump_key = ["market", "region", "product"]
    pump, pumps = _series(weekly_moves(prices), pump_key, "price_date", "pump_move")
    crude, contracts = _series(futures_moves(front), ["contract"], "week_end", "futures_move")
    pump_blocks, crude_blocks = (max(1, -(-rows // size)) for rows, size in ((pumps, PUMP_BLOCK), (contracts, FUTURES_BLOCK)))

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def block(keys: list[str], blocks: int) -> Column:
        return F.pmod(F.xxhash64(*keys), F.lit(blocks)).cast("int")

    pump = pump.withColumn("pump_block", block(pump_key, pump_blocks)).withColumn("crude_block", every(crude_blocks))
    crude = crude.withColumn("crude_block", block(["contract"], crude_blocks)).withColumn("pump_block", every(pump_blocks))
    met = ["pump_block", "crude_block"]
    return pump.groupBy(*met).cogroup(crude.groupBy(*met)).applyInArrow(_block_pass_through, FOUND)


def pump_price_pass_through(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly and how fast weekly pump prices follow crude futures."""
    return pass_through(fuel_tax_and_margin(spark, tables_dir), futures.futures_front_prices(spark, tables_dir))
