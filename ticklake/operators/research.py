"""Inputs for price models and backtests: value bars, asset turnover, hourly features, crossovers.

Windows run over bars or over the trades of one minute, never over an instrument's
whole trade history, so a symbol that holds most trades is still spread out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .bars import minute_bars, rollup

_INSTRUMENT = ["market", "symbol"]
HOUR = 3600
# Currencies that count as one unit of the currency turnover is given in.
UNIT_QUOTES = ("USDT", "USD")
# Lengths of the fast and the slow average, in daily closes.
FAST, SLOW = (5, 10, 20), (20, 50)


def notional_bars(trades: DataFrame, n_bars: int = 1000) -> DataFrame:
    """Bars of equal traded value: a trade belongs to the bar that it starts in.

    ``trades`` carry their exact notional. The value before a trade is that of all
    earlier minutes, summed over one row a minute, plus that of earlier trades in its own.
    An instrument without traded value has the single bar 0.
    """
    minute = [*_INSTRUMENT, "_minute"]
    order = F.struct("event_time", "id_num", "id_text")
    # Whole units of the eighth decimal, so that the share of the total is exact.
    units = trades.withColumn("_minute", F.date_trunc("minute", "event_time")).withColumn(
        "_units", F.coalesce((F.col("notional") * 100_000_000).cast("decimal(28,0)"), F.lit(0)))
    whole = Window.partitionBy(*_INSTRUMENT)
    earlier = whole.orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = units.groupBy(*minute).agg(F.sum("_units").alias("_sum")).select(
        *minute, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_earlier"), F.sum("_sum").over(whole).alias("_total"))
    within = Window.partitionBy(*minute).orderBy("event_time", "id_num", "id_text").rowsBetween(Window.unboundedPreceding, -1)
    placed = units.join(minutes, minute).withColumn(
        "_before", (F.col("_earlier") + F.coalesce(F.sum("_units").over(within), F.lit(0))) * n_bars)
    number = F.when(F.col("_total") > 0, F.least(
        F.expr("(_before - pmod(_before, _total)) div _total"), F.lit(n_bars - 1))).otherwise(F.lit(0))
    return placed.groupBy(*_INSTRUMENT, number.cast("bigint").alias("bar")).agg(
        F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"),
        F.min_by("price", order).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", order).alias("close"), F.sum("size").alias("volume"),
        F.coalesce(F.sum("notional"), F.lit(0)).cast("double").alias("notional"), F.count(F.lit(1)).alias("n_trades"))


def _unit_rates(quotes: DataFrame, volumes: DataFrame) -> DataFrame:
    """What each (day, quote) is worth, from the day's average spot prices; no row where none tells.

    The first way that exists counts: the quote's own price, the inverse of the unit's
    price in the quote, or the way round by BTC.
    """
    prices = volumes.filter((F.col("market") == "spot") & (F.col("vwap") > 0)).select(
        "day", F.col("symbol").alias("_pair"), F.col("vwap").alias("_price"))
    quote = F.col("quote")
    pairs = {"own": F.concat(quote, F.lit("USDT")), "inverse": F.concat(F.lit("USDT"), quote),
             "btc": F.lit("BTCUSDT"), "btc_in_quote": F.concat(F.lit("BTC"), quote)}
    asked = quotes.select("day", "quote", F.explode(F.create_map(
        *[x for way, pair in pairs.items() for x in (F.lit(way), pair)])).alias("_way", "_pair"))
    found = asked.join(prices, ["day", "_pair"]).groupBy("day", "quote").agg(
        *[F.max(F.when(F.col("_way") == way, F.col("_price"))).alias(way) for way in pairs])
    return found.select("day", "quote", F.coalesce("own", 1 / F.col("inverse"), F.col("btc") / F.col("btc_in_quote")).alias("_rate"))


def asset_turnover(volumes: DataFrame, instruments: DataFrame) -> DataFrame:
    """Daily turnover of every base asset over its pairs in both markets, in USDT, with share and place.

    ``volumes`` are rows of :func:`~ticklake.operators.bars.volume_by_day`, read twice.
    Instruments without a base and a quote are left out; pairs whose quote has no
    rate that day are counted, but add nothing.
    """
    pairs = instruments.filter(F.col("base").isNotNull() & F.col("quote").isNotNull()).select(
        F.col("asset_type").alias("market"), F.col("id").alias("symbol"), "base", "quote")
    traded = volumes.join(pairs, _INSTRUMENT).select("day", "base", "quote", "quote_notional")
    rates = _unit_rates(traded.select("day", "quote").distinct(), volumes)
    rate = F.when(F.col("quote").isin(*UNIT_QUOTES), F.lit(1.0)).otherwise(F.col("_rate"))
    days = traded.join(rates, ["day", "quote"], "left").withColumn("_rate", rate).groupBy("day", "base").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.count_if(F.col("_rate").isNull()).alias("n_unconverted"),
        F.coalesce(F.sum(F.col("quote_notional") * F.col("_rate")), F.lit(0.0)).alias("turnover_usdt"))
    day = Window.partitionBy("day")
    total = F.sum("turnover_usdt").over(day)
    return days.select("day", "base", "n_pairs", "n_unconverted", "turnover_usdt",
                       F.when(total != 0, F.col("turnover_usdt") / total).alias("share"),
                       F.rank().over(day.orderBy(F.col("turnover_usdt").desc())).cast("bigint").alias("place"))


def hourly_features(trades: DataFrame, funding: DataFrame) -> DataFrame:
    """One row per traded hour with what is known at its end, and the return of the hour after.

    ``trades`` carry their side; ``funding`` are stored funding rows with row_no, of which
    the smallest counts where a stamp repeats. Returns need a bar exactly one hour or one
    day before. Funding stamps are put between the hours of their contract, so that each
    hour takes the last one by its end in the pass that computes the returns.
    """
    bought = F.sum(F.when(F.col("side") == "buy", F.col("size")).otherwise(F.lit(0.0)))
    hours = trades.groupBy(*_INSTRUMENT, F.date_trunc("hour", "event_time").alias("start")).agg(
        F.max_by("price", F.struct("event_time", "id_num", "id_text")).alias("close"),
        F.sum("size").alias("_volume"), bought.alias("_bought")).withColumn(
        "_known", F.unix_micros("start") + F.lit(HOUR * 1_000_000))
    stamps = funding.groupBy("export_symbol", "timestamp").agg(F.min_by("fundingrate", "row_no").alias("_rate")).select(
        F.lit("contract").alias("market"), F.col("export_symbol").alias("symbol"),
        F.unix_micros("timestamp").alias("_known"), "_rate")
    # A stamp sorts before the hour that ends with it.
    known = Window.partitionBy(*_INSTRUMENT).orderBy("_known", F.col("start").isNotNull()).rowsBetween(
        Window.unboundedPreceding, 0)
    hours = hours.unionByName(stamps, allowMissingColumns=True).withColumn(
        "funding_rate", F.last("_rate", ignorenulls=True).over(known)).filter(F.col("start").isNotNull())

    by_time = Window.partitionBy(*_INSTRUMENT).orderBy(F.unix_seconds("start"))

    def at(column: str, offset: int):
        return F.first(column).over(by_time.rangeBetween(offset, offset))

    def change(span: int):
        before = at("close", -span)
        return F.when(before != 0, F.col("close") / before - 1)

    returns = hours.withColumn("return_1h", change(HOUR)).withColumn("return_24h", change(24 * HOUR))
    return returns.select(
        *_INSTRUMENT, "start", "close", "return_1h", "return_24h",
        F.stddev_samp("return_1h").over(by_time.rangeBetween(1 - 24 * HOUR, 0)).alias("volatility_24h"),
        F.when(F.col("_volume") != 0, F.col("_bought") / F.col("_volume")).alias("buy_share"),
        "funding_rate", at("return_1h", HOUR).alias("next_return"))


def crossover_backtest(trades: DataFrame, fast: tuple[int, ...] = FAST, slow: tuple[int, ...] = SLOW) -> DataFrame:
    """Backtest of holding an instrument while the mean of its last closes exceeds that of more of them.

    Daily closes above 0 follow each other directly, whatever days are missing. From the
    ``slow``-th close on, a step to the next close is held if the fast mean is above the slow
    one by more than a billionth of it. There are no costs; each pair of lengths with
    fast < slow gives a row per instrument that has more than ``slow`` closes.
    """
    closes = rollup(minute_bars(trades), _INSTRUMENT, ["1d"], "n").filter(F.col("close") > 0)
    days = Window.partitionBy(*_INSTRUMENT).orderBy("start")
    means = {n: F.avg("close").over(days.rowsBetween(1 - n, 0)) for n in sorted({*fast, *slow})}
    steps = closes.select(*_INSTRUMENT, "start", F.row_number().over(days).alias("_n"),
                          (F.lead("close").over(days) / F.col("close")).alias("_growth"),
                          *[mean.alias(f"_mean_{n}") for n, mean in means.items()])
    pairs = F.array(*[F.struct(F.lit(f).alias("fast"), F.lit(s).alias("slow"), F.col(f"_mean_{f}").alias("of_fast"),
                               F.col(f"_mean_{s}").alias("of_slow")) for f in fast for s in slow if f < s])
    key = [*_INSTRUMENT, "fast", "slow"]
    tried = steps.filter(F.col("_growth").isNotNull()).select(
        *_INSTRUMENT, "start", "_n", "_growth", F.inline(pairs)).filter(F.col("_n") >= F.col("slow"))
    held = F.col("of_fast") - F.col("of_slow") > F.col("of_slow") * 1e-9
    so_far = Window.partitionBy(*key).orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
    equity = tried.withColumn("_held", held).withColumn(
        "_equity", F.product(F.when(F.col("_held"), F.col("_growth")).otherwise(F.lit(1.0))).over(so_far))
    peak = F.greatest(F.lit(1.0), F.max("_equity").over(so_far))
    return equity.withColumn("_drawdown", 1 - F.col("_equity") / peak).groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_steps"), F.count_if("_held").alias("n_held"),
        (F.max_by("_equity", "start") - 1).alias("total_return"), F.max("_drawdown").alias("max_drawdown"))
