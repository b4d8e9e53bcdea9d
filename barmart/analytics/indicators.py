"""Indicators in which each value depends on the one before: MACD, relative strength and swings."""

import math
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, arrow_udf, expr, inline

from barmart.analytics.series import collect_ticker_series, get_valid_close_days
from barmart.operators.bars import aggregate_minute_prices, filter_priced_bars
from barmart.operators.ordering import with_adjacent_rows
from barmart.operators.ticker_days import by_ticker_day
from barmart.runtime import materialize, estimate_num_partitions

_MACD_LINES = ("ema_12", "ema_26", "macd", "signal_line")

# A block of a series is as long as it takes a weight to shrink by this factor.
_DECAY_PER_BLOCK = 1e-40


def compute_ema(values: np.ndarray, offsets: np.ndarray, span: int) -> np.ndarray:
    """The exponential average of each series between two ``offsets``, from its first value on.

    All series advance together, one day per step.
    """
    weight, means = 2 / (span + 1), values.copy()
    starts, lengths = offsets[:-1], np.diff(offsets)
    for day in range(1, lengths.max(initial=0)):
        today = starts[lengths > day] + day
        means[today] = weight * values[today] + (1 - weight) * means[today - 1]
    return means


def _compute_macd_lines(histories: pa.Array) -> pa.Array:
    closes = histories.flatten().to_numpy()
    offsets = np.append(0, np.cumsum(pc.list_value_length(histories))).astype(np.int32)
    fast, slow = (compute_ema(closes, offsets, span) for span in (12, 26))
    lines = fast, slow, fast - slow, compute_ema(fast - slow, offsets, 9)
    arrays = [pa.ListArray.from_arrays(offsets, line) for line in lines]
    return pa.StructArray.from_arrays(arrays, _MACD_LINES)


def compute_macd(core: DataFrame) -> DataFrame:
    """The 12- and 26-day exponential averages of the close, their gap, and its 9-day average.

    SQL has no running fold, so the recurrence itself is an Arrow-batched function, fed with many
    tickers' closes at a time.
    """
    lines = arrow_udf(
        _compute_macd_lines, ", ".join(f"{line} ARRAY<DOUBLE>" for line in _MACD_LINES)
    )
    return (
        collect_ticker_series(get_valid_close_days(core), "trade_date", "day_close")
        .select("ticker", "days.trade_date", lines("days.day_close").alias("lines"))
        .select("ticker", "trade_date", "lines.*")
        .select("ticker", inline(arrays_zip("trade_date", *_MACD_LINES)))
    )


def detect_swings(
    core: DataFrame, fall_to: float = 0.9, rise_to: float = 1.1
) -> DataFrame:
    """Peaks and troughs, confirmed by a move to ``fall_to`` or ``rise_to`` times their close."""
    turn = "STRUCT<trade_date: DATE, kind: STRING, day_close: DOUBLE, confirmed_date: DATE>"
    start = f"struct(true AS rising, days[0] AS best, CAST(array() AS ARRAY<{turn}>) AS turns)"
    confirmed = """struct(s.best.trade_date, IF(s.rising, 'peak', 'trough') AS kind,
                          s.best.day_close, d.trade_date AS confirmed_date)"""
    step = f"""CASE
        WHEN IF(s.rising, d.day_close > s.best.day_close, d.day_close < s.best.day_close)
            THEN struct(s.rising, d AS best, s.turns)
        WHEN IF(s.rising, d.day_close <= {fall_to}D * s.best.day_close,
                          d.day_close >= {rise_to}D * s.best.day_close)
            THEN struct(NOT s.rising AS rising, d AS best, s.turns || array({confirmed}) AS turns)
        ELSE s END"""
    return collect_ticker_series(
        get_valid_close_days(core), "trade_date", "day_close"
    ).selectExpr(
        "ticker", f"inline(aggregate(days, {start}, (s, d) -> {step}, s -> s.turns))"
    )


def compute_rsi(archive: DataFrame, period: int = 14) -> DataFrame:
    """Wilder's relative strength index along each ticker's whole series of minute prices."""

    def steps_of(bars: DataFrame) -> DataFrame:
        prices = with_adjacent_rows(
            aggregate_minute_prices(filter_priced_bars(bars)), "price"
        )
        return prices.filter("previous IS NOT NULL").selectExpr(
            "ticker",
            "ts",
            "price",
            "position - 1 AS step",
            # The first steps share one tick of the clock, which makes their average a plain mean.
            f"greatest(position - 1 - {period}, 0) AS clock",
            "greatest(price - previous.price, 0D) AS gain",
            "greatest(previous.price - price, 0D) AS loss",
        )

    steps = materialize(by_ticker_day(archive, steps_of))
    smoothed = _compute_decayed_sums(
        steps, ["gain", "loss"], decay=(period - 1) / period
    )
    return smoothed.filter(f"step >= {period}").selectExpr(
        "ticker",
        "ts",
        "price",
        "100 * coalesce(try_divide(gain, gain + loss), 0.5D) AS rsi",
    )


def _compute_decayed_sums(
    steps: DataFrame, columns: list[str], decay: float
) -> DataFrame:
    """Replace ``columns`` by their running sums, in which a term shrinks by ``decay`` per tick.

    A series is cut into blocks of ``clock`` ticks that are summed in parallel. Within a block the
    recurrence is a window sum of rescaled terms. What a block inherits comes from the totals of
    the blocks before it, as far back as a double can hold a trace of them. No task sees more of a
    series than one block, or one total per block.
    """
    length = math.ceil(math.log(_DECAY_PER_BLOCK, decay))
    double_range = math.log(math.ulp(0)) - math.log(sys.float_info.max)
    memory = math.ceil(double_range / math.log(_DECAY_PER_BLOCK))
    terms = steps.withColumns(
        {
            "block": expr(f"clock DIV {length}"),
            "scale": expr(f"pow({decay}D, clock % {length})"),
        }
    )
    earlier = f"""(PARTITION BY ticker ORDER BY block
                   ROWS BETWEEN {memory} PRECEDING AND 1 PRECEDING)"""
    fold = f"0D, (carried, total) -> (carried + total) * {decay**length}D"
    inherited = (
        terms.groupBy("ticker", "block")
        .agg(*(expr(f"sum({c} / scale) AS {c}") for c in columns))
        .selectExpr(
            "ticker",
            "block",
            *(
                f"aggregate(collect_list({c}) OVER {earlier}, {fold}) AS old_{c}"
                for c in columns
            ),
        )
    )
    so_far = "(PARTITION BY ticker, block ORDER BY step ROWS UNBOUNDED PRECEDING)"
    sums = {
        c: expr(f"scale * (old_{c} + sum({c} / scale) OVER {so_far})") for c in columns
    }
    blocks = terms.repartition(
        estimate_num_partitions(steps.sparkSession, steps.count()), "ticker", "block"
    )
    return (
        blocks.join(inherited, ["ticker", "block"])
        .withColumns(sums)
        .select(*steps.columns)
    )
