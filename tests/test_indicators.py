"""Compare recursive indicators with sequential reference implementations."""

from datetime import timedelta
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from barmart.analytics import indicators, queries
from tests.compare import assert_rows_equal, run_sql_to_pandas
from tests.samples import (
    parse_ts,
    bar,
    make_core_df,
    make_df,
    make_history_row,
    parse_date,
    make_price_history,
)


def reference_rsi(ticker, prices, period=14):
    avg_gain = avg_loss = 0.0
    for step, ((_, prev_price), (ts, price)) in enumerate(
        pairwise(sorted(prices)), start=1
    ):
        prev_weight = period if step <= period else period - 1
        avg_gain = (prev_weight * avg_gain + max(price - prev_price, 0)) / period
        avg_loss = (prev_weight * avg_loss + max(prev_price - price, 0)) / period
        if step >= period:
            yield ticker, ts, price, (
                100 * avg_gain / (avg_gain + avg_loss) if avg_gain + avg_loss else 50.0
            )


def reference_swings(ticker, closes):
    kind, (extreme_day, extreme_close) = "peak", closes[0]
    for day, close in closes:
        if (
            close <= 0.9 * extreme_close
            if kind == "peak"
            else close >= 1.1 * extreme_close
        ):
            yield ticker, extreme_day, kind, extreme_close, day
            kind = "trough" if kind == "peak" else "peak"
            extreme_day = day
            extreme_close = close
        elif close > extreme_close if kind == "peak" else close < extreme_close:
            extreme_day, extreme_close = day, close


def test_minute_rsi_matches_reference(spark, data_dir):
    expected = []
    for ticker, bars in run_sql_to_pandas("positive_bars", data_dir).groupby("ticker"):
        closes = bars.groupby("ts").close_price.max()
        expected += reference_rsi(
            ticker, zip(closes.index.to_pydatetime(), closes, strict=True)
        )
    assert_rows_equal(queries.minute_relative_strength(spark, data_dir), expected)


@pytest.mark.parametrize(("period", "flat_steps"), [(14, 6000), (2, 700)])
def test_rsi_preserves_state_across_blocks_and_flat_prices(spark, period, flat_steps):
    random_walk = (
        100 + np.random.default_rng(1).normal(0, 0.2, 3000).cumsum()
    ).tolist()
    series = {
        "LONG": random_walk + [random_walk[-1]] * flat_steps + random_walk[:50],
        "FLAT": [5.0] * 20,
        "RISING": [float(n) for n in range(1, 21)],
        "SHORT": random_walk[:period],
    }
    bars, expected = [], []
    for ticker, values in series.items():
        prices = [
            (parse_ts("2025-03-08") + timedelta(seconds=20 * n), v)
            for n, v in enumerate(values)
        ]
        bars += [bar(ticker, ts, price) for ts, price in prices]
        expected += reference_rsi(ticker, prices, period)
    assert_rows_equal(
        indicators.compute_rsi(make_df(spark, "bars", bars), period), expected
    )


def test_price_swings_match_reference(spark, data_dir):
    expected = []
    for ticker, history in run_sql_to_pandas("kept_closes", data_dir).groupby("ticker"):
        expected += reference_swings(
            ticker, sorted(zip(history.trade_date, history.day_close, strict=True))
        )
    assert expected
    assert_rows_equal(queries.price_swings(spark, data_dir), expected)


def test_exact_ten_percent_reversal_confirms_earliest_tied_peak(spark):
    closes = [100.0, 100.0, 90.0, 80.0, 88.0, 120.0]
    rows = [
        make_history_row("A", f"2024-01-0{n}", close)
        for n, close in enumerate(closes, start=1)
    ]
    assert_rows_equal(
        indicators.detect_swings(make_core_df(spark, rows)),
        [
            ("A", parse_date("2024-01-01"), "peak", 100.0, parse_date("2024-01-03")),
            ("A", parse_date("2024-01-04"), "trough", 80.0, parse_date("2024-01-05")),
        ],
    )


def test_macd_matches_pandas_on_long_history(spark):
    core_df = make_core_df(
        spark, make_price_history("A", np.random.default_rng(2).normal(0, 0.01, 8000))
    )
    history = core_df.toArrow().to_pandas().sort_values("day")
    fast_ema, slow_ema = (
        history.day_close.ewm(span=span, adjust=False).mean() for span in (12, 26)
    )
    signal = (fast_ema - slow_ema).ewm(span=9, adjust=False).mean()
    expected = pd.concat(
        [history.ticker, history.day, fast_ema, slow_ema, fast_ema - slow_ema, signal],
        axis=1,
    )
    assert_rows_equal(
        indicators.compute_macd(core_df), expected.itertuples(index=False)
    )
