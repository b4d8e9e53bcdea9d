"""Test that a skewed ticker-day (too many timestamps for one task) is never one window partition."""

import random
import re
from datetime import timedelta

import pytest

from barmart import runtime
from barmart.catalog import QUERIES
from barmart.crosscheck import load_sql
from barmart.operators import ticker_days
from barmart.sources.inputs import read_bars
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.samples import NAN, parse_ts, bar, parse_date, write_tables

TIMESTAMPS_PER_TASK = 100
# Maps (ticker, day) to (distinct timestamps, deliveries per timestamp).
DAYS = {
    ("AAA", "2025-03-08"): (401, 1),
    ("AAA", "2025-03-09"): (300, 2),
    ("AAA", "2025-03-10"): (TIMESTAMPS_PER_TASK, 3),
    ("aaa", "2025-03-09"): (TIMESTAMPS_PER_TASK + 1, 1),
    ("BBB", "2025-03-09"): (12, 1),
}


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", TIMESTAMPS_PER_TASK)
    monkeypatch.setattr(ticker_days, "BUSY_ROWS_PER_DAY", TIMESTAMPS_PER_TASK // 2)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write synthetic bars 1 ms apart, with tied lows, price spikes, corrections and invalid values."""
    rng, bars = random.Random(3), []
    for (ticker, day), (num_timestamps, num_copies) in DAYS.items():
        for n in range(num_timestamps):
            ts = parse_ts(f"{day} 02:30") + timedelta(milliseconds=n)
            price = rng.uniform(9, 11)
            close = price * {3: 10, 7: 0, 9: -1}.get(n % 50, 1)
            low = 8 if n % 2 else price
            volume = rng.randrange(200)
            bars += [
                bar(ticker, ts, price, low=low, close=close, volume=volume)
            ] * num_copies
            if n % 40 == 0:
                bars += [bar(ticker, ts, price + 0.5), bar(ticker, ts, 99, close=NAN)]
    rng.shuffle(bars)
    return write_tables(tmp_path_factory.mktemp("crowded"), bars=bars)


@pytest.fixture
def largest_window(spark, crowded_dir, monkeypatch):
    """Provide a function that checks a query against its SQL and returns its max window partition size."""
    df_class = type(spark.range(0))
    partition_sizes = []
    original_select_expr = df_class.selectExpr

    def spy_select_expr(df, *exprs):
        for keys in set(
            re.findall(r"PARTITION BY (.+?)(?: ORDER BY|\))", " ".join(exprs))
        ):
            partition_sizes.extend(
                size for *_, size in df.groupBy(*keys.split(", ")).count().collect()
            )
        return original_select_expr(df, *exprs)

    def run_query(query):
        assert_matches_sql(
            QUERIES[query](spark, crowded_dir), load_sql(query), crowded_dir
        )
        return max(partition_sizes)

    monkeypatch.setattr(df_class, "selectExpr", spy_select_expr)
    return run_query


@pytest.mark.parametrize("max_listed", [ticker_days.MAX_HOT_KEYS, 0])
def test_skew_detection_counts_distinct_timestamps(
    spark, crowded_dir, monkeypatch, max_listed
):
    def make_flag_transform(is_skewed):
        return lambda df: df.selectExpr(
            "ticker", "day", f"{is_skewed} AS crowded"
        ).distinct()

    monkeypatch.setattr(ticker_days, "MAX_HOT_KEYS", max_listed)
    bars_df = read_bars(spark, crowded_dir)
    assert_rows_equal(
        ticker_days.by_ticker_day(
            bars_df,
            make_flag_transform(False),
            crowded_transform=make_flag_transform(True),
        ),
        [
            (ticker, parse_date(day), num_timestamps > TIMESTAMPS_PER_TASK)
            for (ticker, day), (num_timestamps, _) in DAYS.items()
        ],
    )


@pytest.mark.parametrize(
    "query", ["extreme_bars", "daily_summary_all_ties", "daily_summary_compat"]
)
def test_daily_extremes_avoid_skewed_window_partitions(largest_window, query):
    assert largest_window(query) <= TIMESTAMPS_PER_TASK


def test_daily_median_avoids_skewed_window_partitions(largest_window):
    assert largest_window("price_spikes") <= TIMESTAMPS_PER_TASK


def test_intraday_returns_avoid_skewed_window_partitions(largest_window):
    assert largest_window("realized_volatility") <= TIMESTAMPS_PER_TASK
