"""Edge cases for each rule with hand-computed expected results, independent of the cross-check SQL."""

import math
from datetime import timedelta

import pytest

from barmart.catalog import QUERIES
from tests.compare import assert_rows_equal
from tests.samples import (
    GOLDEN_BARS,
    NAN,
    parse_ts,
    bar,
    make_response_body,
    make_history_row,
    parse_date,
    make_price_history,
    write_tables,
)

THU = "2024-01-04"
FRI = "2024-01-05"
SAT = "2024-01-06"
MON = "2024-01-08"
# Synthetic HTTP error page.
INVALID_BODY = "<html>503</html>"


@pytest.fixture
def run(spark, tmp_path):
    """Run a query by name on the given tables; all other tables are empty."""
    return lambda name, **tables: QUERIES[name](spark, write_tables(tmp_path, **tables))


def day(offset: int):
    return parse_date("2024-01-01") + timedelta(days=offset)


def make_close_history(ticker: str, closes) -> list[tuple]:
    return [
        make_history_row(ticker, day(n), float(close)) for n, close in enumerate(closes)
    ]


def make_trading_sessions(
    *days: str, opens: str = "04:00", ends: str = "20:00"
) -> list[tuple]:
    return [
        (parse_date(date), parse_ts(f"{date} {opens}"), parse_ts(f"{date} {ends}"))
        for date in days
    ]


def test_weekly_series_spans_year_boundary_and_reports_earliest_high(run):
    prices = {
        "2024-12-30": 10.0,
        "2024-12-31": 12.0,
        "2025-01-02": 12.0,
        "2025-01-03": NAN,
    }
    history = [make_history_row("A", date, close) for date, close in prices.items()]
    result_df = run("weekly_monthly_series", core_history=history)
    assert_rows_equal(
        result_df.select(
            "grain", "period_start", "day_count", "diff_exchange", "high_interval"
        ),
        [
            ("week", parse_date("2024-12-30"), 3, -20.0, parse_ts("2024-12-31 09:30")),
            ("month", parse_date("2024-12-01"), 2, -20.0, parse_ts("2024-12-31 09:30")),
            ("month", parse_date("2025-01-01"), 1, 0.0, parse_ts("2025-01-02 09:30")),
        ],
    )


def test_daily_returns_skip_days_without_valid_close(run):
    history = [
        *make_close_history("A", [10, 0]),
        make_history_row("A", day(2), 12.0, day_open=9.0),
    ]
    history.append(make_history_row("A", day(3), 6.0, day_open=0.0))
    assert_rows_equal(
        run("daily_returns", core_history=history).drop("ticker", "trade_date"),
        [
            (10.0, None, None, None, None, 0.0),
            (12.0, day(0), 10.0, -10.0, 20.0, 20.0),
            (6.0, day(2), 12.0, None, -50.0, -40.0),
        ],
    )


def test_moving_average_bands_start_on_twentieth_day(run):
    result_df = run(
        "moving_average_bands", core_history=make_close_history("A", [9, 11] * 10)
    )
    assert_rows_equal(
        result_df.filter("sma_20 IS NOT NULL"),
        [("A", day(19), 11.0, 10.0, None, 12.0, 8.0)],
    )


def test_new_highs_lows_ninety_day_lookback_is_inclusive(run):
    history = []
    last_rows = [
        ("90", 90, 15.0),
        ("91", 91, 15.0),
        ("92", 92, 15.0),
        ("EQUAL", 91, 10.0),
    ]
    for ticker, last_day, close in last_rows:
        history += [
            *make_close_history(ticker, [20] + [10] * 20),
            make_history_row(ticker, day(last_day), close),
        ]
    result_df = run("new_highs_lows", core_history=history)
    assert_rows_equal(result_df, [("91", day(91), "high", 15.0, 10.0, day(20))])


def test_max_drawdown_reports_earliest_peak_and_trough(run):
    history = (
        make_close_history("A", [10, 10, 8, 8, 10, 9])
        + make_close_history("UP", [1, 1, 2])
        + make_close_history("DOWN", [4, 1])
    )
    assert_rows_equal(
        run("max_drawdown", core_history=history),
        [
            ("A", 20.0, day(0), day(2), day(4)),
            ("UP", 0.0, None, None, None),
            ("DOWN", 75.0, day(0), day(1), None),
        ],
    )


def test_streak_ends_on_unchanged_close_but_not_on_missing_day(run):
    result_df = run(
        "price_streaks",
        core_history=make_close_history("A", [8, 9, 10, 10, 11, NAN, 12, 13, 12, 11]),
    )
    assert_rows_equal(result_df, [("A", day(4), day(7), "up", 3, 30.0)])


def test_unusual_volume_includes_exactly_three_times_median(run):
    baseline = [100, 200] * 10
    volumes_by_ticker = {
        "AT": [*baseline, 450],
        "BELOW": [*baseline, 449],
        "NEW": [*baseline[1:], 9999],
    }
    history = [
        make_history_row(ticker, day(n), day_volume=volume)
        for ticker, volumes in volumes_by_ticker.items()
        for n, volume in enumerate(volumes)
    ]
    result_df = run("unusual_volume", core_history=history)
    assert_rows_equal(
        result_df.select("ticker", "usual_volume", "ratio"), [("AT", 150.0, 3.0)]
    )


def test_backtest_buys_on_strict_crossover_and_closes_open_trades(run):
    # Every fast moving average crosses above the slow ones on day 51, below on day 53, and above on day 54.
    history = make_close_history(
        "A", [10] * 50 + [12, 15, 1, 20, 30]
    ) + make_close_history("SHORT", range(1, 51))
    result_df = run("strategy_backtest", core_history=history).drop(
        "fast_days", "slow_days"
    )
    assert_rows_equal(result_df, [("A", 2, 1, 3, 1 / 12 * 30 / 20, 3.0)] * 6)


def test_value_at_risk_uses_only_preceding_sixty_days(run):
    history = make_price_history("A", [-0.5, -0.2, -0.2] + [0.01] * 57 + [-0.2, -0.3])
    result_df = run(
        "watchlist_value_at_risk", core_history=history, watchlists=[(1, "A"), (1, "A")]
    )
    assert_rows_equal(
        result_df,
        [(1, day(61), -0.2, 0.2, 0.3, False), (1, day(62), -0.3, 0.2, 0.2, True)],
    )


def test_regular_session_includes_0930_and_excludes_1600(run):
    volume_by_time = {"09:29": 0, "09:30": 100, "15:59": 300, "16:00": 50}
    bars = [
        bar("A", f"{THU} {t}", 10 * n, volume=v)
        for n, (t, v) in enumerate(volume_by_time.items(), 1)
    ]
    assert_rows_equal(
        run("session_vwap", bars=bars * 2).drop("ticker", "day"),
        [
            ("pre", 1, 0, 0.0, None),
            ("regular", 2, 400, 11_000.0, 27.5),
            ("post", 1, 50, 2000.0, 40.0),
            ("all", 4, 450, 13_000.0, 13_000 / 450),
        ],
    )


def test_price_exactly_sixty_minutes_old_is_not_flagged_as_forward_filled(run):
    bars = [
        bar("A", f"{THU} 10:00", 5),
        bar("A", f"{THU} 10:00", 6),
        bar("A", f"{THU} 12:00", 7),
    ]
    calendar = make_trading_sessions(THU, opens="09:00", ends="12:00")
    result_df = run("hourly_price_grid", bars=bars, trading_days=calendar)
    assert_rows_equal(
        result_df.selectExpr("hour(mark)", "price", "carried"),
        [(10, None, False), (11, 6.0, False), (12, 6.0, True)],
    )


def test_resample_intervals_include_start_and_exclude_end(run):
    bars = [bar("A", f"{THU} 09:{minute}", minute) for minute in (29, 30, 34, 35)]
    result_df = run("resample_bars", bars=bars).filter("interval_minutes IN (5, 60)")
    assert_rows_equal(
        result_df.selectExpr(
            "minute(bucket_start)", "open_price", "close_price", "bar_count"
        ),
        [
            (25, 29.0, 29.0, 1),
            (30, 30.0, 34.0, 2),
            (35, 35.0, 35.0, 1),
            (0, 29.0, 35.0, 4),
        ],
    )


def test_latest_100_bars_span_day_boundary(run):
    bars = [bar("A", parse_ts(FRI) + timedelta(minutes=n)) for n in range(-2, 99)]
    bars.append(bar("A", f"{THU} 23:59", 7, loaded_at=MON))
    result_df = run("latest_100_bars", bars=bars).filter("recency >= 99")
    expected = [(parse_ts(FRI), 10.0), (parse_ts(f"{THU} 23:59"), 7.0)]
    assert_rows_equal(result_df.select("ts", "close_price"), expected)


def test_running_day_state_accumulates_per_minute(run):
    result_df = run("running_day_state", bars=GOLDEN_BARS[:4]).drop("ticker", "ts")
    expected = [
        (100.5, 500, 101, 99, -0.5),
        (103, 1400, 104, 99, -3),
        (102, 1600, 104, 99, -2),
    ]
    assert [
        tuple(row) for row in result_df.orderBy("volume_so_far").collect()
    ] == expected


def test_realized_volatility_ignores_overnight_return(run):
    bars = [bar("A", f"{FRI} 10:0{n}", price) for n, price in enumerate([10, 20, 5])]
    result_df = run("realized_volatility", bars=[bar("A", f"{THU} 10:00", 99), *bars])
    assert_rows_equal(
        result_df, [("A", parse_date(FRI), 2, math.sqrt(5) * math.log(2), math.log(4))]
    )


def test_volume_profile_by_half_hour(run):
    bars = [
        bar("A", ts)
        for ts in (f"{THU} 09:29", f"{THU} 09:30", f"{THU} 09:59", f"{FRI} 09:30")
    ]
    result_df = run("intraday_volume_profile", bars=bars * 2)
    assert_rows_equal(
        result_df,
        [("A", "09:00", 100, 1, 0.25, 0.25), ("A", "09:30", 300, 2, 0.75, 1.0)],
    )


def test_tied_high_is_counted_in_earliest_hour(run):
    bars = [
        bar("A", f"{THU} 09:59"),
        bar("A", f"{THU} 10:00"),
        bar("A", f"{FRI} 09:00"),
    ]
    result_df = run("extreme_time_distribution", bars=[*bars, bar("B", f"{THU} 10:00")])
    assert_rows_equal(
        result_df.filter("kind = 'high'"),
        [("high", 9, 2, 1, 2 / 3), ("high", 10, 1, 1, 1 / 3)],
    )


def test_top_movers_breaks_tenth_place_tie_by_ascending_ticker(run):
    bars = [bar(str(n), THU, 10, close=30 - n) for n in range(1, 10)]
    bars += [
        bar("a", THU, 10, close=11),
        bar("B", THU, 10, close=11),
        bar("FLAT", THU, volume=101),
    ]
    result_df = run("top_movers", bars=bars, companies=[("B", "B Corp")]).filter(
        "place IN (1, 10, 11)"
    )
    assert_rows_equal(
        result_df.select("board", "place", "ticker", "company"),
        [
            ("gainers", 1, "1", None),
            ("gainers", 10, "B", "B Corp"),
            ("most_active", 1, "FLAT", None),
            ("most_active", 10, "9", None),
        ],
    )


def test_market_breadth_median_averages_middle_two_values(run):
    bars = [bar(str(close), THU, 100, close=close) for close in (90, 100, 104, 120)]
    assert_rows_equal(
        run("market_breadth", bars=[*bars, bar("90", FRI, 100, close=50)]),
        [
            (parse_date(THU), 2, 1, 1, 200, 100, -2.0, 1),
            (parse_date(FRI), 0, 1, 0, 0, 100, 50.0, 0),
        ],
    )


def test_ticker_staleness_ignores_weekends(run):
    result_df = run(
        "stale_tickers",
        bars=[bar("THU", THU), bar("FRI", FRI), bar("SAT", SAT), bar("IDLE", MON, NAN)],
        companies=[("FRI", None), ("IDLE", None)],
        trading_days=make_trading_sessions(THU, FRI, MON),
    )
    assert_rows_equal(
        result_df.drop("last_ts"),
        [
            ("THU", False, 1, "stale"),
            ("FRI", True, 0, "fresh"),
            ("SAT", False, 0, "fresh"),
            ("IDLE", True, None, "no_data"),
        ],
    )


def test_price_exactly_twenty_percent_from_median_is_not_a_spike(run):
    prices_by_ticker = {"A": [79, 80, 100, 100, 120], "FEW": [1, 100, 100, 100]}
    bars = [
        bar(t, f"{THU} 10:0{n}", p)
        for t, prices in prices_by_ticker.items()
        for n, p in enumerate(prices)
    ]
    assert_rows_equal(
        run("price_spikes", bars=bars * 2),
        [("A", parse_ts(f"{THU} 10:00"), 79.0, 100.0, -21.0)],
    )


def test_integrity_audit_counts_affected_rows_per_rule(run):
    history = [
        *[make_history_row("A", THU, NAN)] * 3,
        make_history_row("A", THU, low=11.0, max_volume=1001),
    ]
    history.append(make_history_row("FINE", THU, max_volume=1000))
    result_df = run("core_integrity_audit", core_history=history).select(
        "issue", "affected"
    )
    single_row_issues = [
        (issue, 1) for issue in ("missing_value", "price_range", "volume_range")
    ]
    assert_rows_equal(
        result_df, [("repeated", 2), ("conflicting", 2), *single_row_issues]
    )


def test_fetch_coverage_includes_dates_without_fetches(run):
    valid_body = make_response_body([bar("", THU)])
    fetches = [
        ("A", THU, INVALID_BODY),
        ("A", THU, valid_body),
        ("B", THU, INVALID_BODY),
        ("X", SAT, valid_body),
    ]
    result_df = run(
        "fetch_coverage",
        payloads=[
            (n, ticker, parse_date(date), body)
            for n, (ticker, date, body) in enumerate(fetches)
        ],
        watchlists=[(1, "A"), (2, "A"), (2, "B"), (2, "C"), (2, None)],
    )
    counts_by_date = {
        THU: (3, 1, 1, 1, 1, 0),
        FRI: (3, 0, 0, 3, 0, 0),
        SAT: (3, 0, 0, 3, 0, 1),
    }
    assert_rows_equal(
        result_df,
        [(parse_date(date), *counts) for date, counts in counts_by_date.items()],
    )


def test_snapshots_are_compared_only_where_they_overlap(run):
    old_bars = [bar("", f"{THU} 10:0{n}") for n in (0, 1, 2, 4)]
    new_bars = [
        bar("", f"{THU} 10:0{n}", volume=7 if n == 4 else 100) for n in (1, 3, 4, 5)
    ]
    payloads = [
        (1, "A", parse_date(FRI), make_response_body(old_bars)),
        (2, "A", parse_date(MON), make_response_body(new_bars, quoted=False)),
    ]
    result_df = run("snapshot_revisions", payloads=payloads)
    assert_rows_equal(
        result_df.selectExpr("minute(ts)", "change", "old_volume", "new_volume"),
        [(2, "removed", 100, None), (3, "added", None, 100), (4, "changed", 100, 7)],
    )


def test_reconciliation_matches_bar_when_any_version_is_equal(run):
    source_bars = [bar("A", f"{THU} 10:0{n}") for n in range(3)]
    stored_bars = [
        source_bars[0],
        *(bar("A", f"{THU} 10:0{n}", 11) for n in (0, 1, 5, 5)),
        bar("A", FRI),
    ]
    result_df = run(
        "reconcile_raw_with_source",
        bars=stored_bars,
        payloads=[(1, "A", parse_date(FRI), make_response_body(source_bars))],
    )
    assert_rows_equal(result_df, [("A", parse_date(THU), 3, 1, 1, 1, 1)])


def test_watchlist_filter_deduplicates_bars_across_watchlists(run):
    bars = [*[bar("A", THU)] * 2, bar("A", FRI, NAN), bar("a", THU)]
    result_df = run(
        "filter_watchlist", bars=bars, watchlists=[(1, "A"), (2, "A"), (2, None)]
    )
    assert_rows_equal(result_df, [bars[0][:-1]])


def test_previous_day_filter_returns_only_latest_day(run):
    result_df = run("filter_previous_day", bars=GOLDEN_BARS)
    assert_rows_equal(
        result_df.select("ticker", "date", "day_volume"), [("AAA", parse_ts(FRI), 2900)]
    )


def test_own_peak_is_false_when_volume_matches_only_another_days_peak(run):
    result_df = run("join_peak_volume", bars=GOLDEN_BARS).select(
        "day", "volume", "own_peak"
    )
    thursday_rows = [(parse_date(THU), 900, True), (parse_date(THU), 500, True)]
    assert_rows_equal(
        result_df,
        [
            *thursday_rows,
            (parse_date(FRI), 900, False),
            *[(parse_date(FRI), 1000, True)] * 2,
        ],
    )


def test_ticker_dimension_covers_core_history_and_archived_bars(run):
    result_df = run(
        "ticker_dimension",
        bars=[bar("a", FRI), bar("abc", THU)],
        core_history=[make_history_row("a", THU)],
        companies=[("a", "A Corp"), ("", None)],
    )
    # The expected surrogate keys are prefixes of the standard MD5 test vector digests.
    assert_rows_equal(
        result_df,
        [
            (0x0CC175B9C0F1B6A, "a", "A Corp", True, parse_date(THU), parse_date(FRI)),
            (0x900150983CD24FB, "abc", None, False, parse_date(THU), parse_date(THU)),
            (0xD41D8CD98F00B20, "", None, True, None, None),
        ],
    )


def test_latency_counts_only_first_delivery(run):
    bars = [bar("A", THU), *(bar(ticker, THU, loaded_at=MON) for ticker in "ABCD")]
    assert_rows_equal(
        run("delivery_latency", bars=bars),
        [(parse_date(THU), 1, 1, 0.25), (parse_date(THU), 4, 3, 1.0)],
    )


def test_spelling_variants_include_whitespace_and_bom_padding(run):
    variants = ["ab", "\tAB\n", "AB\u00a0", "\ufeffaB"]
    result_df = run(
        "ticker_spelling_variants",
        bars=[bar(ticker, THU) for ticker in [*variants, "AB", "A B"]],
        watchlists=[(1, "ab")],
        companies=[("AB", None)],
    )
    assert_rows_equal(
        result_df, [(ticker, "AB", 1, int(ticker == "ab")) for ticker in variants]
    )


def test_core_drift_detects_summary_stored_before_end_of_day(run):
    open_ts = parse_ts(f"{THU} 09:30")
    history = [
        make_history_row(ticker, THU, day_volume=100, date_end=open_ts)
        for ticker in "AB"
    ]
    bars = [bar("A", open_ts), bar("B", open_ts), bar("B", f"{THU} 15:00", volume=40)]
    result_df = run("core_drift", core_history=history, bars=bars)
    assert_rows_equal(
        result_df, [("B", parse_date(THU), "day_volume,date_end", True, 40)]
    )
