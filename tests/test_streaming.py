"""Tests for streaming jobs with late, duplicate and out-of-order files, and for failure recovery."""

from functools import partial
from pathlib import Path

import pytest

from barmart.crosscheck import load_sql
from barmart.plans.fetch import LandingArea, fetch_snapshots
from barmart.sources.price_feed import RecordedPriceSource
from barmart.streaming import alerts, bursts, candles, layers, queries, snapshots
from barmart.streaming.poller import Poller
from barmart.streaming.runner import Inbox, run_jobs
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    to_sorted_rows,
    session_settings,
    get_parquet_mtimes,
)
from tests.faults import stopping_at, unreadable
from tests.samples import (
    parse_ts,
    bar,
    make_response_body,
    make_df,
    parse_date,
    write_file,
    write_tables,
)

THU = "2024-01-04"
FRI = "2024-01-05"
SAT = "2024-01-06"
# Dummy HTTP error page for testing.
INVALID_BODY = "<html>503</html>"


@pytest.fixture
def feed(warehouse, tmp_path):
    """Write each list of rows to an inbox file, then run the jobs with one file per micro-batch."""
    inbox = Inbox(str(tmp_path / "inbox"), max_files_per_batch=1)

    def ingest(jobs, table, *batches):
        for rows in batches:
            write_file(
                Path(inbox.path) / f"{len(get_parquet_mtimes(inbox.path))}.parquet",
                table,
                rows,
            )
        run_jobs(inbox, warehouse, jobs)

    return ingest


@pytest.fixture
def companies(spark):
    return make_df(spark, "companies", [("AAA", "A Corp"), ("BBB", "B Corp")])


def make_payload(payload_id, run_date, *bars, ticker="AAA"):
    return (
        payload_id,
        ticker,
        parse_date(run_date),
        make_response_body(bars) if bars else INVALID_BODY,
    )


def test_incremental_load_uses_latest_snapshot_regardless_of_arrival_order(
    warehouse, feed, companies
):
    job = partial(snapshots.start_incremental_load, companies=companies)
    ingest = partial(feed, [job], "payloads")
    thursday_bar = bar("AAA", f"{THU} 10:00", 10)
    ingest(
        [
            make_payload(1, FRI, thursday_bar),
            make_payload(5, SAT, bar("AAA", f"{FRI} 10:00", 50)),
        ]
    )
    stale_payload = make_payload(4, SAT, bar("AAA", f"{FRI} 10:00", 40))
    ingest(
        [
            stale_payload,
            make_payload(9, SAT),
            make_payload(2, FRI, thursday_bar, ticker="NEW"),
        ]
    )
    assert to_sorted_rows(warehouse.mart.read().select("date", "day_close")) == [
        (parse_ts(FRI), 50)
    ]

    with stopping_at("mart"):
        ingest([make_payload(6, SAT, thursday_bar), make_payload(9, SAT)])
    ingest()
    for table in (warehouse.core, warehouse.mart):
        assert to_sorted_rows(table.read().select("date", "day_close")) == [
            (parse_ts(THU), 10)
        ]
    rejected_df = warehouse.rejected_payloads.read().select("payload_id", "reason")
    assert to_sorted_rows(rejected_df) == [(2, "unknown_ticker"), (9, "missing_series")]

    mtimes_before = get_parquet_mtimes(warehouse.root)
    ingest()
    assert get_parquet_mtimes(warehouse.root) == mtimes_before


def test_stream_reads_from_landing_area(spark, warehouse, companies, tmp_path):
    recorded_df = make_df(
        spark, "payloads", [make_payload(1, FRI, bar("AAA", f"{THU} 10:00"))]
    )
    landing = LandingArea(spark, str(tmp_path))
    source = RecordedPriceSource(recorded_df, parse_date(FRI))
    fetch_snapshots(landing, source, companies.select("ticker"), parse_date(FRI))
    job = partial(snapshots.start_incremental_load, companies=companies)
    run_jobs(Inbox(landing.payloads.path), warehouse, [job])
    assert_rows_equal(
        warehouse.mart.read().select("ticker", "date"), [("AAA", parse_ts(THU))]
    )


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (queries.stream_incremental, "mart"),
        (queries.stream_payload_ingest, "archive"),
        (queries.stream_daily_summary, "core"),
        (queries.stream_live_mart, "mart"),
        (queries.stream_candles, "candles"),
        (queries.stream_trading_bursts, "bursts"),
        (queries.stream_watchlist_alerts, "alerts"),
    ],
)
def test_replay_resumes_after_failure_without_duplicates(spark, tmp_path, query, table):
    on_time_bar = bar("AAA", f"{THU} 10:00", 10, close=11)
    bars = [
        on_time_bar,
        bar("AAA", "2023-12-01", loaded_at=FRI),
        bar("AAA", f"{FRI} 10:00"),
    ]
    payloads = [
        make_payload(1, FRI, on_time_bar),
        make_payload(2, FRI),
        make_payload(3, SAT, *bars),
    ]
    static_tables = {"companies": [("AAA", "A Corp")], "watchlists": [(1, "AAA")]}
    input_dir = write_tables(
        tmp_path / "in", bars=bars, payloads=payloads, **static_tables
    )
    output_dir = tmp_path / "out"
    with stopping_at(table):
        query(spark, input_dir, str(output_dir))
    query(spark, input_dir, str(output_dir))
    mtimes_before = get_parquet_mtimes(str(output_dir))
    assert_matches_sql(
        query(spark, input_dir, str(output_dir)), load_sql(query.__name__), input_dir
    )
    assert get_parquet_mtimes(str(output_dir)) == mtimes_before
    assert spark.read.parquet(f"{output_dir}/inbox/*/*").count() == 3
    for quarantine_dir in [
        *output_dir.glob("quarantine/payloads"),
        *output_dir.glob("quarantine/untimely_bars"),
    ]:
        assert spark.read.parquet(str(quarantine_dir)).count() == 1


def test_archive_stores_each_bar_version_once(warehouse, feed):
    ingest = partial(feed, [snapshots.start_payload_ingest], "payloads")
    original = bar("AAA", f"{THU} 10:00", 10)
    corrected = bar("AAA", f"{THU} 10:00", 11)
    with stopping_at("archive"):
        ingest([make_payload(1, FRI, original), make_payload(2, FRI)])
    ingest(
        [
            (3, "AAA", parse_date(SAT), make_response_body([original], quoted=False)),
            make_payload(4, SAT, corrected),
        ]
    )
    assert_rows_equal(
        warehouse.archive.read().drop("day"), [original[:-1], corrected[:-1]]
    )
    assert to_sorted_rows(warehouse.rejected_payloads.read().select("payload_id")) == [
        (2,)
    ]


def test_batch_replayed_after_failure_is_not_double_counted(warehouse, feed):
    ingest = partial(feed, [layers.start_daily_summaries], "bars")
    first_bar = bar("AAA", f"{THU} 10:00")
    ingest([first_bar, bar("BBB", f"{THU} 10:00"), bar("AAA", f"{FRI} 10:00")])
    with stopping_at("core", after_clearing=True):
        ingest([first_bar, bar("AAA", f"{THU} 09:00", volume=5)])
    ingest()
    assert_rows_equal(
        warehouse.core.read().select("ticker", "day", "day_volume"),
        [
            ("AAA", parse_date(THU), 105),
            ("BBB", parse_date(THU), 100),
            ("AAA", parse_date(FRI), 100),
        ],
    )


def test_live_mart_updates_latest_day_and_ignores_older_days(
    warehouse, feed, companies
):
    ingest = partial(
        feed, [partial(layers.start_live_mart, companies=companies)], "bars"
    )
    unknown_ticker_bar = bar("NEW", f"{FRI} 10:00")
    first_bar = bar("AAA", f"{FRI} 10:00")
    ingest(
        [first_bar, unknown_ticker_bar, bar("BBB", f"{THU} 10:00")],
        [bar("AAA", f"{THU} 10:00"), unknown_ticker_bar],
    )
    with stopping_at("mart", after_clearing=True):
        ingest([first_bar, bar("AAA", f"{FRI} 09:00", 8, volume=5)])
    ingest()
    assert_rows_equal(
        warehouse.mart.read().select("ticker", "date", "day_volume", "day_open"),
        [("AAA", parse_ts(FRI), 105, 8.0), ("BBB", parse_ts(THU), 100, 10.0)],
    )
    assert to_sorted_rows(warehouse.unknown_tickers.read()) == [
        ("NEW", "unknown_ticker")
    ]


def test_candles_include_bars_exactly_48_hours_late(spark, warehouse, feed):
    ingest = partial(feed, [candles.start_candles], "bars")
    now = f"{SAT} 10:00"
    ingest([bar("AAA", f"{THU} 10:14"), bar("AAA", now, loaded_at=now)])
    ingest(
        [
            bar("AAA", f"{THU} 10:14", loaded_at=now),
            bar("AAA", f"{SAT} 10:01", loaded_at=now),
        ]
    )
    with stopping_at("candles"):
        ingest(
            [
                bar("AAA", f"{THU} {bar_time}", loaded_at=now)
                for bar_time in ("10:00", "09:59")
            ]
        )
    ingest()
    candles_df = (
        candles.candles_table(warehouse).read().select("bucket_start", "bar_count")
    )
    assert_rows_equal(candles_df, [(parse_ts(f"{THU} 10:00"), 2), (parse_ts(now), 1)])
    rejected_df = spark.read.parquet(
        f"{warehouse.root}/quarantine/untimely_bars"
    ).select("ts", "reason")
    assert_rows_equal(
        rejected_df,
        [
            (parse_ts(f"{THU} 09:59"), "too_late"),
            (parse_ts(f"{SAT} 10:01"), "too_early"),
        ],
    )


def test_out_of_order_bars_update_open_candle_or_are_quarantined(warehouse, feed):
    ingest = partial(feed, [candles.start_candles], "bars")
    closed_window_ts = f"{THU} 09:59"
    open_window_ts = f"{THU} 10:00"
    ingest(
        [bar("AAA", closed_window_ts), bar("AAA", f"{SAT} 10:14")],
        [bar("AAA", closed_window_ts, 11)],
    )
    with stopping_at("candles"):
        ingest(
            [
                bar("AAA", ts, 12)
                for ts in ("2023-12-01", closed_window_ts, open_window_ts)
            ]
        )
    ingest()
    assert_rows_equal(
        candles.candles_table(warehouse).read().select("bucket_start", "bar_count"),
        [
            (parse_ts(f"{THU} 09:45"), 1),
            (parse_ts(open_window_ts), 1),
            (parse_ts(f"{SAT} 10:00"), 1),
        ],
    )
    rejected_df = candles.rejected_bars_table(warehouse).read().select("ts", "reason")
    assert_rows_equal(
        rejected_df,
        [
            (parse_ts(ts), "out_of_order")
            for ts in (closed_window_ts, closed_window_ts, "2023-12-01")
        ],
    )


def test_late_bar_merges_two_bursts_across_midnight(warehouse, feed):
    ingest = partial(feed, [bursts.start_bursts], "bars")
    timestamps = [
        f"{THU} 23:20",
        f"{THU} 23:35",
        f"{THU} 23:50",
        f"{FRI} 00:20",
        f"{FRI} 00:35:01",
    ]
    ingest([bar("AAA", ts) for ts in timestamps])
    assert bursts.bursts_table(warehouse).read().count() == 3
    with stopping_at("bursts", after_clearing=True):
        ingest([bar("AAA", f"{FRI} 00:05"), bar("AAA", f"{FRI} 00:30", volume=0)])
    ingest([bar("AAA", timestamps[1])])
    assert_rows_equal(
        bursts.bursts_table(warehouse)
        .read()
        .select("burst_start", "burst_end", "bar_count"),
        [
            (parse_ts(timestamps[0]), parse_ts(timestamps[3]), 5),
            (parse_ts(timestamps[4]), parse_ts(timestamps[4]), 1),
        ],
    )


def test_late_bar_recomputes_partial_bursts_only_for_its_ticker_day(warehouse, feed):
    ingest = partial(feed, [bursts.start_bursts], "bars")
    ingest(
        [bar(ticker, ts) for ticker in "AB" for ts in (f"{THU} 23:50", f"{FRI} 00:05")]
    )
    partial_bursts = warehouse.daily_table("burst_parts", bursts.BURSTS)
    # Set a sentinel value that is overwritten if the partial burst is recomputed.
    partial_bursts.rewrite(
        partial_bursts.read().selectExpr("* EXCEPT (volume)", "1L AS volume")
    )
    with unreadable(f"{warehouse.root}/burst_bars/day={FRI}"):
        ingest([bar("A", f"{THU} 23:51")])
    assert_rows_equal(
        partial_bursts.read().select("ticker", "volume"),
        [("A", 200), ("A", 1), ("B", 1), ("B", 1)],
    )
    bursts_df = bursts.bursts_table(warehouse).read()
    assert_rows_equal(bursts_df.select("ticker", "volume"), [("A", 201), ("B", 200)])


def test_alert_fires_again_only_when_open_or_close_changes(spark, warehouse, feed):
    watchlists_df = make_df(
        spark, "watchlists", [(1, "AAA"), (1, "AAA"), (2, "AAA"), (3, "aaa")]
    )
    ingest = partial(
        feed, [partial(alerts.start_alerts, watchlists=watchlists_df)], "bars"
    )
    make_bar = partial(bar, "AAA", f"{THU} 10:00", 100)
    ingest(
        [make_bar(close=99), make_bar(close=99.5)],
        [make_bar(close=99, volume=7), make_bar(close=102)],
    )
    alerts_df = (
        alerts.alert_log_table(warehouse).read().select("watchlist_id", "diff_exchange")
    )
    assert_rows_equal(alerts_df, [(1, 1.0), (2, 1.0), (1, -2.0), (2, -2.0)])


def test_poller_respects_quota_without_starving_tickers(spark, tmp_path):
    quote = bar("", f"{THU} 10:00")
    payloads = [make_payload(1, FRI, ticker="A")]
    payloads += [
        make_payload(n, FRI, quote, ticker=ticker)
        for n, ticker in enumerate("ABC", start=2)
    ]
    source = RecordedPriceSource(make_df(spark, "payloads", payloads), parse_date(FRI))
    watchlists_df = make_df(spark, "watchlists", [(1, ticker) for ticker in "ABCD"])
    days = iter([FRI] * 4 + [SAT])
    landing = LandingArea(spark, str(tmp_path))
    poller = Poller(
        landing,
        source,
        lambda: watchlists_df,
        quota=2,
        today=lambda: parse_date(next(days)),
    )
    for _ in range(5):
        poller.start(interval=None).awaitTermination()
    calls = to_sorted_rows(poller.calls.read().select("tick", "ticker"))
    assert (
        " ".join(f"{tick}{ticker}" for tick, ticker in calls)
        == "0A 0B 1C 1D 2A 2D 4B 4C"
    )
    assert_rows_equal(
        landing.landed(parse_date(FRI)).select("ticker", "attempt"),
        [("A", 2), ("B", 1), ("C", 1)],
    )

    poller = Poller(
        landing, source, lambda: watchlists_df, quota=2, today=lambda: parse_date(SAT)
    )
    poller.poll(4)
    assert poller.calls.read().count() == 8
    assert landing.landed(parse_date(SAT)).count() == 2


def test_poller_rotates_through_all_tickers_at_one_call_per_day(spark, tmp_path):
    tickers = "ABCDEFGH"
    quote = bar("", f"{THU} 10:00")
    payloads = [
        make_payload(n, FRI, quote, ticker=ticker) for n, ticker in enumerate(tickers)
    ]
    source = RecordedPriceSource(make_df(spark, "payloads", payloads), parse_date(FRI))
    watchlists_df = make_df(spark, "watchlists", [(1, ticker) for ticker in tickers])
    days = (parse_date(f"2024-02-0{n}") for n in range(1, 9))
    poller = Poller(
        LandingArea(spark, str(tmp_path)),
        source,
        lambda: watchlists_df,
        1,
        days.__next__,
    )
    for tick in range(7):
        poller.poll(tick)
    with unreadable(poller.landing.payloads.path):
        poller.poll(7)
    assert_rows_equal(poller.calls.read().select("tick", "ticker"), enumerate(tickers))


def test_poll_shuffles_only_current_tick_requests_and_responses(
    spark, tmp_path, monkeypatch
):
    tickers, quote = "ABCDEF", bar("", f"{THU} 10:00")
    payloads = [
        make_payload(n, FRI, quote, ticker=ticker) for n, ticker in enumerate(tickers)
    ]
    write_file(tmp_path / "recorded/run.parquet", "payloads", payloads)
    source = RecordedPriceSource(
        spark.read.parquet(str(tmp_path / "recorded")), parse_date(FRI)
    )
    watchlists_df = make_df(spark, "watchlists", [(1, ticker) for ticker in tickers])
    landing = LandingArea(spark, str(tmp_path / "landing"))
    poller = Poller(
        landing, source, lambda: watchlists_df, quota=2, today=lambda: parse_date(FRI)
    )
    poller.poll(0)

    plans = []
    original_answer = RecordedPriceSource.answer

    def answer_and_capture_plan(self, requests):
        responses_df = original_answer(self, requests)
        plans.append(get_physical_plan(responses_df))
        return responses_df

    monkeypatch.setattr(RecordedPriceSource, "answer", answer_and_capture_plan)
    large_scale_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with session_settings(spark, large_scale_conf), unreadable(
        str(tmp_path / "recorded")
    ):
        poller.poll(1)
    (plan,) = plans
    assert plan.rindex("Exchange hashpartitioning") < plan.index("LeftSemi")
    assert (
        "GreaterThanOrEqual(ticker,C)" in plan and "LessThanOrEqual(ticker,D)" in plan
    )
    assert landing.payloads.path not in plan
    assert_rows_equal(landing.landed(parse_date(FRI)).select("ticker"), "ABCD")
