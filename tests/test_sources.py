"""Tests for the price source, database, CSV files and scratch space. No test opens a connection."""

import csv
import time
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import parse_qsl, urlsplit

import pytest

from barmart import runtime
from barmart.plans import layers
from barmart.plans.fetch import LandingArea, fetch_snapshots
from barmart.sources.inputs import read_core_history, read_payloads
from barmart.sources.price_feed import HttpPriceSource, http_get
from tests.compare import assert_rows_equal, get_physical_plan
from tests.samples import parse_ts, bar, make_response_body, make_df, parse_date

# Dummy credentials and endpoint for testing.
ACCESS_KEY = "made-up-key"
PASSWORD = "made-up-password"
ENDPOINT = "https://prices.invalid/query"

RUN_DATE = parse_date("2024-01-05")
VALID_BODY = make_response_body(
    [bar("", "2024-01-04 09:30"), bar("", "2024-01-04 09:31")]
).replace("step", "шаг")


def make_logging_source(log_path: Path, **options) -> HttpPriceSource:
    """Build a stub source that logs requests, throttles FLAKY once and always raises for DOWN."""
    log_path.touch()

    def transport(url: str, _timeout: float) -> str:
        is_retry = url in log_path.read_text().splitlines()
        with log_path.open("a") as log_file:
            log_file.write(url + "\n")
        if "DOWN" in url:
            raise OSError(f"cannot reach {url}")
        return (
            '{"Note": "slow down"}' if "FLAKY" in url and not is_retry else VALID_BODY
        )

    options = {"calls_per_minute": 1e6, **options}
    return HttpPriceSource(ENDPOINT, ACCESS_KEY, transport=transport, **options)


def read_logged_calls(log_path: Path) -> list[dict]:
    return [
        dict(parse_qsl(urlsplit(url).query))
        for url in log_path.read_text().splitlines()
    ]


def make_tickers_df(spark, *tickers):
    return make_df(spark, "companies", [(ticker, None) for ticker in tickers]).select(
        "ticker"
    )


def test_fetch_retries_once_and_skips_landed_tickers_on_restart(spark, tmp_path):
    log_path = tmp_path / "calls.txt"
    landing = LandingArea(spark, str(tmp_path))
    source = make_logging_source(log_path)
    tickers_df = make_tickers_df(spark, "A&B ", "FLAKY", "DOWN")
    body_size = len(VALID_BODY.encode())
    expected = [
        ("A&B ", RUN_DATE, 1, True, 2, body_size),
        ("FLAKY", RUN_DATE, 2, True, 2, body_size),
        ("DOWN", RUN_DATE, 2, False, None, None),
    ]
    assert_rows_equal(fetch_snapshots(landing, source, tickers_df, RUN_DATE), expected)
    calls = read_logged_calls(log_path)
    assert sorted(call["symbol"] for call in calls) == [
        "A&B ",
        "DOWN",
        "DOWN",
        "FLAKY",
        "FLAKY",
    ]
    request_params = {
        (call["interval"], call["outputsize"], call["apikey"]) for call in calls
    }
    assert request_params == {("1min", "full", ACCESS_KEY)}

    assert_rows_equal(fetch_snapshots(landing, source, tickers_df, RUN_DATE), expected)
    assert {call["symbol"] for call in read_logged_calls(log_path)[len(calls) :]} == {
        "DOWN"
    }
    landed_df = read_payloads(spark, str(tmp_path))
    assert_rows_equal(
        landed_df.select("ticker", "body"),
        [("A&B ", VALID_BODY), ("FLAKY", VALID_BODY)],
    )
    assert landed_df.select("payload_id").distinct().count() == 2


def test_requests_are_rate_limited_and_api_key_is_not_exposed(spark, tmp_path):
    source = make_logging_source(
        tmp_path / "calls.txt", calls_per_minute=120, connections=2
    )
    tickers_df = make_tickers_df(spark, "A", "B", "C", "D", "E", "F")
    responses_df = source.answer(
        tickers_df.selectExpr("*", "'1min' AS interval", "'full' AS outputsize")
    )
    assert ACCESS_KEY not in get_physical_plan(responses_df) + repr(source)
    start_time = time.monotonic()
    assert len(responses_df.collect()) == 6
    assert time.monotonic() - start_time >= 3


def test_default_transport_returns_response_text(tmp_path):
    (tmp_path / "response").write_text(VALID_BODY, encoding="utf-8")
    assert http_get((tmp_path / "response").as_uri(), 1) == VALID_BODY


def test_ticker_table_migration_preserves_all_rows(warehouse, tmp_path):
    header = "row_date,row_open,row_high,row_low,row_close,row_volume\n"
    csv_by_table = {
        "AAA": "2024-01-04 09:30:00,1,2,0.5,1,7\n" * 2 + ",,,,,\n",
        "AAA+": ",1,NaN,-Inf,1,3\n",
    }
    for name, csv_text in csv_by_table.items():
        table_dir = tmp_path / "old" / f"table=row_{name}"
        table_dir.mkdir(parents=True)
        (table_dir / "rows.csv").write_text(header + csv_text)
    bar_ts = parse_ts("2024-01-04 09:30")
    assert_rows_equal(
        layers.migrate_ticker_tables(warehouse, str(tmp_path / "old")),
        [
            ("AAA", 3, 2, bar_ts, bar_ts, 14, 2.0, 0.5),
            ("AAA ", 1, 0, None, None, 3, None, None),
        ],
    )


def test_default_settings_respect_session_conf_and_are_reverted_on_exit(spark):
    configured_key = "spark.sql.session.timeZone"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    conf_before = spark.conf.getAll
    with runtime.default_settings(
        spark, {configured_key: "Asia/Tokyo", unset_key: "7"}
    ):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            conf_before[configured_key],
            "7",
        )
    assert spark.conf.getAll == conf_before


def test_scratch_dir_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in runtime.new_scratch_dir(
        spark, "test"
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.new_scratch_dir(SimpleNamespace(sparkContext=context, conf={}), "test")
