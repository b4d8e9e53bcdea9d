"""Boundary cases for the data quality audits."""

from datetime import datetime, time

import pytest

from barmart.quality import archive, history
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.samples import (
    NAN,
    parse_ts,
    bar,
    make_core_df,
    make_df,
    make_history_row,
    parse_date,
)


@pytest.fixture
def trading_days(spark):
    days = [parse_date(f"2024-01-{day:02}") for day in (3, 4, 5, 8, 9, 10, 11)]
    sessions = [
        (d, datetime.combine(d, time(4)), datetime.combine(d, time(8))) for d in days
    ]
    return make_df(spark, "trading_days", sessions)


def test_invalid_rows_are_quarantined_with_all_failure_reasons(
    spark, warehouse, trading_days
):
    invalid_bar = bar("A", "2024-01-04 08:00:30", 0, high=-1, volume=-1)
    bars = [
        bar("A", "2024-01-04 04:00"),
        bar("A", "2024-01-06 01:00", NAN),
        invalid_bar,
        invalid_bar,
    ]
    report_df = archive.audit_bars(
        warehouse, make_df(spark, "bars", bars), trading_days
    )
    assert to_sorted_rows(report_df) == [("A", 4, 1, 2, 2, 2, 2, 2, 1)]
    reasons_df = spark.read.parquet(f"{warehouse.root}/quarantine/faulty_bars").select(
        "reasons"
    )
    assert_rows_equal(
        reasons_df,
        [
            (["incomplete"],),
            (list(archive.QUALITY_RULES),),
            (list(archive.QUALITY_RULES),),
        ],
    )


def test_intraday_gap_requires_sixty_missing_minutes(spark, trading_days):
    bars = [
        bar("A", f"2024-01-04 {bar_time}")
        for bar_time in ("05:00:59", "06:00", "07:01")
    ]
    gaps_df = archive.find_intraday_gaps(make_df(spark, "bars", bars), trading_days)
    actual_df = gaps_df.select("gap_start", "minutes")
    assert_rows_equal(
        actual_df,
        [(parse_ts("2024-01-04 04:00"), 60), (parse_ts("2024-01-04 06:01"), 60)],
    )


def test_weekend_row_does_not_split_missing_day_range(spark, trading_days):
    core_df = make_core_df(
        spark, [make_history_row("A", f"2024-01-{day:02}") for day in (3, 6, 9, 13)]
    )
    assert_rows_equal(
        history.find_missing_day_ranges(core_df, trading_days),
        [
            ("A", parse_date("2024-01-04"), parse_date("2024-01-08"), 3),
            ("A", parse_date("2024-01-10"), parse_date("2024-01-11"), 2),
        ],
    )
