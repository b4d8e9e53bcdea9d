"""Tests that table repair jobs are idempotent and leave unaffected data untouched."""

import pytest

from barmart.crosscheck import load_sql
from barmart.plans import layers, queries, repairs, retention
from barmart.schemas import SUMMARY
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    to_sorted_rows,
    get_parquet_mtimes,
)
from tests.faults import stopping_at, unreadable
from tests.samples import (
    NAN,
    parse_ts,
    bar,
    make_response_body,
    make_core_df,
    make_df,
    make_history_row,
    parse_date,
)

WED, THU, FRI, SAT = (parse_date(f"2024-01-0{day}") for day in range(3, 7))


def read_core_closes(warehouse):
    return warehouse.core.read().select("ticker", "day", "day_close")


def test_backfill_uses_latest_snapshot_for_completed_days(spark, warehouse):
    history = [
        make_history_row("AAA", WED),
        *[make_history_row("AAA", THU)] * 2,
        make_history_row("BBB", THU),
    ]
    warehouse.core.replace(make_core_df(spark, history))
    wednesday_mtimes = get_parquet_mtimes(f"{warehouse.core.path}/day={WED}")
    corrected = [bar("AAA", f"{day} 10:00", 30) for day in (THU, FRI, SAT)]
    original = [bar("AAA", f"{THU} 11:00", 20)]
    payload_rows = [
        (9, "AAA", FRI, make_response_body(original)),
        (1, "AAA", SAT, make_response_body(corrected)),
    ]
    payloads_df = make_df(spark, "payloads", payload_rows)
    with stopping_at("core", after_clearing=True):
        repairs.backfill_core(warehouse, payloads_df)
    for _ in range(2):
        repairs.backfill_core(warehouse, payloads_df)
        expected = [
            ("AAA", WED, 10.0),
            ("AAA", THU, 30.0),
            ("AAA", FRI, 30.0),
            ("BBB", THU, 10.0),
        ]
        assert_rows_equal(read_core_closes(warehouse), expected)
    assert get_parquet_mtimes(f"{warehouse.core.path}/day={WED}") == wednesday_mtimes


def test_restated_core_matches_full_rebuild(spark, warehouse, awkward_dir):
    queries.late_bar_restatement(spark, awkward_dir, warehouse.root)
    core_df = warehouse.core.read().select(*SUMMARY.names)
    assert_matches_sql(core_df, load_sql("bar_summaries"), awkward_dir)


def test_compaction_recovers_from_failure_and_is_idempotent(spark, warehouse):
    partial_day_row = make_history_row(
        "AAA", THU, 5.0, date_end=parse_ts(f"{THU} 12:00")
    )
    history = [
        make_history_row("AAA", WED),
        make_history_row("AAA", THU),
        make_history_row("BBB", THU),
    ]
    history.append(partial_day_row)
    warehouse.core.replace(make_core_df(spark, history))
    wednesday_mtimes = get_parquet_mtimes(f"{warehouse.core.path}/day={WED}")
    with stopping_at("core", after_clearing=True):
        repairs.compact_core(warehouse)
    repairs.compact_core(warehouse)
    assert_rows_equal(
        read_core_closes(warehouse),
        [("AAA", WED, 10.0), ("AAA", THU, 10.0), ("BBB", THU, 10.0)],
    )
    assert get_parquet_mtimes(f"{warehouse.core.path}/day={WED}") == wednesday_mtimes

    mtimes_before = get_parquet_mtimes(warehouse.core.path)
    assert repairs.compact_core(warehouse).isEmpty()
    assert get_parquet_mtimes(warehouse.core.path) == mtimes_before


def test_published_company_names_are_visible_without_rewriting_core(spark, warehouse):
    warehouse.core.replace(
        make_core_df(
            spark, [make_history_row("AAA", WED), make_history_row("BBB", WED)]
        )
    )
    mtimes_before = get_parquet_mtimes(warehouse.core.path)
    repairs.publish_company_names(
        warehouse, make_df(spark, "companies", [("AAA", None)])
    )
    names_df = warehouse.labelled_core().select("ticker", "company", "label_status")
    assert_rows_equal(
        names_df, [("AAA", None, "changed"), ("BBB", "BBB Ltd", "unknown")]
    )
    assert to_sorted_rows(warehouse.unknown_tickers.read()) == [
        ("BBB", "unknown_ticker")
    ]
    assert get_parquet_mtimes(warehouse.core.path) == mtimes_before


def test_upsert_company_renames_is_idempotent(spark, warehouse):
    warehouse.companies.replace(
        make_df(spark, "companies", [("AAA", "Old"), ("BBB", "Kept")])
    )
    valid_renames = [
        (2, "AAA", "New", parse_ts("2024-01-02")),
        (3, "CCC", "Added", parse_ts("2024-01-01")),
    ]
    renames_df = make_df(
        spark, "company_renames", [*valid_renames, (4, "BBB", "Undated", None)]
    )
    for expected_actions in ({"updated", "inserted"}, {"unchanged"}):
        changes_df = repairs.upsert_company_renames(warehouse, renames_df)
        assert {row.action for row in changes_df.collect()} == expected_actions
        assert_rows_equal(
            warehouse.companies.read(),
            [("AAA", "New"), ("BBB", "Kept"), ("CCC", "Added")],
        )
    quarantined_df = spark.read.parquet(f"{warehouse.root}/quarantine/renames")
    assert to_sorted_rows(quarantined_df.select("rename_id", "reason")) == [
        (4, "missing_time")
    ]


def test_stale_or_replayed_batch_does_not_overwrite_correction(spark, warehouse):
    correction = [bar("AAA", f"{THU} 10:00", 11, loaded_at=f"{SAT} 01:00")]
    original = [bar("AAA", f"{THU} 10:00", 12), *[bar("AAA", f"{THU} 10:01", NAN)] * 2]
    for batch in (correction, original, original, correction):
        layers.merge_deliveries(warehouse, make_df(spark, "bars", batch))
    current_df = layers.current_bars_table(warehouse).read().drop("day")
    assert to_sorted_rows(current_df) == [(*correction[0], 2)]
    assert layers.skipped_deliveries_table(warehouse).read().count() == 2


def test_late_delivery_is_merged_without_recomputing_other_tickers(spark, warehouse):
    initial_bars = [bar(ticker, f"{THU} 10:00") for ticker in ("AAA", "BBB")] + [
        bar("BBB", str(THU), NAN)
    ]
    layers.merge_deliveries(warehouse, make_df(spark, "bars", initial_bars))
    current_table = layers.current_bars_table(warehouse)
    # Set a sentinel value that is overwritten if the row is recomputed.
    current_table.rewrite(
        current_table.read().selectExpr("* EXCEPT (versions)", "-1L AS versions")
    )
    late_bar = bar("AAA", f"{THU} 09:00", loaded_at=f"{SAT} 01:00")
    with unreadable(layers.skipped_deliveries_table(warehouse).path):
        layers.merge_deliveries(
            warehouse,
            make_df(spark, "bars", [late_bar, (*late_bar[:6], None, late_bar[7])]),
        )
    assert_rows_equal(
        current_table.read().select("ticker", "versions"),
        [("AAA", 1), ("AAA", 1), ("BBB", -1)],
    )


@pytest.mark.parametrize("stop", ["core", f"day={WED}"])
def test_expired_partitions_are_summarised_before_deletion(spark, warehouse, stop):
    null_ts_bar = ("CCC", None, None, None, None, None, None, parse_ts(f"{WED} 01:00"))
    expired_bars = [
        *[bar("AAA", f"{WED} 10:00", 7)] * 2,
        bar("BBB", f"{WED} 10:00", 8),
        null_ts_bar,
    ]
    bars_df = make_df(
        spark, "bars", [*expired_bars, *[bar("AAA", f"{THU} 10:00", NAN)] * 2]
    )
    archive = retention.deliveries_table(warehouse)
    archive.seed(retention.with_archive_day(bars_df))
    warehouse.core.seed(make_core_df(spark, [make_history_row("BBB", WED)] * 2))
    mtimes_before = get_parquet_mtimes(f"{archive.path}/day={THU}", warehouse.core.path)
    with stopping_at(stop):
        retention.expire_deliveries(warehouse, SAT, keep_days=2)
    assert retention.expire_deliveries(warehouse, SAT, keep_days=2) == [WED]
    assert retention.expire_deliveries(warehouse, SAT, keep_days=2) == []
    assert_rows_equal(
        read_core_closes(warehouse), [("AAA", WED, 7.0), *[("BBB", WED, 10.0)] * 2]
    )
    assert mtimes_before.items() <= get_parquet_mtimes(warehouse.root).items()
    assert_rows_equal(
        retention.build_retention_report(warehouse, bars_df).drop(
            "day_open", "day_close", "high", "low"
        ),
        [
            ("AAA", WED, "summarised", 2, 0, 100),
            ("BBB", WED, "dropped", 1, 0, None),
            ("CCC", WED, "dropped", 1, 0, None),
            ("AAA", THU, "kept", 2, 2, None),
        ],
    )
