"""Tests for partitioning and skew-handling helpers, and for physical query plans."""

import random
import re
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import spark_partition_id

from barmart.analytics import queries as analytics
from barmart.analytics.comovement import find_watchlist_pairs
from barmart.catalog import QUERIES
from barmart.crosscheck import load_sql
from barmart.operators import payloads as intake
from barmart.operators import ticker_days
from barmart.operators.bars import filter_complete_bars, deduplicate_bars
from barmart.operators.components import connected_components
from barmart.operators.core import get_latest_day
from barmart.operators.daily import summarise, summarise_archive
from barmart.operators.ordering import with_adjacent_rows, with_global_row_number
from barmart.operators.skew import salted_join
from barmart.runtime import create_local_df
from barmart.schemas import DATE, LONG, SUMMARY, STRING, schema
from barmart.sources.inputs import read_bars, read_core_history, read_payloads
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    session_settings,
)
from tests.samples import GOLDEN_BARS, bar, make_df, parse_date, write_file

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.maxMetadataStringLength": "1000",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with session_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join_and_distributes_hot_key(spark, how):
    skewed_df = spark.range(6000).selectExpr(
        "id", "IF(id < 3000, 0, nullif(id % 500, 7)) AS key"
    )
    lookup_df = spark.range(800).selectExpr("id DIV 2 AS key", "id AS value")
    salted_df = salted_join(
        skewed_df, lookup_df, ["key"], ["id"], how, rows_per_shard=50
    )
    assert_rows_equal(salted_df, skewed_df.join(lookup_df, "key", how))
    partition_sizes = [
        size for _, size in salted_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_watchlist_split_into_blocks_yields_each_pair_once(spark):
    tickers = [f"T{n:02}" for n in range(40)]
    watchlists_df = make_df(
        spark, "watchlists", [(1, t) for t in tickers] + [(2, t) for t in tickers[:2]]
    )
    expected = [(a, b, 2 if b == "T01" else 1) for a, b in combinations(tickers, 2)]
    assert_rows_equal(find_watchlist_pairs(watchlists_df, block_size=7), expected)


def test_rows_are_numbered_across_partitions(spark):
    numbered_df = with_global_row_number(
        spark.range(5000).selectExpr("id * 7 % 5000 AS value"), ["value"], "n"
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert_rows_equal(numbered_df, [(value + 1, value) for value in range(5000)])


def test_adjacent_rows_partitioned_by_day_match_per_ticker_window(spark):
    ts_expr = "timestampadd(MINUTE, id * id, TIMESTAMP_NTZ '2025-03-01')"
    df = spark.range(400).selectExpr(
        "id % 3 AS ticker", f"{ts_expr} AS ts", "date(ts) AS day", "id"
    )
    window_functions = ["row_number()", "lag(id)", "lead(id)"]
    assert_rows_equal(
        with_adjacent_rows(df, "id").select(
            "id", "position", "previous.id", "following.id"
        ),
        df.selectExpr(
            "id",
            *(f"{f} OVER (PARTITION BY ticker ORDER BY ts)" for f in window_functions),
        ),
    )


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    nodes = random.Random(5).sample(range(1000), 300)
    chain = nodes[:200]
    star = nodes[200:290]
    cycle = nodes[290:]
    edges = [
        *pairwise(chain),
        *((max(star), node) for node in star),
        *pairwise(cycle * 2),
    ]
    components_df = connected_components(
        create_local_df(spark, edges, schema(a=LONG, b=LONG)), "a", "b"
    )
    assert_rows_equal(
        components_df,
        [(node, min(group)) for group in (chain, star, cycle) for node in group],
    )


@pytest.mark.parametrize(
    "name", ["raw_bar_upsert", "stream_live_mart", "stream_trading_bursts"]
)
def test_results_do_not_depend_on_caching(spark, awkward_dir, monkeypatch, name):
    monkeypatch.setattr(type(spark.range(0)), "persist", lambda df: df)
    assert_matches_sql(QUERIES[name](spark, awkward_dir), load_sql(name), awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "bar_day_context",
        "extreme_bars",
        "price_spikes",
        "realized_volatility",
        "resample_bars",
        "running_day_state",
        "session_vwap",
    ],
)
def test_ticker_day_queries_shuffle_once_on_unskewed_data(spark, market_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, market_dir))
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert "loaded_at" not in plan and "Python" not in plan


@pytest.mark.parametrize(("max_listed", "plain_shuffles"), [(1000, 1), (0, 0)])
def test_hot_ticker_is_aggregated_before_shuffle(
    spark, awkward_dir, monkeypatch, max_listed, plain_shuffles
):
    monkeypatch.setattr(ticker_days, "MAX_HOT_KEYS", max_listed)
    summaries_df = summarise_archive(read_bars(spark, awkward_dir)).select(
        *SUMMARY.names
    )
    plan = get_physical_plan(summaries_df)
    assert len(re.findall(r"Exchange.*\n.*Aggregate", plan)) == 2
    assert (
        plan.count("Exchange") - 2
        == plan.count("Not(EqualTo(ticker,aaa))")
        == plain_shuffles
    )
    assert_matches_sql(summaries_df, load_sql("bar_summaries"), awkward_dir)


def test_payloads_with_multiple_input_splits_are_not_shuffled(spark, tmp_path):
    for n in range(3):
        write_file(
            tmp_path / f"payloads.parquet/{n}.parquet", "payloads", [(n, "A", None, "")]
        )
    payloads_df = read_payloads(spark, str(tmp_path))
    assert (
        payloads_df.rdd.getNumPartitions() > 1
        and "Exchange" not in get_physical_plan(payloads_df)
    )


@pytest.mark.parametrize(("limit", "shuffled"), [(1000, False), (100, True), (0, True)])
def test_ticker_day_filter_is_exact_and_pushed_down_at_any_broadcast_limit(
    spark, tmp_path, monkeypatch, limit, shuffled
):
    monkeypatch.setattr(ticker_days, "MAX_BROADCAST_BYTES", limit)
    days = [parse_date(f"2024-01-0{n}") for n in (3, 4, 5)]
    write_file(
        tmp_path / "bars.parquet",
        "bars",
        [bar(t, str(day)) for t in "ABC" for day in days],
    )
    keys = [("A", days[1]), ("B", days[2]), ("C", days[2])]
    filtered_df = ticker_days.filter_by_ticker_days(
        filter_complete_bars(read_bars(spark, str(tmp_path))),
        create_local_df(spark, keys, schema(ticker=STRING, day=DATE)),
    )
    plan = get_physical_plan(filtered_df)
    scans = re.findall(r"bars\.parquet.*", plan)
    assert scans and all("GreaterThanOrEqual(ts,2024-01-0" in scan for scan in scans)
    assert ("SortMergeJoin" in plan) == shuffled
    assert_rows_equal(filtered_df.select("ticker", "day"), keys)


def test_peak_volume_semi_join_runs_before_deduplication(spark, market_dir):
    plan = get_physical_plan(QUERIES["join_peak_volume"](spark, market_dir))
    plan_below_join = plan[plan.index("LeftSemi") : plan.index("bars.parquet")]
    assert plan_below_join.count("Exchange") == plan.count("bars.parquet") == 1


def test_watchlist_filter_runs_before_single_deduplication(spark, market_dir):
    plan = get_physical_plan(QUERIES["filter_watchlist"](spark, market_dir))
    assert plan.count("Exchange hashpartitioning") == plan.count("bars.parquet") == 1
    assert plan.index("Exchange hashpartitioning") < plan.index("LeftSemi")


@pytest.mark.parametrize(
    "name", ["filter_watchlist", "watchlist_marts", "latest_100_bars"]
)
def test_results_are_unchanged_when_keys_exceed_broadcast_limit(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(ticker_days, "MAX_BROADCAST_BYTES", 0)
    assert_matches_sql(QUERIES[name](spark, awkward_dir), load_sql(name), awkward_dir)


def test_daily_load_prunes_raw_to_one_partition(spark, warehouse):
    warehouse.raw.replace(deduplicate_bars(make_df(spark, "bars", GOLDEN_BARS)))
    plan = get_physical_plan(
        summarise(warehouse.raw.read(), day=parse_date("2024-01-05"))
    )
    assert re.search(r"PartitionFilters: \[[^]]*= 2024-01-05", plan)
    assert plan.count("Exchange") == 1


def test_latest_day_applies_partial_window_group_limit_before_shuffle(
    spark, market_dir
):
    plan = get_physical_plan(get_latest_day(read_core_history(spark, market_dir)))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_filters_are_pushed_down_without_repeating_json_parsing(spark, market_dir):
    snapshots_df = intake.select_snapshots(
        intake.prepare_payloads(read_payloads(spark, market_dir))
    )
    plan = get_physical_plan(
        intake.explode_bars(snapshots_df).filter("run_date = DATE '2025-02-13'")
    )
    assert (
        plan.count("from_json") == 2
    ), "the typed reading, and its fallback for broken bodies"
    assert "EqualTo(run_date,2025-02-13)" in plan


@pytest.mark.parametrize(
    "query",
    [
        analytics.hourly_price_grid,
        analytics.minute_relative_strength,
        analytics.top_movers,
        analytics.watchlist_correlations,
        analytics.approx_similar_tickers,
    ],
)
def test_plan_has_no_cross_joins_single_partitions_or_row_wise_udfs(
    spark, market_dir, query
):
    plan = get_physical_plan(query(spark, market_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|BatchEvalPython", plan
    )


def test_snapshot_revisions_excludes_bars_from_windows(spark, market_dir):
    plan = (
        QUERIES["snapshot_revisions"](spark, market_dir)
        ._jdf.queryExecution()
        .executedPlan()
    )
    plan_lines = plan.toString().splitlines()
    window_lines = [line for line in plan_lines if "Window [" in line]
    assert window_lines and not any("bars#" in line for line in window_lines)
    assert not any("Exchange" in line and "ts#" in line for line in plan_lines)
