"""Task count scales with bar count while task size stays bounded, regardless of session partition settings."""

import re
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, spark_partition_id

from barmart import runtime
from barmart.catalog import QUERIES
from barmart.crosscheck import has_sql, load_sql
from barmart.operators import ticker_days
from barmart.sources.inputs import read_bars
from tests.compare import assert_matches_sql, get_physical_plan, session_settings
from tests.samples import parse_ts, bar, write_tables

BARS_PER_TASK = 200
BARS_PER_DAY = 10


@pytest.fixture(autouse=True)
def small_tasks(spark, monkeypatch):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", BARS_PER_TASK)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="module")
def tasks(spark):
    """Return a task count greater than the session's shuffle partition count."""
    return 3 * runtime.get_shuffle_partitions(spark)


@pytest.fixture(scope="module")
def bars_dir(tmp_path_factory, tasks):
    """Write synthetic bars that fill exactly ``tasks`` tasks. The last bar of each day arrives late."""
    load_times = [None] * (BARS_PER_DAY - 1) + ["2024-01-09 01:00"]
    bars = [
        bar(
            f"T{n}",
            start + timedelta(minutes=m),
            10 + n * m % 7,
            volume=n + m,
            loaded_at=loaded_at,
        )
        for n in range(tasks * BARS_PER_TASK // BARS_PER_DAY // 2)
        for start in (parse_ts("2024-01-04 09:57"), parse_ts("2024-01-05 09:57"))
        for m, loaded_at in enumerate(load_times)
    ]
    return write_tables(tmp_path_factory.mktemp("sized"), bars=bars)


@pytest.fixture
def plans_of(spark, bars_dir, monkeypatch):
    """Check a query against its reference SQL, if any; return its intermediate and final physical plans."""
    plans = []

    def with_plan_capture(materialize):
        return lambda df, *args: plans.append(get_physical_plan(df)) or materialize(
            df, *args
        )

    for target, name in ((runtime, "_written"), (type(spark.range(0)), "checkpoint")):
        monkeypatch.setattr(target, name, with_plan_capture(getattr(target, name)))

    def run_query(query):
        result_df = QUERIES[query](spark, bars_dir)
        plans.append(get_physical_plan(result_df))
        if has_sql(query):
            assert_matches_sql(result_df, load_sql(query), bars_dir)
        return "".join(plans)

    return run_query


def get_partition_counts(plans: str, *keys: str) -> set[int]:
    """Return the partition counts of all shuffles hash-partitioned by exactly ``keys``."""
    keys_pattern = "".join(rf"{key}#\w+, " for key in keys)
    return {
        int(n)
        for n in re.findall(rf"Exchange hashpartitioning\({keys_pattern}(\d+)\)", plans)
    }


def test_partition_sizes_stay_within_twice_the_target(spark, bars_dir, tasks):
    partition_ids_df = ticker_days.by_ticker_day(
        read_bars(spark, bars_dir),
        lambda df: df.select(spark_partition_id().alias("task")),
    )
    sizes = [size for _, size in partition_ids_df.groupBy("task").count().collect()]
    assert sum(sizes) == tasks * BARS_PER_TASK
    assert max(sizes) <= 2 * BARS_PER_TASK


@pytest.mark.parametrize(
    "query",
    [
        "resample_bars",
        "running_day_state",
        "daily_summary_all_ties",
        "bar_day_context",
        "extreme_bars",
        "price_spikes",
        "market_breadth",
        "top_movers",
        "approx_volume_quantiles",
        "realized_volatility",
        "intraday_volume_profile",
    ],
)
def test_ticker_day_shuffle_scales_with_bar_count(plans_of, tasks, query):
    assert get_partition_counts(plans_of(query), "ticker", "day") == {tasks}


def test_peak_volume_join_scales_with_bar_count(plans_of, tasks):
    plans = plans_of("daily_summary_compat")
    assert (
        get_partition_counts(plans, "ticker", "volume")
        == get_partition_counts(plans, "ticker", "day")
        == {tasks}
    )


def test_relative_strength_block_shuffle_scales_with_price_change_count(
    plans_of, tasks
):
    plans = plans_of("minute_relative_strength")
    bar_count = tasks * BARS_PER_TASK
    change_count = bar_count - bar_count // (2 * BARS_PER_DAY)
    # Ignore shuffles directly after an aggregation, which carry only one total per block.
    filtered_plans = re.sub(r"Exchange.*\n.*HashAggregate", "", plans)
    (partition_count,) = get_partition_counts(filtered_plans, "ticker", "block")
    assert (
        (partition_count - 1) * BARS_PER_TASK
        < change_count
        <= partition_count * BARS_PER_TASK
    )
    assert get_partition_counts(plans, "ticker", "day") == {tasks}


@pytest.mark.parametrize("broadcast_bytes", [ticker_days.MAX_BROADCAST_BYTES, 0])
def test_restatement_shuffle_scales_with_affected_bar_count(
    plans_of, tasks, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(ticker_days, "MAX_BROADCAST_BYTES", broadcast_bytes)
    plans = plans_of("late_bar_restatement")
    assert tasks in get_partition_counts(plans, "ticker", "day")
    assert not re.search(r"hashpartitioning\(ticker#\d+, ts#", plans)
    assert get_partition_counts(plans, "ticker", "day", "_shard") == (
        set() if broadcast_bytes else {tasks}
    )


def get_timestamp_partition_counts(plans: str) -> set[int]:
    """Return the partition counts of all shuffles whose hash keys include the bar timestamp."""
    return {
        int(n)
        for n in re.findall(r"Exchange hashpartitioning\(.*\bts#.*, (\d+)\), ", plans)
    }


@pytest.fixture
def all_busy(monkeypatch):
    monkeypatch.setattr(ticker_days, "BUSY_ROWS_PER_DAY", BARS_PER_DAY // 2)


@pytest.mark.parametrize(
    "query",
    [
        "running_day_state",
        "resample_bars",
        "daily_summary_all_ties",
        "daily_summary_compat",
        "bar_day_context",
        "extreme_bars",
        "price_spikes",
        "market_breadth",
        "top_movers",
        "approx_volume_quantiles",
        "realized_volatility",
        "intraday_volume_profile",
    ],
)
def test_hot_ticker_shuffles_scale_with_bar_count(plans_of, tasks, all_busy, query):
    assert get_timestamp_partition_counts(plans_of(query)) == {tasks}


def test_sized_tasks_restores_session_config_after_failure(spark, tasks):
    original_conf = spark.conf.getAll
    row_count = tasks * BARS_PER_TASK
    with pytest.raises(InterruptedError), runtime.sized_tasks(
        spark, row_count, scanned=row_count
    ):
        assert (
            spark.range(row_count)
            .selectExpr("id % 999")
            .distinct()
            .rdd.getNumPartitions()
            == tasks
        )
        raise InterruptedError
    assert spark.conf.getAll == original_conf


def test_shuffle_sizing_includes_hot_tickers_beyond_max_hot_keys(
    plans_of, tasks, all_busy, monkeypatch
):
    monkeypatch.setattr(ticker_days, "MAX_HOT_KEYS", 3)
    plans = plans_of("daily_summary_all_ties")
    assert (
        get_timestamp_partition_counts(plans)
        == get_partition_counts(plans, "ticker", "day")
        == {tasks}
    )
    assert plans.count("open_price:double") == 1, "the prices are scanned once"


def test_hot_ticker_day_join_scales_with_bar_count(plans_of, tasks, all_busy):
    assert get_partition_counts(
        plans_of("bar_day_context"), "ticker", "day", "_shard"
    ) == {tasks}


def test_daily_median_sort_scales_with_summary_count(plans_of, tasks, monkeypatch):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", BARS_PER_TASK // BARS_PER_DAY)
    plans = plans_of("market_breadth")
    assert re.findall(r"Exchange rangepartitioning\(.*, (\d+)\), ", plans) == [
        str(tasks)
    ]


def test_volume_sketch_merge_scales_with_bar_count(plans_of, tasks):
    assert get_partition_counts(plans_of("approx_volume_quantiles"), "ticker") == {
        tasks
    }


def test_volume_profile_shuffles_scale_with_bar_count(plans_of, tasks):
    plans = plans_of("intraday_volume_profile")
    assert (
        get_partition_counts(plans, "ticker", "_groupingexpression")
        == get_partition_counts(plans, "ticker")
        == {tasks}
    )


@pytest.fixture(scope="module")
def long_file_dir(tmp_path_factory, tasks):
    """Write synthetic bars for ``tasks`` scan tasks to a single Parquet file with many row groups."""
    start = parse_ts("2024-01-04 09:57")
    bars = [
        bar(f"T{n}", start + timedelta(minutes=m), 10 + n * m % 7, volume=n + m)
        for n in range(4 * tasks * BARS_PER_TASK // BARS_PER_DAY)
        for m in range(BARS_PER_DAY)
    ]
    data_dir = write_tables(tmp_path_factory.mktemp("long"), bars=bars)
    path = f"{data_dir}/bars.parquet"
    pq.write_table(pq.read_table(path), path, row_group_size=BARS_PER_TASK // 2)
    return data_dir


@pytest.fixture
def largest_read(spark, long_file_dir, monkeypatch):
    """Check a query against its reference SQL; return the maximum number of bars one task wrote to a shuffle."""
    observation = Observation()

    def observed_shuffle(bars_df, *args):
        numbered_df = bars_df.withColumn(
            "nth", monotonically_increasing_id() % 2**33 + 1
        )
        return runtime.sized_shuffle(
            numbered_df.observe(observation, F.max("nth")).drop("nth"), *args
        )

    def run_query(query):
        # Spark buffers a task's rows in memory when shuffling to more than 200 partitions.
        bar_count = read_bars(spark, long_file_dir).count()
        monkeypatch.setattr(
            runtime, "ROWS_PER_TASK", min(BARS_PER_TASK, bar_count // 201)
        )
        monkeypatch.setattr(ticker_days, "sized_shuffle", observed_shuffle)
        assert_matches_sql(
            QUERIES[query](spark, long_file_dir), load_sql(query), long_file_dir
        )
        return observation.get["max(nth)"]

    # By default, Spark does not split files smaller than 4 MB.
    with session_settings(spark, {"spark.sql.files.openCostInBytes": "1k"}):
        yield run_query


@pytest.mark.parametrize(
    "query",
    [
        "bar_day_context",
        "extreme_bars",
        "price_spikes",
        "top_movers",
        "realized_volatility",
    ],
)
def test_shuffle_with_many_partitions_uses_small_scan_tasks(largest_read, query):
    assert largest_read(query) <= 6 * BARS_PER_TASK


def test_skips_materialization_when_scan_tasks_are_already_small(
    spark, long_file_dir, monkeypatch
):
    bars_df = read_bars(spark, long_file_dir)
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", bars_df.count() // 201)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        assert (
            ticker_days.by_ticker_day(bars_df, lambda df: df).inputFiles()
            == bars_df.inputFiles()
        )


def test_hot_ticker_detection_scales_with_bar_count(
    spark, long_file_dir, tasks, monkeypatch
):
    bars_df = read_bars(spark, long_file_dir)
    plans = []
    original_take = type(bars_df).take
    monkeypatch.setattr(
        type(bars_df),
        "take",
        lambda df, num: plans.append(get_physical_plan(df)) or original_take(df, num),
    )
    ticker_days.Routes.of(bars_df)
    assert get_partition_counts("".join(plans), "ticker", "_groupingexpression") == {
        tasks
    }


def test_top_movers_ranking_scales_and_lookup_avoids_shuffle(
    plans_of, tasks, monkeypatch
):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", BARS_PER_TASK // BARS_PER_DAY)
    plans = plans_of("top_movers")
    assert get_partition_counts(plans, "day", "board") == {tasks}
    assert not get_partition_counts(plans, "ticker")
