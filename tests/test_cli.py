"""End-to-end CLI tests, from landed payloads to published tables."""

import pytest

from barmart import cli
from barmart.catalog import QUERIES
from tests.compare import to_sorted_rows
from tests.samples import (
    GOLDEN_BARS,
    parse_ts,
    make_response_body,
    make_history_row,
    parse_date,
    write_file,
    write_tables,
)


@pytest.fixture
def input_dir(tmp_path):
    bars = GOLDEN_BARS[:-1]
    payloads = [
        (1, "AAA", parse_date("2024-01-05"), make_response_body(bars[:4])),
        (2, "AAA", parse_date("2024-01-06"), make_response_body(bars)),
    ]
    return write_tables(
        tmp_path / "in", payloads=payloads, bars=bars, companies=[("AAA", "A Corp")]
    )


def test_list_prints_all_query_names(capsys):
    assert cli.main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_import_history_populates_mart_without_full_load(warehouse, tmp_path):
    tables = {
        "core_history": [make_history_row("AAA", "2024-01-03")],
        "companies": [("AAA", "A Corp")],
    }
    path_args = [
        "--input",
        write_tables(tmp_path / "old", **tables),
        "--warehouse",
        warehouse.root,
    ]
    assert cli.main(["import-history", *path_args]) == 0
    mart_df = warehouse.mart.read()
    assert to_sorted_rows(mart_df.select("date", "company")) == [
        (parse_ts("2024-01-03"), "A Corp")
    ]


def test_publish_fails_when_warehouse_has_no_core_table(warehouse):
    with pytest.raises(SystemExit, match="no core"):
        cli.main(
            [
                "publish",
                "--warehouse",
                warehouse.root,
                "--url",
                "none:",
                "--table",
                "core",
            ]
        )


def test_run_writes_query_result(spark, input_dir, tmp_path):
    assert (
        cli.main(
            ["run", "bars_to_mart", "--input", input_dir, "--output", str(tmp_path)]
        )
        == 0
    )
    for table in ("mart", "results/bars_to_mart"):
        assert spark.read.parquet(str(tmp_path / table)).count() == 1


def test_stream_processes_available_files_and_exits(warehouse, input_dir, tmp_path):
    write_file(tmp_path / "inbox" / "bars.parquet", "bars", GOLDEN_BARS)
    path_args = ["--inbox", str(tmp_path / "inbox"), "--warehouse", warehouse.root]
    assert cli.main(["stream", "live-mart", *path_args, "--input", input_dir]) == 0
    assert to_sorted_rows(warehouse.mart.read().select("ticker", "day_volume")) == [
        ("AAA", 2900)
    ]


def test_fetch_requires_access_key(spark, input_dir, monkeypatch):
    monkeypatch.delenv(cli.ACCESS_KEY_ENV_VAR, raising=False)
    with pytest.raises(SystemExit, match=cli.ACCESS_KEY_ENV_VAR):
        cli.main(
            [
                "fetch",
                "--input",
                input_dir,
                "--run-date",
                "2024-01-07",
                "--endpoint",
                "none:",
            ]
        )
