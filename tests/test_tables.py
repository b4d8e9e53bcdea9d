"""Tests for idempotent table writes."""

from pathlib import Path

import pytest

from barmart.runtime import create_local_df
from barmart.schemas import DATE, LONG, STRING, schema
from barmart.sources.tables import Table
from tests.compare import assert_rows_equal, get_parquet_mtimes
from tests.faults import stopping_at
from tests.samples import parse_date

SCHEMA = schema(ticker=STRING, value=LONG, day=DATE)
MON = parse_date("2024-01-01")
TUE = parse_date("2024-01-02")
WED = parse_date("2024-01-03")
STORED_ROWS = [("A", 1, MON), ("A", 2, TUE), ("A", 2, TUE), ("B", 3, TUE)]


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(spark, values, SCHEMA)


@pytest.fixture
def new_table(spark, tmp_path):
    return Table(spark, str(tmp_path / "facts"), SCHEMA, ["day"], ["ticker"])


@pytest.fixture
def table(new_table, rows):
    new_table.replace(rows(*STORED_ROWS))
    return new_table


def test_missing_and_reset_tables_read_as_empty(new_table, rows):
    assert not new_table.exists() and new_table.read().isEmpty()
    new_table.replace(rows(*STORED_ROWS))
    new_table.reset()
    assert new_table.exists() and new_table.read().isEmpty()
    assert new_table.read().schema == SCHEMA


def test_upsert_preserves_other_keys_and_partitions(table, rows):
    monday_mtimes = get_parquet_mtimes(f"{table.path}/day={MON}")
    for _ in range(2):
        table.upsert(rows(("A", 9, TUE), ("C", 8, WED)), ["ticker"])
        assert_rows_equal(
            table.read(), [("A", 1, MON), ("A", 9, TUE), ("B", 3, TUE), ("C", 8, WED)]
        )
    assert get_parquet_mtimes(f"{table.path}/day={MON}") == monday_mtimes
    assert not list(Path(f"{table.path}.staging").iterdir())


def test_retracting_last_row_empties_partition(table, rows):
    table.upsert(rows(), ["ticker"], retract=rows(("A", None, MON), ("A", None, TUE)))
    assert_rows_equal(table.read(), [("B", 3, TUE)])


def test_failed_partition_swap_recovers_without_data_loss(table, rows):
    with stopping_at("facts", after_clearing=True):
        table.upsert(rows(("A", 9, TUE)), ["ticker"])
    assert table.read([TUE]).isEmpty()
    table.recover()
    assert_rows_equal(table.read([TUE]), [("A", 9, TUE), ("B", 3, TUE)])


def test_recovered_upsert_is_not_replayed_over_later_writes(table, rows):
    with stopping_at("facts"):
        table.upsert(rows(("A", 9, TUE)), ["ticker"])
    table.upsert(rows(("B", 7, TUE)), ["ticker"])
    table.recover()
    assert_rows_equal(table.read([TUE]), [("A", 9, TUE), ("B", 7, TUE)])


def test_unpartitioned_upsert_recovers_from_failure(spark, tmp_path, rows):
    unpartitioned_table = Table(spark, str(tmp_path / "flat"), SCHEMA)
    unpartitioned_table.replace(rows(*STORED_ROWS))
    with stopping_at("flat", after_clearing=True):
        unpartitioned_table.upsert(rows(("A", 9, WED)), ["ticker"])
    unpartitioned_table.upsert(rows(("A", 9, WED)), ["ticker"])
    assert_rows_equal(unpartitioned_table.read(), [("A", 9, WED), ("B", 3, TUE)])


def test_append_unseen_adds_each_key_once(table, rows):
    for _ in range(2):
        days = table.append_unseen(
            rows(("B", 0, TUE), ("B", 4, MON)), ["ticker", "day"]
        )
        assert days == [MON, TUE]
        assert_rows_equal(table.read(), [*STORED_ROWS, ("B", 4, MON)])


def test_replace_dates_clears_partitions_without_new_rows(table, rows):
    table.replace_dates([TUE, WED], rows(("C", 8, WED)))
    assert_rows_equal(table.read(), [("A", 1, MON), ("C", 8, WED)])


def test_seed_retries_after_failure_but_does_not_overwrite_seeded_table(
    new_table, rows
):
    with stopping_at("facts"):
        new_table.seed(rows(*STORED_ROWS))
    new_table.append(rows(STORED_ROWS[0]))
    new_table.seed(rows(*STORED_ROWS))
    new_table.seed(rows(("Z", 0, WED)))
    assert_rows_equal(new_table.read(), STORED_ROWS)
