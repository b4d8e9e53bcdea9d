"""Parquet tables with explicit schemas and idempotent writes.

A table supports one writer at a time. Every write except `Table.append` can be retried after a
failure and produces the same rows as a single successful run.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barmart.runtime import (
    batched_listing,
    cached,
    collect_distinct_dates,
    create_local_df,
)
from barmart.sources.folders import Folder


class BatchScope(NamedTuple):
    """The partition dates and group keys affected by a batch, and all rows in those groups."""

    dates: list[date]
    groups: DataFrame
    rows: DataFrame


@dataclass(frozen=True)
class Table:
    """A Parquet table at ``path``.

    ``partition_by`` lists date columns; "dates" below are values of the first one. With
    ``cluster_by``, rows are rebalanced into well-sized files per partition and sorted by those
    columns so that readers can skip row groups. Without it, writes need no shuffle.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()
    cluster_by: Sequence[str] = ()

    def exists(self) -> bool:
        """Return whether the table exists, even if it is empty."""
        return Folder(self.spark, self.path).exists()

    def dates(self) -> list[date]:
        """Return the existing partition dates from a single directory listing."""
        pattern = re.compile(rf"{self.partition_by[0]}=(\d{{4}}-\d\d-\d\d)")
        matches = map(pattern.fullmatch, Folder(self.spark, self.path).names())
        return [date.fromisoformat(match[1]) for match in matches if match]

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the table, returning an empty DataFrame if there is no data.

        If ``dates`` is given, only those partitions are listed and read.
        """
        if dates is None:
            paths = [self.path] if self.exists() else []
        else:
            paths = [self._partition(day).path for day in self._stored_among(dates)]
        if not paths:
            return create_local_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        with batched_listing(self.spark):
            return reader.parquet(*paths).selectExpr(*self.schema.names)

    def reset(self) -> None:
        """Truncate the table, creating it if it does not exist."""
        self.replace(create_local_df(self.spark, [], self.schema))

    def seed(self, df: DataFrame) -> None:
        """Initialize a new table with ``df``. Do nothing if the table is already in use."""
        markers = self._staging.names()
        if not (self.exists() or markers) or (
            "seeding" in markers and "seeded" not in markers
        ):
            self._staging.mark("seeding")
            self.replace(df)
            self._staging.mark("seeded")

    def was_seeded(self) -> bool:
        """Return whether `seed` initialized the table, even with an empty DataFrame."""
        return "seeded" in self._staging.names()

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``, which must not read from this table."""
        self.recover()
        self._write(self._arranged(df), "overwrite")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        self.recover()
        self._write(self._arranged(df), "overwrite", scope="dynamic")

    def replace_dates(self, dates: Iterable[date], df: DataFrame) -> None:
        """Overwrite the partitions for ``dates`` with ``df``, truncating any with no new rows."""
        self.empty_dates(dates)
        self.append(df)

    def empty_dates(self, dates: Iterable[date]) -> None:
        """Truncate the partitions for ``dates``."""
        self.recover()
        self._clear(dates)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._write(self._arranged(df), "append")

    def append_unseen(
        self, df: DataFrame, keys: Sequence[str], dates: list[date] | None = None
    ) -> list[date] | None:
        """Append rows whose keys are not in the table yet. ``df`` must be unique by ``keys``.

        Only the affected partitions are scanned, and their dates are returned. Passing ``dates``
        that cover those partitions saves a pass over ``df``.
        """
        with cached(df) if dates is None else nullcontext():
            dates = self._dates_of(df) if dates is None else dates
            if dates != []:
                self.append(df.join(self.read(dates), list(keys), "left_anti"))
        return dates

    @contextmanager
    def extended(
        self, df: DataFrame, group_cols: Sequence[str]
    ) -> Iterator[BatchScope]:
        """Append rows that are not in the table yet and yield the affected `BatchScope`.

        Intended for large partitions where late-arriving rows affect only a few groups. ``df`` must
        be deduplicated, and ``group_cols`` must include the partition column. The group keys are
        cached first so that Spark knows their size and, if they are small enough to broadcast,
        filters out all other existing rows as it reads them.
        """
        with cached(df), cached(df.select(*group_cols).distinct()) as group_keys:
            dates = self._dates_of(group_keys)
            if dates:
                existing_df = self.read(dates).join(
                    group_keys, list(group_cols), "semi"
                )
                self.append(df.join(existing_df, self.schema.names, "left_anti"))
            yield BatchScope(
                dates,
                group_keys,
                self.read(dates).join(group_keys, list(group_cols), "semi"),
            )

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        retract: DataFrame | None = None,
        dates: list[date] | None = None,
    ) -> None:
        """Upsert ``df`` by ``keys`` and delete existing rows whose keys are in ``retract``.

        Only the affected partitions are read and rewritten; passing ``dates`` that cover them saves
        a pass over ``df``. The new data is staged next to the table first, so a failure during the
        partition swap loses no data: `recover` completes the swap.
        """
        self.recover()
        keys = list(dict.fromkeys([*self.partition_by, *keys]))
        with cached(df) if dates is None else nullcontext():
            delete_keys = df.select(*keys)
            if retract is not None:
                delete_keys = delete_keys.union(retract.select(*keys))
            dates = self._dates_of(delete_keys) if dates is None else dates
            self._merge(df, delete_keys, dates, may_empty=retract is not None)

    def replace_groups(self, df: DataFrame, batch_scope: BatchScope) -> None:
        """Like `upsert`, for a ``df`` derived from all rows in another table's ``batch_scope``."""
        self.recover()
        self._merge(df, batch_scope.groups, batch_scope.dates, may_empty=False)

    def rewrite(self, df: DataFrame) -> None:
        """Like `replace_partitions`, for a ``df`` read from this table after calling `recover`."""
        self._rewrite(df, may_empty=None)

    def recover(self) -> None:
        """Complete any upsert that was interrupted during its partition swap."""
        for name in self._staging.names():
            work_dir = self._staging / name
            markers = work_dir.names()
            if "swapping" in markers and "recovered" not in markers:
                self._swap_in(work_dir)
                work_dir.mark("recovered")

    @property
    def _staging(self) -> Folder:
        return Folder(self.spark, f"{self.path}.staging")

    def _staged(self, work_dir: Folder) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{work_dir.path}/rows")

    def _merge(
        self,
        df: DataFrame,
        delete_keys: DataFrame,
        dates: list[date] | None,
        may_empty: bool,
    ) -> None:
        if dates == []:
            return
        if not (self.exists() if dates is None else self._stored_among(dates)):
            self.replace_partitions(df)
            return
        unchanged_df = self.read(dates).join(
            delete_keys, delete_keys.columns, "left_anti"
        )
        merged_df = unchanged_df.unionByName(df.selectExpr(*self.schema.names))
        self._rewrite(merged_df, may_empty=dates if may_empty else None)

    def _rewrite(self, merged_df: DataFrame, may_empty: list[date] | None) -> None:
        with self._staging.work_area() as work_dir:
            self._arranged(merged_df).write.parquet(f"{work_dir.path}/rows")
            if may_empty:
                for day in set(may_empty).difference(
                    self._dates_of(self._staged(work_dir))
                ):
                    (work_dir / "emptied").mark(day.isoformat())
            with work_dir.flagged("swapping"):
                self._swap_in(work_dir)

    def _swap_in(self, work_dir: Folder) -> None:
        self._write(self._staged(work_dir), "overwrite", scope="dynamic")
        # Dynamic partition overwrite skips partitions with no new rows, so truncate them here.
        if emptied_dates := (work_dir / "emptied").names():
            self._clear(map(date.fromisoformat, emptied_dates))

    def _clear(self, dates: Iterable[date]) -> None:
        for day in self._stored_among(dates):
            self._partition(day).reset()

    def _dates_of(self, df: DataFrame) -> list[date] | None:
        return (
            collect_distinct_dates(df, self.partition_by[0])
            if self.partition_by
            else None
        )

    def _stored_among(self, dates: Iterable[date]) -> list[date]:
        return sorted(set(dates).intersection(self.dates()))

    def _partition(self, day: date) -> "Table":
        partition_col, *subpartition_cols = self.partition_by
        schema = StructType(
            [field for field in self.schema.fields if field.name != partition_col]
        )
        return Table(
            self.spark,
            f"{self.path}/{partition_col}={day.isoformat()}",
            schema,
            subpartition_cols,
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        df = df.selectExpr(*self.schema.names)
        if not self.cluster_by:
            return df
        # Unlike repartitioning by date, rebalancing splits a skewed partition across tasks.
        rebalanced_df = df.hint("rebalance", *self.partition_by)
        return rebalanced_df.sortWithinPartitions(*self.partition_by, *self.cluster_by)

    def _write(self, df: DataFrame, mode: str, scope: str = "static") -> None:
        writer = df.write.mode(mode).option("partitionOverwriteMode", scope)
        writer.partitionBy(*self.partition_by).parquet(self.path)


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the unpartitioned table at ``path`` with ``df`` and read it back."""
    table = Table(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()
