"""Directory listings and marker files on any file system that Spark can write to."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._location).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._files.exists(self._location)

    def names(self) -> list[str]:
        """List file and subdirectory names in sorted order, without recursing."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def mark(self, name: str) -> None:
        """Create an empty marker file in this directory."""
        self._files.create((self / name)._location, True).close()

    @contextmanager
    def work_area(self) -> Iterator["Folder"]:
        """Yield a temporary subdirectory that is deleted on success and retained on failure."""
        work_dir = self / uuid.uuid4().hex
        yield work_dir
        self._files.delete(work_dir._location, True)

    @contextmanager
    def staged(self, name: str) -> Iterator["Folder"]:
        """Yield a hidden staging path. On success, rename it to ``name``, which must not exist."""
        staging_dir = self / f"_draft-{uuid.uuid4().hex}"
        target_dir = self / name
        yield staging_dir
        if target_dir.exists() or not self._files.rename(
            staging_dir._location, target_dir._location
        ):
            raise FileExistsError(
                f"Could not commit {staging_dir.path} as {target_dir.path}."
            )

    @contextmanager
    def flagged(self, name: str) -> Iterator[None]:
        """Create a new marker file that is deleted on success and retained on failure."""
        marker_path = (self / name)._location
        self._files.create(marker_path, False).close()
        yield
        self._files.delete(marker_path, False)
