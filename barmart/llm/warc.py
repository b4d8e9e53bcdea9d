"""Read and write pages as sharded WARC archives.

Output is deterministic: the same pages produce byte-identical files regardless of input
partitioning. Each task writes to a temporary file and then renames it, so retried and speculative
tasks are idempotent. Writing the manifest commits the archive, and readers open only the files
that it lists.
"""

import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, count, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    expr,
    get,
    isnull,
    lit,
    split,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barmart.llm.frames import (
    TEXTS_PER_SHARD,
    stored,
    to_utf8_bytes,
    with_cumulative_offset,
)
from barmart.llm.warc_records import (
    Capture,
    CorruptArchiveError,
    parse_page_record,
    build_warcinfo_record,
    build_page_record,
    read_records,
)
from barmart.operators.skew import salted_join
from barmart.runtime import get_shuffle_partitions
from barmart.sources.folders import Folder

# Bounds the list of shard boundaries. The shard size is increased to stay within this limit.
MAX_SHARDS = 50_000

_MANIFEST = "manifest"
_MANIFEST_SCHEMA = "file string, records long, bytes long, sha256 string"
_PAGE_SCHEMA = """page_id long, url string, record_type string, refers_to long,
    payload_bytes long, payload_digest string, payload binary, file string"""
_HEADER_BYTES = 500
_BATCH_BYTES = 4 << 20
_UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)


def write_warc(
    pages: DataFrame,
    archive_dir: str,
    captured_at: datetime = _UNKNOWN_TIME,
    min_revisit_bytes: int = 0,
    file_bytes: int = 128 << 20,
    shard_bytes: int = 32 << 20,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, and return the manifest.

    Records are sorted by id, nulls last, and range-partitioned into shards of about ``shard_bytes``
    before compression. A shard rolls over to a new file at ``file_bytes`` after compression.
    Payloads of at least ``min_revisit_bytes`` are deduplicated: the first occurrence is a response
    record and the rest, including duplicate rows, are revisit records. A null ``html`` is written
    as an empty payload and a null ``url`` as ``about:blank``. Empty input gives an empty manifest.
    Raises `FileExistsError` if ``archive_dir`` already contains an archive.
    """
    spark = pages.sparkSession
    root = Folder(spark, archive_dir)
    if (root / _MANIFEST).exists():
        raise FileExistsError(f"{archive_dir} already holds an archive.")
    uri = root.uri
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    records = pages.select(
        _sort_key().alias("place"),
        "page_id",
        "url",
        to_utf8_bytes("html").alias("payload"),
    )
    index = stored(
        records.selectExpr(
            "place",
            "page_id",
            "url",
            "length(payload) AS size",
            "sha2(payload, 256) AS content",
        )
    )
    boundaries = _compute_shard_boundaries(index, shard_bytes)
    # Each reference row sorts just before its record, joining them with only one payload shuffle.
    original_refs = _find_original_captures(
        index.where(col("size") >= min_revisit_bytes)
    )
    shards = (
        records.unionByName(original_refs, allowMissingColumns=True)
        .withColumn("shard", _assign_shard(col("place"), boundaries))
        .repartitionById(len(boundaries) + 1, "shard")
        .sortWithinPartitions("place", isnull("original"))
    )

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for shard, group in groupby(rows, itemgetter("shard")):
            entries = _write_files(
                _iter_gzip_members(group, date), uri, shard, date, file_bytes
            )
            yield pa.RecordBatch.from_pylist(list(entries))

    with root.staged(_MANIFEST) as staging_dir:
        shards.mapInArrow(write_shards, _MANIFEST_SCHEMA).write.json(staging_dir.path)
    return read_manifest(spark, archive_dir)


def _sort_key() -> Column:
    """Build a string sort key that orders by page id, then by row hash."""
    unsigned_id = "coalesce(CAST(page_id AS long), ~(1L << 63)) ^ (1L << 63)"
    parts = unsigned_id, "xxhash64(page_id, url, 0, html)"
    return concat(*(expr(f"lpad(hex({part}), 16, '0')") for part in parts))


def _compute_shard_boundaries(index: DataFrame, shard_bytes: int) -> list[str]:
    """Return the last sort key of each full shard.

    Uses exact cumulative sizes, whereas Spark's range partitioning relies on sampling.
    """
    sizes = index.groupBy("place").agg(F.sum(col("size") + _HEADER_BYTES).alias("size"))
    total_bytes = index.agg(F.sum(col("size") + _HEADER_BYTES)).first()[0] or 0
    target_bytes = max(shard_bytes, total_bytes // MAX_SHARDS + 1)
    boundary_rows = with_cumulative_offset(sizes, ["place"], "size").where(
        f"offset div {target_bytes} < (offset + size) div {target_bytes}"
    )
    return sorted(sort_key for (sort_key,) in boundary_rows.select("place").collect())


def _assign_shard(sort_key: Column, boundaries: list[str]) -> Column:
    """Return the shard id: the count of sorted ``boundaries`` below the key, by binary search."""
    if not boundaries:
        return lit(0)
    boundary_array = split(lit(",".join(boundaries)), ",")
    steps = lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])

    def advance(low: Column, step: Column) -> Column:
        return when(
            get(boundary_array, low + step - 1) < sort_key, low + step
        ).otherwise(low)

    return aggregate(steps, lit(0), advance)


def _find_original_captures(index: DataFrame) -> DataFrame:
    """Map each sort key with a duplicated payload to the first record with that payload."""
    first = F.min(struct("place", "page_id", "url")).alias("original")
    groups = (
        index.groupBy("content")
        .agg(first, F.count("*").alias("count"))
        .where("count > 1")
    )
    duplicates = salted_join(
        index.select("place", "content"),
        groups,
        ["content"],
        ["place"],
        "inner",
        TEXTS_PER_SHARD,
    )
    return duplicates.select("place", "original")


def _iter_gzip_members(rows: Iterable[dict], date: str) -> Iterator[bytes]:
    for sort_key, group in groupby(rows, itemgetter("place")):
        original, repeat_counter = None, count()
        for row in group:
            if row["original"]:
                original = Capture(**row["original"])
            else:
                capture = Capture(
                    sort_key, row["page_id"], row["url"], next(repeat_counter)
                )
                yield build_page_record(
                    capture, row["payload"], date, original or capture
                )


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path, mapping ``s3a://`` to ``s3://``."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_files(
    members: Iterator[bytes], uri: str, shard: int, date: str, file_bytes: int
) -> Iterator[dict]:
    """Write a shard's records to rolling files and yield a manifest entry for each file."""
    fs, archive_dir = _resolve_file_system(uri)
    fs.create_dir(archive_dir)
    for part, first_member in enumerate(members):
        name = f"pages-{shard:05d}-{part:05d}.warc.gz"
        temp_path = f"{archive_dir}/.{name}.{uuid.uuid4().hex}.open"
        warcinfo = build_warcinfo_record(name, date)
        digest, record_count = hashlib.sha256(warcinfo), 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            stream.write(warcinfo)
            for member in chain([first_member], members):
                stream.write(member)
                digest.update(member)
                record_count += 1
                if (size := stream.tell()) >= file_bytes:
                    break
        fs.move(temp_path, f"{archive_dir}/{name}")
        yield {
            "file": name,
            "records": record_count,
            "bytes": size,
            "sha256": digest.hexdigest(),
        }


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a committed archive's manifest: ``file``, page ``records``, ``bytes`` and ``sha256``."""
    return spark.read.schema(_MANIFEST_SCHEMA).json(
        f"{path}/{_MANIFEST}", mode="FAILFAST"
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive as one row per page record, streaming each file and verifying its digests.

    ``payload_bytes`` and ``payload_digest`` describe the full payload. A revisit record has a null
    ``payload``, and its ``refers_to`` holds the page id of the original response.
    """
    uri = Folder(spark, path).uri
    schema = to_arrow_schema(StructType.fromDDL(_PAGE_SCHEMA))

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            for pages in _read_file(uri, entry["file"], entry["sha256"]):
                yield pa.RecordBatch.from_pylist(pages, schema)

    manifest = read_manifest(spark, path).repartitionByRange(
        get_shuffle_partitions(spark), "file"
    )
    return manifest.mapInArrow(read_files, _PAGE_SCHEMA)


class _HashingStream:
    """Stream wrapper that maintains a running SHA-256 ``digest`` of the bytes read."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        self.digest = hashlib.sha256()

    def read(self, size: int) -> bytes:
        data = self._stream.read(size)
        self.digest.update(data)
        return data


def _read_file(uri: str, name: str, expected_sha256: str) -> Iterator[list[dict]]:
    """Yield a file's pages in batches and verify its checksum.

    Unlike the per-record digests, the file checksum also covers the WARC headers.
    """
    fs, archive_dir = _resolve_file_system(uri)
    pages, batch_bytes = [], 0
    with fs.open_input_stream(
        f"{archive_dir}/{name}", None, buffer_size=1 << 20
    ) as stream:
        hashing_stream = _HashingStream(stream)
        for headers, block in read_records(
            gzip.GzipFile(fileobj=hashing_stream, mode="rb")
        ):
            if headers["warc-type"] in ("response", "revisit"):
                pages.append(parse_page_record(headers, block) | {"file": name})
                batch_bytes += len(block) + _HEADER_BYTES
            if batch_bytes >= _BATCH_BYTES:
                yield pages
                pages, batch_bytes = [], 0
    if hashing_stream.digest.hexdigest() != expected_sha256:
        raise CorruptArchiveError(f"{name} is not the file that the manifest lists.")
    yield pages
