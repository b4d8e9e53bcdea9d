"""Tests for WARC round trips, deterministic output, file rolling, commits and corruption."""

import base64
import gzip
import hashlib
import re
from pathlib import Path
from unittest import mock

import pytest

from barmart.llm.warc import read_warc, write_warc
from barmart.sources.folders import Folder
from tests.compare import assert_rows_equal
from tests.llm.corpus import random_text, table, with_colliding_columns

SCHEMA = "page_id long, url string, html string"
PAGES = [
    (n - 20, f"http://example.com/{n}", random_text(n % 50, 300)) for n in range(70)
]
SMALL_SIZE_LIMITS = {"file_bytes": 10_000, "shard_bytes": 40_000}


def read_warc_files(folder: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in sorted(folder.glob("*.warc.gz"))}


def test_edge_case_pages_round_trip(spark, tmp_path):
    # A synthetic page body and URL that mimic WARC record framing and headers.
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    injection_url = "http://x/ä\r\nPage-ID: 9"
    large_html = random_text("long", 1_000_000)
    # Each case is (page_id, url, html, expected record type, expected refers_to).
    cases = [
        (5, injection_url, warc_like_html, "response", None),
        (6, "http://b", warc_like_html, "revisit", 5),
        (None, "http://c", warc_like_html, "revisit", 5),
        (None, "http://c", "no id", "response", None),
        (0, None, None, "response", None),
        (2, "", "", "revisit", 0),
        (7, "http://d", large_html, "response", None),
        (7, "http://d", large_html, "revisit", 7),
    ]
    folder = str(tmp_path / "with space")
    write_warc(
        with_colliding_columns(table(spark, [case[:3] for case in cases], SCHEMA)),
        folder,
    )
    expected = []
    for page_id, _, html, record_type, refers_to in cases:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        stored_payload = payload if record_type == "response" else None
        expected.append(
            (page_id, record_type, refers_to, len(payload), digest, stored_payload)
        )
    assert_rows_equal(read_warc(spark, folder).drop("url", "file"), expected)


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    pages_df = table(
        spark, [(1, "", "ab"), (2, "", "ab"), (3, "", "abc"), (4, "", "abc")], SCHEMA
    )
    write_warc(pages_df, str(tmp_path), min_revisit_bytes=3)
    actual_df = read_warc(spark, str(tmp_path)).select("page_id", "refers_to")
    assert_rows_equal(actual_df, [(1, None), (2, None), (3, None), (4, 3)])


def test_files_are_sorted_rolled_in_manifest_and_independent_of_partitioning(
    spark, tmp_path
):
    manifest_df = write_warc(
        table(spark, PAGES, SCHEMA), str(tmp_path / "a"), **SMALL_SIZE_LIMITS
    )
    write_warc(
        table(spark, PAGES[::-1], SCHEMA).repartition(5),
        str(tmp_path / "b"),
        **SMALL_SIZE_LIMITS,
    )
    files = read_warc_files(tmp_path / "a")
    assert files == read_warc_files(tmp_path / "b")
    assert {"pages-00000-00001.warc.gz", "pages-00003-00000.warc.gz"} <= set(files)
    assert max(map(len, files.values())) < SMALL_SIZE_LIMITS["file_bytes"] + 2000
    expected_manifest = [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    ]
    assert_rows_equal(manifest_df.drop("records"), expected_manifest)
    assert not list((tmp_path / "a").glob("*.open"))

    text = gzip.decompress(b"".join(files.values())).decode()
    assert list(map(int, re.findall(r"\nPage-ID: (\S+)", text))) == [
        page[0] for page in PAGES
    ]
    record_ids = re.findall(r"WARC-Record-ID: (\S+)", text)
    assert len(set(record_ids)) == len(PAGES) + len(files)
    assert (
        len(set(re.findall(r"WARC-Refers-To: (\S+)", text)).intersection(record_ids))
        == 20
    )


def test_archive_is_visible_only_after_manifest_commit(spark, tmp_path):
    pages_df = table(spark, PAGES, SCHEMA)
    folder = str(tmp_path)
    with mock.patch.object(
        Folder, "exists", side_effect=[False, OSError("simulated stop")]
    ):
        with pytest.raises(OSError, match="simulated stop"):
            write_warc(pages_df, folder, **SMALL_SIZE_LIMITS)
    assert read_warc_files(tmp_path)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_warc(spark, folder)

    write_warc(pages_df, folder)
    assert read_warc(spark, folder).count() == len(PAGES)
    with pytest.raises(FileExistsError):
        write_warc(pages_df, folder)


@pytest.mark.parametrize(
    ("written", "found", "complaint"),
    [
        (b"origin", b"ORIGIN", "Damaged record"),
        (b"Page-ID: 1", b"Page-ID: 2", "manifest lists"),
    ],
)
def test_read_detects_corruption(spark, tmp_path, written, found, complaint):
    write_warc(table(spark, [(1, "http://a", "original")], SCHEMA), str(tmp_path))
    (path,) = tmp_path.glob("*.warc.gz")
    # Deliberately corrupted for the test.
    corrupted = gzip.decompress(path.read_bytes()).replace(written, found)
    path.write_bytes(gzip.compress(corrupted))
    with pytest.raises(Exception, match=complaint):
        read_warc(spark, str(tmp_path)).collect()
