import io
import random
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PythonException

from shoptrail.llm import warc
from shoptrail.sources.scratch import create_local_df
from tests.llm.support import prose
from tests.support import collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"
SMALL_BUNDLE_CONFIG = warc.ArchiveConfig(frame_bytes=5000, bundle_bytes=6000)


@pytest.fixture(scope="module")
def pages():
    rng = random.Random(0)
    # One payload deliberately mimics a WARC record boundary.
    edge_cases = ["", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n", "😀\0" * 200_000]
    payloads = [
        *edge_cases,
        *["é" * 500] * 3,
        *["x" * 999] * 2,
        *(prose(rng, 200) for _ in range(60)),
    ]
    return [(n, f"http://example.org/{n}", html) for n, html in enumerate(payloads)]


@pytest.fixture(scope="module")
def archive(spark, pages, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("warc") / "with space")
    warc.write_archive(
        create_local_df(spark, pages, PAGES_SCHEMA), archive_dir, SMALL_BUNDLE_CONFIG
    )
    return archive_dir


def test_archive_round_trip_preserves_pages(spark, pages, archive):
    records_df = warc.read_archive(spark, archive)
    assert collect_sorted_rows(warc.restore_pages(records_df)) == sorted(
        pages, key=repr
    )
    revisits_df = records_df.filter("record_type = 'revisit'")
    actual = collect_sorted_rows(revisits_df, "page_id", "refers_to", "payload_bytes")
    assert actual == [(3, 5, 1000), (4, 5, 1000)]


def test_standard_zstd_reader_output_matches_index(spark, archive):
    index = warc.read_index(spark, archive).orderBy("frame", "offset").collect()
    bundles = list(Path(archive, "bundles").iterdir())
    assert len(bundles) > 3 and max(entry.frame for entry in index) > 0
    for bundle in bundles:
        compressed = io.BytesIO(bundle.read_bytes())
        stream = zstandard.ZstdDecompressor().stream_reader(
            compressed, read_across_frames=True
        )
        decompressed = io.BytesIO(stream.readall())
        for entry in (entry for entry in index if entry.bundle == bundle.name):
            record = decompressed.read(entry.length)
            assert (
                record.startswith(b"WARC/1.1\r\n")
                and entry.record_id.encode() in record
            )
        assert not decompressed.read()


def test_fetches_records_by_id(spark, pages, archive):
    record_ids_df = (
        warc.read_index(spark, archive).filter("page_id IN (1, 40)").select("record_id")
    )
    actual = collect_sorted_rows(
        warc.fetch_records(archive, record_ids_df), "page_id", "payload"
    )
    assert actual == [(n, pages[n][2].encode()) for n in (1, 40)]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_archive_handles_nulls_ties_and_duplicate_rows(
    spark, tmp_path, conf, broadcast_limit
):
    conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    html = "y" * 1000
    rows = [
        (1, None, None),
        (None, "a b\r\n", html),
        (5, "u", html),
        (5, "u", html),
        (2, "v", html),
    ]
    warc.write_archive(
        create_local_df(spark, [*rows, rows[-1]], PAGES_SCHEMA), str(tmp_path)
    )
    records_df = warc.read_archive(spark, str(tmp_path))
    assert collect_sorted_rows(
        records_df, "page_id", "url", "payload_bytes", "refers_to"
    ) == [
        (1, "about:blank", 0, None),
        *[(2, "v", 1000, 5)] * 2,
        *[(5, "u", 1000, None)] * 2,
        (None, "a%20b%0D%0A", 1000, 5),
    ]


def test_read_archive_ignores_orphan_bundles_and_detects_corruption(
    spark, pages, tmp_path
):
    warc.write_archive(
        create_local_df(spark, pages[-3:], PAGES_SCHEMA).coalesce(1), str(tmp_path)
    )
    bundle = next((tmp_path / "bundles").iterdir())
    content = bundle.read_bytes()
    # Simulate two kinds of corruption: a partial write from a lost executor, then a flipped byte.
    (tmp_path / "bundles" / "stray.warc.zst").write_bytes(content[:100])
    assert warc.read_archive(spark, str(tmp_path)).count() == 3
    bundle.write_bytes(content[:200] + bytes([content[200] ^ 255]) + content[201:])
    with pytest.raises(PythonException):
        warc.read_archive(spark, str(tmp_path)).collect()
