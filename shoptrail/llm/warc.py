"""Read and write web pages as indexed WARC 1.1 records in seekable Zstandard bundles.

An archive is a directory containing ``bundles/*.warc.zst`` and the Parquet table ``index``. Each
task attempt writes uniquely named bundles, and Spark commits only one attempt's index rows. Readers
locate bundles through the index, so orphaned files from a lost executor are never read.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, islice
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, length, sha1
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.llm.seekable import FrameReader, FrameWriter
from shoptrail.operators.skew import skew_join
from shoptrail.sources.files import Folder
from shoptrail.sources.scratch import materialize, release

INDEX_SCHEMA = (
    "record_id string, page_id long, bundle string, frame int, offset long, length long"
)
RECORDS_SCHEMA = """record_id string, record_type string, page_id long, url string, payload binary,
    payload_bytes long, payload_digest string, refers_to long, refers_to_record string"""

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"
_DEFAULT_URL = "about:blank"
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class ArchiveConfig:
    """Options for writing an archive.

    Attributes:
        min_revisit_bytes: Minimum payload size to deduplicate. Below it, a revisit saves no space.
        frame_bytes: Target frame size. Reading one record decompresses about this many bytes.
        bundle_bytes: Approximate compressed size at which a task rolls over to a new file.
        captured_at: The ``WARC-Date`` for all records, since pages have no capture timestamp.
    """

    min_revisit_bytes: int = 1000
    frame_bytes: int = 1 << 18
    bundle_bytes: int = 1 << 28
    level: int = 3
    captured_at: str = "1970-01-01T00:00:00Z"


def write_archive(
    pages: DataFrame, archive_dir: str, config: ArchiveConfig = ArchiveConfig()
) -> None:
    """Write a new archive with one record per (``page_id``, ``url``, ``html``) row.

    Identical payloads are deduplicated: the page with the largest id is written as a response and
    the rest as revisits that refer to it. ``archive_dir`` must be accessible to both Spark and
    PyArrow on every executor.

    A null ``html`` becomes an empty payload and a null ``url`` becomes ``about:blank``. Spaces and
    control characters in URLs are percent-encoded. Ids must be integers, and null ids sort first.
    Rows that tie for the largest id are all written as responses, and duplicate rows share a record
    id. Other columns are ignored. Empty input produces an empty index.
    """
    rows = pages.selectExpr(
        "cast(page_id AS long) AS page_id",
        "url",
        "cast(nvl(html, '') AS binary) AS payload",
    ).withColumn("digest", sha1("payload"))
    dedup_candidates = rows.where(length("payload") >= config.min_revisit_bytes)
    digests = materialize(dedup_candidates.select("page_id", "url", "digest"))
    originals = materialize(
        digests.groupBy("digest")
        .agg(expr("max(struct(page_id, url)) AS original"), count("*").alias("copies"))
        .where("copies > 1")
    )
    # Include the page id in the join key to avoid skew from heavily duplicated payloads.
    page_key = expr("concat_ws(' ', digest, page_id)")
    # Materialize so Spark knows the size. If it is small enough to broadcast, no payload is shuffled.
    revisits = materialize(
        skew_join(digests, originals, ["digest"], "copies")
        .where("NOT page_id <=> original.page_id")
        .select(page_key.alias("page_key"), "original")
        .distinct()
    )
    release(digests, originals)
    records = rows.withColumn("page_key", page_key).join(revisits, "page_key", "left")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            _write_bundles(_rows(batches), uri, config), index_schema
        )

    index_schema = _arrow_schema(INDEX_SCHEMA)
    uri = _arrow_uri(pages.sparkSession, archive_dir)
    records.drop("page_key").mapInArrow(write_partition, INDEX_SCHEMA).write.parquet(
        f"{archive_dir}/index"
    )
    release(revisits)


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the index of record locations: ``bundle``, ``frame``, ``offset`` and ``length``."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{archive_dir}/index")


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read all records from the bundles, raising an error on a payload digest mismatch.

    ``payload_bytes`` and ``payload_digest`` always describe the full payload. For a revisit,
    ``payload`` is null and ``refers_to`` is the page id of the original response.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(_scan_bundles(_rows(batches), uri), schema)

    schema = _arrow_schema(RECORDS_SCHEMA)
    uri = _arrow_uri(spark, archive_dir)
    bundles = materialize(read_index(spark, archive_dir).select("bundle").distinct())
    return bundles.repartition(max(1, bundles.count())).mapInArrow(
        scan_partition, RECORDS_SCHEMA
    )


def fetch_records(archive_dir: str, wanted: DataFrame) -> DataFrame:
    """Fetch records whose ``record_id`` is in ``wanted``, reading only the frames that hold them."""

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(_read_indexed_records(_rows(batches), uri), schema)

    schema = _arrow_schema(RECORDS_SCHEMA)
    uri = _arrow_uri(wanted.sparkSession, archive_dir)
    entries = read_index(wanted.sparkSession, archive_dir).join(
        wanted, "record_id", "left_semi"
    )
    by_frame = entries.repartition("bundle", "frame").sortWithinPartitions(
        "bundle", "frame"
    )
    return by_frame.mapInArrow(fetch_partition, RECORDS_SCHEMA)


def restore_pages(records: DataFrame) -> DataFrame:
    """Rebuild (``page_id``, ``url``, ``html``) rows, resolving revisits to the original payload."""
    records = materialize(records)
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'").select(
        "page_id", "url", "payload_digest"
    )
    payloads = responses.select("payload_digest", "payload").join(
        revisits.select("payload_digest").distinct(), "payload_digest"
    )
    # Materialize first so the join can split the revisits of a skewed digest across tasks.
    payloads = materialize(payloads.dropDuplicates(["payload_digest"]))
    columns = ["page_id", "url", "cast(payload AS string) AS html"]
    return responses.selectExpr(*columns).union(
        revisits.join(payloads, "payload_digest").selectExpr(*columns)
    )


def _write_bundles(
    pages: Iterator[dict], uri: str, config: ArchiveConfig
) -> Iterator[tuple]:
    for first_page in pages:
        name = f"{uuid.uuid4().hex}.warc.zst"
        fs, path = _resolve_bundle_path(uri, name)
        fs.create_dir(path.rpartition("/")[0])
        with fs.open_output_stream(path, compression=None) as stream:
            writer = FrameWriter(stream, config.frame_bytes, config.level)
            for page in chain([first_page], pages):
                record_id, record = _format_record(page, config.captured_at)
                yield record_id, page["page_id"], name, *writer.append(record), len(
                    record
                )
                if stream.tell() >= config.bundle_bytes:
                    break
            writer.finish()


def _scan_bundles(bundles: Iterator[dict], uri: str) -> Iterator[tuple]:
    for row in bundles:
        fs, path = _resolve_bundle_path(uri, row["bundle"])
        with fs.open_input_file(path) as file:
            for frame in FrameReader(file):
                offset = 0
                while offset < len(frame):
                    record, offset = _parse_record(frame, offset)
                    yield record


def _read_indexed_records(entries: Iterator[dict], uri: str) -> Iterator[tuple]:
    for bundle, bundle_entries in groupby(entries, lambda entry: entry["bundle"]):
        fs, path = _resolve_bundle_path(uri, bundle)
        with fs.open_input_file(path) as file:
            reader = FrameReader(file)
            for frame_index, frame_entries in groupby(
                bundle_entries, lambda entry: entry["frame"]
            ):
                frame = reader[frame_index]
                yield from (
                    _parse_record(frame, entry["offset"])[0] for entry in frame_entries
                )


def _format_record(page: dict, captured_at: str) -> tuple[str, bytes]:
    record_id = _record_id(page, page["digest"])
    original = page["original"]
    http_header = _HTTP_HEADER_TEMPLATE.format(len(page["payload"])).encode()
    block = http_header if original else http_header + page["payload"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": captured_at,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(page["digest"])).decode(),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{_record_id(original, page['digest'])}>",
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": captured_at,
            "Refers-To-Page-ID": original["page_id"],
        }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return (
        record_id,
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE,
    )


def _parse_record(frame: bytes, offset: int) -> tuple[tuple, int]:
    """Parse the record at ``offset``, returning a ``RECORDS_SCHEMA`` row and the next offset."""
    fields, block_offset = _parse_fields(frame, offset)
    http_fields, payload_offset = _parse_fields(frame, block_offset)
    end = block_offset + int(fields["Content-Length"])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    payload = frame[payload_offset:end] if fields["WARC-Type"] == "response" else None
    if payload is not None and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} fails its digest")
    page_id, refers_to = (fields.get(name) for name in ("Page-ID", "Refers-To-Page-ID"))
    record = (
        fields["WARC-Record-ID"].strip("<>"),
        fields["WARC-Type"],
        page_id and int(page_id),
        fields["WARC-Target-URI"],
        payload,
        int(http_fields["Content-Length"]) if payload is None else len(payload),
        digest,
        refers_to and int(refers_to),
        fields.get("WARC-Refers-To", "").strip("<>") or None,
    )
    return record, end + len(_BLANK_LINE)


def _parse_fields(data: bytes, offset: int) -> tuple[dict[str, str], int]:
    """Parse a header, skipping its first line, and return the fields and the body offset."""
    end = data.index(_BLANK_LINE, offset)
    lines = data[offset:end].decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines), end + len(_BLANK_LINE)


def _record_id(page: dict, digest: str) -> str:
    return uuid.uuid5(
        uuid.NAMESPACE_URL, f"{page['page_id']} {digest} {page['url']}"
    ).urn


def _target_uri(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or _DEFAULT_URL
    )


def _arrow_uri(spark: SparkSession, archive_dir: str) -> str:
    """Resolve the directory URI through Spark, since PyArrow treats a bare path as local."""
    return re.sub("^s3[an]:", "s3:", Folder(spark, archive_dir).uri)


def _resolve_bundle_path(uri: str, bundle: str) -> tuple[pyarrow.fs.FileSystem, str]:
    fs, path = pyarrow.fs.FileSystem.from_uri(uri)
    return fs, f"{path}/bundles/{bundle}"


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*chunk, strict=True))), schema)
