"""Read and write WARC archives of web pages, with support for segmented records.

All I/O uses Spark's built-in text data source, so archives can be on any storage Spark supports,
are streamed rather than loaded into memory, and are committed once even if a task runs twice.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import UUID

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm import warc_records as wire
from flightlens.llm.joins import fits_broadcast, find_skewed_keys
from flightlens.llm.tasks import arrow_schema, rows_to_batches, rows_of
from flightlens.operators.skew import find_hot_keys, join_salted
from flightlens.sources import files
from flightlens.sources.scratch import materialize, scratch_folder

SEGMENT_BYTES = 16 << 10
CHUNK_BYTES = 4 << 10

# Smaller payloads are not deduplicated, since a revisit record would save little space.
MIN_REVISIT_BYTES = 1000

# A split size larger than any archive file; they are typically about 1 GB.
_UNSPLIT_BYTES = 1 << 40

_HEADER_SCHEMA = "record_type string, page_id long, url string, refers_to string, stated_digest string"
_RECORD_SCHEMA = (
    f"record_id string, {_HEADER_SCHEMA}, payload binary, payload_bytes long, payload_digest string, "
    "problem string"
)
_RECORD_OR_SEGMENT_SCHEMA = (
    f"{_RECORD_SCHEMA}, number long, total_length long, block binary"
)
_HEADER_COLUMNS = [column.split()[0] for column in _HEADER_SCHEMA.split(",")]


def _page_members(
    page: dict, date: str, segment_bytes: int, chunk_bytes: int
) -> Iterator[bytes]:
    is_revisit = page["payload"] is None
    url = re.sub(r"[\x00-\x20]", lambda match: quote(match[0]), page["url"] or "")
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{UUID(page['capture'], version=3).urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": url or "about:blank",
        "WARC-Payload-Digest": wire.format_sha1_digest(page["digest"]),
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    block = wire.HTTP_HEAD
    if is_revisit:
        headers["WARC-Refers-To"] = f"<{UUID(page['original'], version=3).urn}>"
        headers["WARC-Profile"] = wire.REVISIT_PROFILE
    else:
        block += wire.encode_chunked(page["payload"], chunk_bytes)
    for segment in wire.segment_record(headers, block, segment_bytes):
        yield wire.gzip_member(wire.serialize_record(*segment))


def _with_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``original``: the id of the capture that stores a duplicated payload, otherwise null."""
    original = F.max(F.struct("page_id", "capture"))["capture"].alias("original")
    duplicates = materialize(
        pages.filter(F.length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(original, F.count("*").alias("members"))
        .filter("members > 1")
    )
    if fits_broadcast(duplicates):
        return pages.join(F.broadcast(duplicates), "digest", "left")
    hot_keys = find_skewed_keys(duplicates, ["digest"])
    return join_salted(pages, duplicates, ["digest"], "left", hot_keys, "capture")


def write_warc(
    pages: DataFrame,
    path: str,
    segment_bytes: int = SEGMENT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> None:
    """Write each row's ``html`` as a chunked HTTP response to a new directory of .warc.gz files.

    Blocks larger than ``segment_bytes`` are split into continuation records. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest ``page_id`` stores the payload
    and the others become revisit records. Null ids sort lowest, and ties are broken by a hash.

    Null html is treated as empty. A null or empty ``url`` becomes about:blank, and spaces and
    control characters in URLs are percent-encoded. Duplicate rows produce identical records. Other
    columns are ignored, and an empty DataFrame produces a directory with no records.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    pages = pages.select("page_id", "url", payload).withColumn(
        "digest", F.sha1("payload")
    )
    pages = pages.withColumn(
        "capture", F.md5(F.to_json(F.struct("page_id", "url", "digest")))
    )
    stores_payload = F.coalesce("original", "capture") == F.col("capture")
    captures = _with_originals(pages, min_revisit_bytes).drop("members")
    captures = captures.withColumn("payload", F.when(stores_payload, F.col("payload")))

    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    schema = arrow_schema("line binary")

    def encode_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            {"line": member[:-1]}
            for page in rows_of(batches)
            for member in _page_members(page, date, segment_bytes, chunk_bytes)
        )
        return rows_to_batches(members, schema, lambda row: len(row["line"]))

    # The text writer copies bytes verbatim, and lineSep restores each gzip member's last byte.
    encoded = captures.mapInArrow(encode_pages, "line binary").select(
        F.col("line").cast("string")
    )
    encoded.write.text(path, compression="none", lineSep="\0")
    files.change_suffix(pages.sparkSession, path, ".txt", ".warc.gz")


def _decode_record(record: dict, block: bytes, keep_payload: bool) -> dict:
    """Decode a record's payload from its complete block and verify it against the stated digest."""
    if record["record_type"] == "revisit":
        return record
    payload = wire.http_payload(block) if record["record_type"] == "response" else block
    if payload is None:
        return record | {"problem": "broken chunks"}
    digest = hashlib.sha1(payload).hexdigest()
    return record | {
        "payload": payload if keep_payload else None,
        "payload_bytes": len(payload),
        "payload_digest": digest,
        "problem": (
            None if record["stated_digest"] in (None, digest) else "wrong digest"
        ),
    }


def _parse_record(
    headers: dict[str, str], block: bytes | None, keep_payload: bool
) -> dict:
    record = {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "page_id": wire.parse_int64(headers.get("warc-page-id")),
        "url": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to"),
        "stated_digest": wire.parse_sha1_digest(headers.get("warc-payload-digest", "")),
    }
    if block is None or not record["record_id"]:
        return record | {"problem": "unreadable record"}
    segment_number = wire.parse_int64(headers.get("warc-segment-number"))
    if segment_number is None:
        return _decode_record(record, block, keep_payload)
    return record | {
        "record_id": headers.get("warc-segment-origin-id", record["record_id"]),
        "number": segment_number,
        "total_length": wire.parse_int64(headers.get("warc-segment-total-length")),
        "block": block,
    }


def _record_size(record: dict) -> int:
    return sum(len(record.get(name) or "") for name in ("url", "payload", "block"))


def _session_without_file_splits(spark: SparkSession) -> SparkSession:
    """Clone the session with file splitting disabled, since a split could fall inside a record."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for setting in ("maxPartitionBytes", "openCostInBytes"):
        session.conf.set(f"spark.sql.files.{setting}", str(_UNSPLIT_BYTES))
    return session


def _scan(spark: SparkSession, path: str, keep_payload: bool) -> DataFrame:
    """Materialize decoded unsegmented records, plus raw segments keyed by their origin record id."""
    schema = arrow_schema(_RECORD_OR_SEGMENT_SCHEMA)

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for _, rows in groupby(rows_of(batches), itemgetter("file")):
            for headers, block in wire.parse_records(row["value"] for row in rows):
                yield _parse_record(headers, block, keep_payload)

    raw_df = _session_without_file_splits(spark).read.text(
        path,
        lineSep=wire.RECORD_MARKER.decode(),
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    file_id = F.xxhash64("_metadata.file_path").alias("file")
    parsed_df = raw_df.select(file_id, F.col("value").cast("binary")).mapInArrow(
        lambda batches: rows_to_batches(parse_batches(batches), schema, _record_size),
        _RECORD_OR_SEGMENT_SCHEMA,
    )
    staging_path = f"{scratch_folder(spark)}/records"
    parsed_df.write.parquet(staging_path)
    return spark.read.schema(_RECORD_OR_SEGMENT_SCHEMA).parquet(staging_path)


def _join_segments(
    schema: pa.Schema, keep_payload: bool, batches
) -> Iterator[pa.RecordBatch]:
    def assemble_record(record: dict) -> dict:
        block = b"".join(record.pop("blocks"))
        return (
            record if record["problem"] else _decode_record(record, block, keep_payload)
        )

    return rows_to_batches(
        map(assemble_record, rows_of(batches, at_once=8)), schema, _record_size
    )


def _reassemble_segments(segments: DataFrame, keep_payload: bool) -> DataFrame:
    """Reassemble segments in order by origin id, validating segment numbers and total length."""
    is_first = F.col("number") == 1
    numbers = F.col("parts.number")
    blocks = F.col("parts.block")
    actual_length = F.aggregate(
        blocks, F.lit(0).cast("long"), lambda acc, b: acc + F.length(b)
    )
    is_contiguous = numbers == F.sequence(F.lit(1).cast("long"), F.size(numbers))
    problem = (
        F.when(
            F.size(F.array_distinct(numbers)) < F.size(numbers), "conflicting segments"
        )
        .when(~is_contiguous | F.isnull("total_length"), "missing segments")
        .when(actual_length != F.col("total_length"), "wrong total length")
    )
    grouped_df = segments.groupBy("record_id").agg(
        F.max(F.when(is_first, F.struct(*_HEADER_COLUMNS))).alias("head"),
        F.sort_array(F.collect_set(F.struct("number", "block"))).alias("parts"),
        F.max("total_length").alias("total_length"),
        F.greatest(F.count_if(is_first), F.lit(1)).alias("copies"),
    )
    output_schema = f"{_RECORD_SCHEMA}, copies long"
    return (
        grouped_df.withColumns({"blocks": blocks, "problem": problem})
        .select("record_id", "head.*", "copies", "blocks", "problem")
        .mapInArrow(
            partial(_join_segments, arrow_schema(output_schema), keep_payload),
            output_schema,
        )
        .withColumn("copies", F.explode(F.sequence(F.lit(1), "copies")))
        .drop("copies")
    )


def read_warc(spark: SparkSession, path: str, keep_payload: bool = True) -> DataFrame:
    """Read the .warc.gz and .warc files at ``path`` into one row per record, reassembling segments.

    Segments may be spread across files, out of order or duplicated; only segments are shuffled. A
    response's ``payload`` has its HTTP headers and chunked transfer encoding removed. Its size is
    in ``payload_bytes`` and its hex SHA-1 in ``payload_digest``; if ``keep_payload`` is false, only
    those two are populated. For revisit records all three are null, and ``refers_to`` holds the
    original's ``record_id``.

    No records are dropped: corrupt records are flagged in ``problem``, and duplicates are
    preserved. Missing headers are null, and a directory with no records returns an empty DataFrame.
    """
    parsed_df = _scan(spark, path, keep_payload)
    unsegmented = parsed_df.filter(F.isnull("number")).drop(
        "number", "total_length", "block"
    )
    return unsegmented.unionByName(
        _reassemble_segments(parsed_df.filter(F.isnotnull("number")), keep_payload)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit record's payload from its original, and add ``original_page_id``."""
    records = materialize(records)
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.filter(is_revisit)
    non_revisits = records.filter(~is_revisit)
    payload_columns = ["payload", "payload_bytes", "payload_digest"]
    originals = (
        non_revisits.filter(F.isnull("problem"))
        .groupBy(F.col("record_id").alias("refers_to"))
        .agg(F.max(F.struct("page_id", *payload_columns)).alias("original"))
    )
    original = F.col("original")
    hot_keys = find_hot_keys(revisits, ["refers_to"], "record_id")
    problem = F.when(original.isNull(), "missing original").when(
        F.col("stated_digest") != original["payload_digest"], "wrong digest"
    )
    resolved = (
        join_salted(
            revisits,
            materialize(originals),
            ["refers_to"],
            "left",
            hot_keys,
            "record_id",
        )
        .withColumns({name: original[name] for name in payload_columns})
        .withColumn("problem", F.coalesce("problem", problem))
        .withColumn("original_page_id", original["page_id"])
    )
    return non_revisits.unionByName(resolved.drop("original"), allowMissingColumns=True)
