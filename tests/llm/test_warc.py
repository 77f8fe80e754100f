"""Test WARC round trips and the handling of out-of-order or corrupt records."""

import gzip
import hashlib
import random
import zlib
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from flightlens.llm import jobs, joins
from flightlens.llm import warc_records as wire
from flightlens.llm.warc import read_warc, resolve_revisits, write_warc
from flightlens.sources.frames import create_literal_df
from tests.llm import helpers

PAGES_SCHEMA = "page_id long, url string, html string"


def make_segmented_records(
    record_id: str, body: bytes, **extra
) -> list[tuple[dict, bytes]]:
    headers = {"WARC-Type": "response", "WARC-Record-ID": record_id}
    headers |= {
        "WARC-Date": "2020-01-01T00:00:00Z",
        "WARC-Target-URI": "https://example.com/",
    }
    return list(wire.segment_record(headers | extra, wire.HTTP_HEAD + body, 25))


@given(st.binary(max_size=200), st.integers(1, 40))
def test_chunked_encoding_round_trip(payload, chunk_bytes):
    assert wire.decode_chunked(wire.encode_chunked(payload, chunk_bytes)) == payload


def test_decode_chunked_handles_extensions_trailers_and_malformed_input():
    assert (
        wire.decode_chunked(b"A;x=1\r\n0\r\n\r\n56789\r\n0\r\nA: b\r\n\r\n")
        == b"0\r\n\r\n56789"
    )
    for malformed in (
        b"",
        b"3\r\nabc\r\n",
        b"5\r\nabc\r\n0\r\n\r\n",
        b"-1\r\n\r\n0\r\n\r\n",
    ):
        assert wire.decode_chunked(malformed) is None


def test_job_reads_back_every_page(spark, medium_data):
    result_df = jobs.archive_pages(spark, medium_data)
    assert helpers.collect_by_key(
        result_df, "page_id", "payload_bytes", "payload_digest", "problem"
    ) == {
        page_id: (len(html.encode()), hashlib.sha1(html.encode()).hexdigest(), None)
        for page_id, html in helpers.stored(medium_data, "pages", "page_id", "html")
    }


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_round_trip_with_segments_and_revisits(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 10)
    fake_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n0\r\n\r\nWARC/1.WARC/1."
    htmls = [
        *["é" * 500] * 40,
        *["x" * 999] * 2,
        fake_record * 50,
        *helpers.EDGE_CASE_TEXTS * 2,
    ]
    rows = [
        (i, f"https://example.com/WARC/1.{i}", html) for i, html in enumerate(htmls)
    ]
    rows += [
        rows[39],
        rows[5],
        (None, None, htmls[0]),
        (-1, "a b\r\n\r\nc: d", "small"),
    ]
    path = tmp_path / "archive"
    pages = helpers.with_conflicting_columns(
        create_literal_df(spark, rows, PAGES_SCHEMA)
    )
    write_warc(pages, str(path), segment_bytes=300, chunk_bytes=37)
    results = resolve_revisits(read_warc(spark, str(path))).collect()

    def build_expected_row(page_id: int | None, html: str | None) -> tuple:
        payload = (html or "").encode()
        max_id = max(i for i, _, other in rows if other == html and i is not None)
        kind = (
            ("revisit", max_id)
            if len(payload) >= 1000 and page_id != max_id
            else ("response", None)
        )
        return page_id, payload, *kind, None

    assert Counter(
        (r.page_id, bytes(r.payload), r.record_type, r.original_page_id, r.problem)
        for r in results
    ) == Counter(build_expected_row(page_id, html) for page_id, _, html in rows)
    assert {"about:blank", "a%20b%0D%0A%0D%0Ac:%20d", rows[0][1]} <= {
        row.url for row in results
    }

    data = b"".join(file.read_bytes() for file in path.glob("*.warc.gz"))
    records = []
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        records.append(decompressor.decompress(data))
        data = decompressor.unused_data
    assert all(
        r.startswith(b"WARC/1.1\r\n") and r.endswith(b"\r\n\r\n") for r in records
    )
    assert (
        sum(b"WARC-Type: continuation" not in r for r in records)
        == len(rows)
        < len(records)
    )


def test_reassembles_segments_across_files_and_flags_corrupt_records(spark, tmp_path):
    payload = bytes(range(256))
    body = wire.encode_chunked(payload, 30)
    names = ("sound", "gap", "headless", "endless", "short", "forked")
    cases = {name: make_segmented_records(name, body) for name in names}
    cases["sound"].append(cases["sound"][2])
    del cases["gap"][3], cases["headless"][0], cases["endless"][-1]
    cases["short"][2] = cases["short"][2][0], b"less"
    cases["forked"].append((cases["forked"][2][0], b"other"))
    cases["unframed"] = make_segmented_records("unframed", payload)
    cases["altered"] = make_segmented_records(
        "altered", body, **{"WARC-Payload-Digest": "sha1:" + "0" * 40}
    )
    records = [
        wire.serialize_record(*segment)
        for segments in cases.values()
        for segment in segments
    ]
    random.Random(0).shuffle(records)
    truncated = wire.serialize_record({"WARC-Record-ID": "cut"}, payload)[:-50]
    (tmp_path / "a.warc").write_bytes(b"".join(records[::2]) + truncated)
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(records[1::2])))
    actual = helpers.collect_by_key(
        read_warc(spark, str(tmp_path)), "record_id", "problem", "payload"
    )
    assert actual == {
        "sound": (None, payload),
        **dict.fromkeys(["gap", "headless", "endless"], ("missing segments", None)),
        "short": ("wrong total length", None),
        "forked": ("conflicting segments", None),
        "unframed": ("broken chunks", None),
        "altered": ("wrong digest", payload),
        "cut": ("unreadable record", None),
    }


def test_empty_table_round_trip(spark, tmp_path):
    write_warc(
        create_literal_df(spark, [], PAGES_SCHEMA), path := str(tmp_path / "archive")
    )
    assert resolve_revisits(read_warc(spark, path)).collect() == []
