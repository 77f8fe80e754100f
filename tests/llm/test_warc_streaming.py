"""Test that uncompressed WARC archives are read incrementally. All pages are synthetic."""

import gzip

from flightlens.llm import warc
from flightlens.llm.tasks import rows_of
from flightlens.llm.warc_records import RECORD_MARKER
from flightlens.sources.frames import create_literal_df
from tests.llm.helpers import collect_by_key, generate_text

SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"


def test_streams_uncompressed_archive_without_truncating_records(
    spark, tmp_path, monkeypatch, request
):
    pages = {
        n: f"{generate_text(n, 100)}{RECORD_MARKER.decode()}{generate_text(n + 1, 100)}"
        for n in range(200)
    }
    rows = [(page_id, None, html) for page_id, html in pages.items()]
    pages_df = create_literal_df(spark, rows, "page_id long, url string, html string")
    warc.write_warc(pages_df, str(tmp_path / "packed"))
    parts = [
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("packed/*.warc.gz")
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(parts))

    def iter_rows_with_size_check(batches, at_once=64):
        for row in rows_of(batches, at_once):
            if len(row.get("value", b"")) > 4096:
                raise ValueError("A row holds more than one record")
            yield row

    monkeypatch.setattr(warc, "rows_of", iter_rows_with_size_check)
    spark.conf.set(SPLIT_SETTING, "10000")
    request.addfinalizer(lambda: spark.conf.unset(SPLIT_SETTING))
    records = warc.read_warc(spark, str(tmp_path / "plain.warc"))
    assert collect_by_key(records, "page_id", "payload") == {
        n: html.encode() for n, html in pages.items()
    }
    assert records.sparkSession is spark and spark.conf.get(SPLIT_SETTING) == "10000"
