"""Small revision batches shuffle few rows, even with automatic broadcast joins disabled."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from flightlens.incremental.revisions import RevisionJournal
from flightlens.operators import joins
from flightlens.plans import revisions, revisions_sql
from flightlens.sources.datasets import read_flights
from flightlens.sources.frames import create_literal_df
from flightlens.sources.tables import Table
from tests.helpers import assert_same_rows, make_flight, sql, values, write_table
from tests.workloads import count_shuffled_rows


@pytest.fixture
def revised_data(tmp_path) -> str:
    """Write 2,000 flights and updates for 20 of them, and return the data directory."""
    records = [
        make_flight(flight_id, tail_number=f"N{flight_id}") for flight_id in range(2000)
    ]
    updates = [
        record | {"dep_delay_minutes": 9.0, "update_id": update_id, "revised_at": 0}
        for update_id, record in enumerate(records[::100])
    ]
    write_table(tmp_path, "flight_records", records)
    return write_table(tmp_path, "flight_updates", updates)


def test_unrevised_flights_are_read_without_shuffle(spark, revised_data, tmp_path):
    merged_df = revisions.upsert_flight_updates(spark, revised_data, tmp_path)
    journal = RevisionJournal(
        read_flights(spark, revised_data), tmp_path / "revision_journal"
    )
    for flights_df in (merged_df, journal.current_flights()):
        assert count_shuffled_rows(flights_df) < 400
        assert_same_rows(flights_df, sql(revised_data, revisions_sql.REVISED_FLIGHTS))


@pytest.mark.parametrize("words", [1, 1000])
def test_bloom_anti_join_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    keys = [(number, name) for number in (None, *range(60)) for name in (None, "", "a")]
    df, keys_df = (
        create_literal_df(spark, k * 2, "n int, name string") for k in (keys, keys[::2])
    )
    unmatched_df = joins.bloom_anti_join(
        df, keys_df.withColumn("n", F.col("n").cast("long")), ["n", "name"]
    )
    assert Counter(values(unmatched_df, "n", "name")) == Counter(keys[1::2] * 2)


def test_airport_report_shuffles_only_revised_flights(spark, revised_data, monkeypatch):
    shuffled_row_counts = []
    original_append = Table.append

    def append_spy(table, df, mark):
        shuffled_row_counts.append(count_shuffled_rows(df))
        return original_append(table, df, mark)

    monkeypatch.setattr(Table, "append", append_spy)
    report_df = revisions.refresh_airport_report(spark, revised_data)
    assert len(shuffled_row_counts) == 1 and shuffled_row_counts[0] < 400
    assert_same_rows(report_df, sql(revised_data, revisions_sql.REVISED_AIRPORT_REPORT))
