"""Partitioned writes use concurrent file writers to avoid buffering a task's rows for a sort."""

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from flightlens.plans import loading
from flightlens.sources import writers
from flightlens.sources.tables import Table
from tests.helpers import make_flight, values, write_table


def test_year_partitions_are_written_with_concurrent_writers(
    spark, tmp_path, monkeypatch
):
    writer_limits = []
    original_save = DataFrameWriter.save

    def save_spy(writer, path):
        writer_limits.append(
            int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )
        original_save(writer, path)

    monkeypatch.setattr(DataFrameWriter, "save", save_spy)
    records = [make_flight(n, f"{2018 + n % 5}-07-01 08:00") for n in range(50)]
    result_df = loading.extract_date_range(
        spark, write_table(tmp_path, "flight_records", records)
    )
    assert writer_limits == [writers.MAX_OPEN_FILES]
    assert sorted(values(result_df, "flight_id")) == list(range(0, 50, 5))


def test_task_can_write_more_partitions_than_max_open_files(spark, tmp_path):
    num_partitions = writers.MAX_OPEN_FILES + 3
    df = spark.range(100, numPartitions=1).withColumn(
        "part", (F.col("id") % num_partitions).cast("int")
    )
    stored_df = Table(spark, tmp_path, "part", gather=False).replace(df).read()
    assert sorted(values(stored_df, "id", "part")) == [
        (n, n % num_partitions) for n in range(100)
    ]


def test_writer_limit_is_restored_only_after_last_overlapping_write(spark):
    first_write, second_write = (
        writers.open_file_per_partition(spark) for _ in range(2)
    )
    first_write.__enter__()
    with second_write:
        first_write.__exit__(None, None, None)
        assert spark.conf.get(writers.OPEN_FILES_SETTING) == str(writers.MAX_OPEN_FILES)
    assert spark.conf.get(writers.OPEN_FILES_SETTING) == "0"
