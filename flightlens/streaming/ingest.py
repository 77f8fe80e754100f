"""Streaming ingestion of raw rows as their files arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from flightlens.schemas import FLIGHT_IMPORTS
from flightlens.sources.frames import create_literal_df
from flightlens.sources.imports import (
    STORED_YEAR,
    parse_valid_imports,
    filter_invalid_imports,
)
from flightlens.streaming.base import StreamJob


class ImportLoader(StreamJob):
    """Appends typed flights to a table partitioned by year and quarantines rows with invalid dates.

    Spark's file sink logs the files of each batch, so readers see every row exactly once.
    """

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        writers = {
            "flights": parse_valid_imports(stream).writeStream.partitionBy(STORED_YEAR),
            "quarantine": filter_invalid_imports(stream).writeStream,
        }
        return {
            name: writer.format("parquet").option("path", f"{self.folder}/{name}")
            for name, writer in writers.items()
        }

    def flights(self) -> DataFrame:
        """Read the typed flights ingested so far."""
        schema = parse_valid_imports(
            create_literal_df(self.spark, [], FLIGHT_IMPORTS)
        ).schema
        return self.spark.read.schema(schema).parquet(f"{self.folder}/flights")

    def quarantine(self) -> DataFrame:
        """Read the raw rows quarantined so far."""
        return self.spark.read.schema(FLIGHT_IMPORTS).parquet(
            f"{self.folder}/quarantine"
        )

    def result(self) -> DataFrame:
        """Aggregate row counts and delays in the output tables by source file, outcome and date."""
        stored = self.flights().select(
            "source_file", F.lit("stored").alias("outcome"), "flight_date", "dep_delay"
        )
        quarantined = self.quarantine().select(
            "source_file", F.lit("quarantined").alias("outcome")
        )
        outcomes = stored.unionByName(quarantined, allowMissingColumns=True)
        return outcomes.groupBy("source_file", "outcome", "flight_date").agg(
            F.count("*").alias("row_count"),
            F.count("dep_delay").alias("dep_delay_count"),
            F.zeroifnull(F.sum("dep_delay")).alias("dep_delay_sum"),
        )
