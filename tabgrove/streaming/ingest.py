"""Streaming ingestion of raw CSV lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, count_if, expr
from pyspark.sql.streaming import DataStreamWriter

from tabgrove.operators.relational import SPLIT, small_table
from tabgrove.sources import csv_lines
from tabgrove.sources.csv_lines import ACCEPTED, REJECTED, SKIPPED
from tabgrove.sources.tables import ID, LINES_SCHEMA, TRAIN_SCHEMA
from tabgrove.streaming.job import StreamJob


class LineIngest(StreamJob):
    """Routes each line to one of three outputs: typed passenger records, quarantine or skipped lines.

    The outputs are partitions of one file sink, so each line is parsed once and a batch commits to all atomically.
    """

    schema = LINES_SCHEMA

    def passengers(self) -> DataFrame:
        return csv_lines.select_accepted_records(
            self._stored(), keep=["line_id", SPLIT]
        )

    def quarantine(self) -> DataFrame:
        return csv_lines.rejected_lines(
            self._stored(), keep=["line_id", "file_name", "line_no"]
        )

    def result(self) -> DataFrame:
        """Return line counts by status and the distinct passenger count for each split and file."""
        status_col = col("status")
        counts = [
            count_if(status_col == status).alias(f"{status}_lines")
            for status in (ACCEPTED, REJECTED, SKIPPED)
        ]
        counts.append(count_distinct(ID).alias("distinct_passengers"))
        return self._stored().groupBy(SPLIT, "file_name").agg(*counts)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = (
            _route_lines(stream_df).writeStream.format("parquet").partitionBy("status")
        )
        return writer.option("path", f"{self.output_dir}/lines")

    def _stored(self) -> DataFrame:
        output_schema = _route_lines(small_table(self.spark, [], self.schema)).schema
        return self.spark.read.schema(output_schema).parquet(f"{self.output_dir}/lines")


def _route_lines(lines_df: DataFrame) -> DataFrame:
    """Classify each line and set the columns that do not apply to its status to null."""
    status_by_col = dict.fromkeys(TRAIN_SCHEMA.names, ACCEPTED) | dict.fromkeys(
        ("reason", "line_text"), REJECTED
    )
    masked_cols = {
        name: expr(f"IF(status = '{status}', {name}, NULL)")
        for name, status in status_by_col.items()
    }
    return csv_lines.classify_lines(lines_df).withColumns(masked_cols)
