"""Base class and shared utilities for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tabgrove.session import temporary_settings
from tabgrove.sources import files

_CHECKPOINT = "checkpoint"

# Late records are never dropped, so state can grow large and must be stored off-heap.
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STREAM_DEFAULTS = {"spark.sql.streaming.stateStore.providerClass": _ROCKSDB}


def file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    batch_bytes: int = 2**36,
) -> DataFrame:
    """Stream Parquet files from `input_dir`, with a soft limit of `batch_bytes` per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(input_dir)
    )


class StreamJob(ABC):
    """Base streaming job. Tables and the checkpoint are stored under `output_dir`, so a new instance can resume."""

    schema: StructType | str

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir

    @staticmethod
    def has_started(spark: SparkSession, output_dir: str) -> bool:
        """Return whether `output_dir` contains a checkpoint from a previous run."""
        return files.exists(spark, f"{output_dir}/{_CHECKPOINT}")

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    def start(
        self,
        stream_df: DataFrame,
        interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query on a stream that matches `schema`.

        With a trigger `interval` such as `"1 minute"`, the query keeps running. Otherwise it processes the available
        data and stops. `partitions` sets the number of state partitions and defaults to the session's shuffle
        partition count. It cannot change after the first start.
        """
        writer = self._writer(stream_df).option(
            "checkpointLocation", f"{self.output_dir}/{_CHECKPOINT}"
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        settings = (
            {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
        )
        # The query copies the session configuration at startup, so a temporary override is enough.
        with temporary_settings(self.spark, settings, _STREAM_DEFAULTS):
            return writer.start()

    def catch_up(self, input_dir: str, partitions: int | None = None) -> None:
        """Process the Parquet files added to `input_dir` since the last run, then stop."""
        self.start(
            file_stream(self.spark, input_dir, self.schema), partitions=partitions
        ).awaitTermination()
