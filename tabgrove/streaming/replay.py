"""Backfill an incremental job by replaying a feed's history in arrival order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import percentile_approx

from tabgrove.functions.numeric import first_match
from tabgrove.session import get_shuffle_partitions
from tabgrove.sources.scratch import create_scratch_folder
from tabgrove.streaming.job import StreamJob

DEFAULT_BATCHES = 3

_STATE_PARTITIONS_PER_SPLIT = 4


def split_by_arrival(
    df: DataFrame, arrival_col: Column, count: int = DEFAULT_BATCHES
) -> list[DataFrame]:
    """Split `df` into `count` batches of similar size, ordered by the numeric `arrival_col` with nulls first."""
    bounds = df.agg(
        percentile_approx(arrival_col, [i / count for i in range(1, count + 1)])
    ).first()[0] or [None]
    batch_no = first_match(
        [
            (arrival_col.isNull() | (arrival_col <= bound), i)
            for i, bound in enumerate(bounds)
        ]
    )
    return [df.filter(batch_no == i) for i in range(len(bounds))]


def replay(
    job: StreamJob, df: DataFrame, arrival_col: Column, count: int = DEFAULT_BATCHES
) -> DataFrame:
    """Replay `df` in batches, restarting the job from its checkpoint for each one, and return the job's result."""
    input_dir = create_scratch_folder(df.sparkSession, "inbox")
    # Spark never coalesces state partitions and each opens its own state store, so scale their number with the input.
    partitions = min(
        _STATE_PARTITIONS_PER_SPLIT * max(df.rdd.getNumPartitions(), 1),
        get_shuffle_partitions(job.spark),
    )
    for batch_df in split_by_arrival(df, arrival_col, count):
        batch_df.write.parquet(input_dir, mode="append")
        job.catch_up(input_dir, partitions)
    return job.result()
