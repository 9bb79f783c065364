"""Checkpoint the steps of a long job to shared storage, limiting disk usage to one step at a time."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from tabgrove.operators.lookup import Lookup
from tabgrove.sources.scratch import materialize, materialize_measured

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` and let Spark clean up the upstream shuffle files."""
    with _shuffle_cleanup(rows.sparkSession):
        checkpointed = materialize(rows.select("*"))
    return checkpointed.select("*")


def checkpoint_with_metrics(
    rows: DataFrame, *metrics: Column
) -> tuple[DataFrame, list]:
    """Like `checkpoint`, but also return aggregate metrics computed in the same pass."""
    with _shuffle_cleanup(rows.sparkSession):
        checkpointed, metric_values = materialize_measured(rows, *metrics)
    return checkpointed.select("*"), metric_values


def build_group_lookup(groups: DataFrame, keys: Sequence[str], size_col: str) -> Lookup:
    """Checkpoint one row per group as a lookup to join to its members, spreading skewed groups across tasks."""
    with _shuffle_cleanup(groups.sparkSession):
        return Lookup.of_groups(groups, keys, size_col)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup unless it is explicitly configured.

    Shuffle files upstream of a checkpoint are never read again, but by default they remain until garbage collection.
    """
    is_unset = spark.conf.get(_SHUFFLE_CLEANUP, None) is None
    if is_unset:
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP)
