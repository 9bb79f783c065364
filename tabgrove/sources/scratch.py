"""Materialize intermediate results to shared storage so that they survive executor loss."""

import json
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession

from tabgrove.sources import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, initializing it if needed. Only local sessions may leave it unconfigured."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tabgrove-"))
    return configured_dir or sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty, uniquely named folder under the checkpoint directory."""
    path = f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    files.make_folder(spark, path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage, truncating its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet, which is slower to write than a checkpoint but speeds up repeated partial scans."""
    path = f"{create_scratch_folder(df.sparkSession, 'table')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_measured(df: DataFrame, *metrics: Column) -> tuple[DataFrame, list]:
    """Materialize `df` and return it with the JSON-decoded values of aggregate `metrics` computed in the same pass."""
    observation_name = f"measures_{uuid.uuid4().hex}"
    observed_df = df.observe(
        observation_name,
        *(metric.alias(f"measure_{i}") for i, metric in enumerate(metrics)),
    )
    materialized_df = materialize(observed_df)
    # `Observation` would be simpler, but in Spark 4.1 it makes the session unserializable, which breaks MLlib models.
    metrics_row = (
        observed_df._jdf.queryExecution().observedMetrics().apply(observation_name)
    )
    return materialized_df, list(json.loads(metrics_row.json()).values())
