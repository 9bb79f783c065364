"""Streaming aggregation of fold model votes into ensemble predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from tabgrove.functions.missing import present
from tabgrove.functions.numeric import exact_mean, exact_row_mean, threshold_predict
from tabgrove.operators.folds import DEFAULT_FOLDS, FOLD
from tabgrove.sources.keyed_table import KeyedTable
from tabgrove.sources.tables import ID, LABEL, VOTES_SCHEMA
from tabgrove.streaming.job import StreamJob
from tabgrove.streaming.repeats import deduplicate_stream


class VoteCombiner(StreamJob):
    """Upserts a passenger's prediction once every fold has voted, and updates it as new votes arrive.

    A fold's vote is the mean of its distinct probabilities. A passenger's aggregation state is one sum and count per
    fold, regardless of the number of votes. Partial results stay in the checkpoint until the last fold arrives.
    """

    schema = VOTES_SCHEMA

    def __init__(
        self, spark: SparkSession, output_dir: str, folds: int = DEFAULT_FOLDS
    ):
        super().__init__(spark, output_dir)
        self.folds = folds
        self.predictions = KeyedTable(spark, f"{output_dir}/predictions", [ID])

    def result(self) -> DataFrame:
        return self.predictions.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        fold_votes = {
            f"fold_{fold}": when(col(FOLD) == fold, col("p1"))
            for fold in range(1, self.folds + 1)
        }
        # Adding zero normalizes -0.0 to 0.0; the state store would otherwise treat them as distinct keys.
        votes_df = stream_df.select(
            ID, FOLD, (present(stream_df, "p1") + 0.0).alias("p1")
        )
        valid_df = votes_df.filter(
            col("p1").isNotNull() & col(FOLD).between(1, self.folds)
        )
        predictions_df = (
            deduplicate_stream(valid_df, votes_df.columns)
            .groupBy(ID)
            .agg(*(exact_mean(vote).alias(name) for name, vote in fold_votes.items()))
            .select(ID, exact_row_mean(*map(col, fold_votes)).alias("probability"))
            .filter("probability IS NOT NULL")
            .withColumn(LABEL, threshold_predict(col("probability")))
        )
        return predictions_df.writeStream.outputMode("update").foreachBatch(
            lambda df, _: self.predictions.upsert(df)
        )
