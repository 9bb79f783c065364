"""Streaming jobs for the passenger feed, which contains late, duplicate and out-of-order records."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit, unix_micros, when
from pyspark.sql.streaming import DataStreamWriter

from tabgrove.functions.dates import utc_date
from tabgrove.functions.missing import present
from tabgrove.plans.cleaning import deck_stage, fit_imputers
from tabgrove.plans.corrections import PassengerTable, TicketRates
from tabgrove.plans.fitted_recipe import load_model
from tabgrove.session import run_concurrently
from tabgrove.sources import files
from tabgrove.sources.journal import Journal
from tabgrove.sources.keyed_table import KeyedTable
from tabgrove.sources.scratch import materialize
from tabgrove.sources.tables import MISSING_AGE_SENTINEL, FEED_SCHEMA, ID
from tabgrove.streaming.job import StreamJob
from tabgrove.streaming.repeats import deduplicate_stream

# A record is late if `received_at` is more than this many seconds after `recorded_at`.
LATE_AFTER_SECONDS = 3600


def build_quality_flags(df: DataFrame) -> dict[str, Column]:
    """Return the missing-value and late-arrival flags that the daily profiles count."""
    sentinels = {
        "age": (MISSING_AGE_SENTINEL,),
        "fare": (),
        "cabin": ("",),
        "embarked": ("",),
    }
    flags = {
        f"missing_{name}": present(df, name, *values).isNull()
        for name, values in sentinels.items()
    }
    is_late = (
        unix_micros("received_at") - unix_micros("recorded_at")
        > LATE_AFTER_SECONDS * 10**6
    )
    return flags | {"late_records": is_late}


class FeedCleaner(StreamJob):
    """Maintains the latest row for each passenger in the feed, imputing missing values with statistics from `train`.

    The imputers are fitted once and saved with the table, so a restart reuses them and does not need `train`.
    """

    schema = FEED_SCHEMA
    _FIELDS = ("age", "fare", "embarked", "deck")

    def __init__(
        self, spark: SparkSession, output_dir: str, train: DataFrame | None = None
    ):
        super().__init__(spark, output_dir)
        journal = Journal(spark, f"{output_dir}/cleaner")
        if latest_entry := journal.latest():
            self.cleaner = PipelineModel.load(journal.path(latest_entry["name"]))
        elif train is None:
            raise FileNotFoundError(
                f"{output_dir} holds no statistics, so the job needs train rows"
            )
        else:
            self.cleaner = PipelineModel(
                [*fit_imputers(train, MISSING_AGE_SENTINEL).stages, deck_stage()]
            )
            model_name = journal.new_name("stages")
            self.cleaner.save(journal.path(model_name))
            journal.append(name=model_name)
        self.passengers = PassengerTable(spark, f"{output_dir}/passengers")
        if train is not None:
            self.passengers.start_from(
                deck_stage().transform(train.limit(0)).select(ID, *self._FIELDS)
            )

    def result(self) -> DataFrame:
        return self.passengers.current().select(ID, "record_id", *self._FIELDS)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(
            lambda df, _: self.passengers.merge(self.cleaner.transform(df))
        )


class TicketRateTracker(StreamJob):
    """Maintains each ticket's frequency and outcome rate, initialized from the passengers in `train`.

    A restart does not need `train`.
    """

    schema = FEED_SCHEMA

    def __init__(
        self, spark: SparkSession, output_dir: str, train: DataFrame | None = None
    ):
        super().__init__(spark, output_dir)
        self.passengers = PassengerTable(spark, f"{output_dir}/passengers")
        if train is not None:
            self.passengers.start_from(train.select(ID, "survived", "ticket"))
        self.rates = TicketRates(self.passengers, f"{output_dir}/tickets")
        self.rates.refresh()

    def result(self) -> DataFrame:
        return self.rates.current()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._apply)

    def _apply(self, batch_df: DataFrame, _batch_no: int) -> None:
        self.passengers.merge(batch_df)
        self.rates.refresh()


class FeedProfile(StreamJob):
    """Counts distinct records, missing values and late arrivals per UTC recording date.

    Records may arrive in any order, so every ID is retained in state. See `DeliveryProfile` for bounded state.
    """

    schema = FEED_SCHEMA

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.days = KeyedTable(spark, f"{output_dir}/days", ["recorded_on"])

    def result(self) -> DataFrame:
        return self.days.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        flags = build_quality_flags(stream_df)
        recorded_on = utc_date(col("recorded_at"))
        flagged_df = stream_df.filter("recorded_at IS NOT NULL").withColumns(
            {"recorded_on": recorded_on, **flags}
        )
        counts_df = (
            deduplicate_stream(
                flagged_df.select("record_id", "recorded_on", *flags), ["record_id"]
            )
            .groupBy("recorded_on")
            .agg(
                count("*").alias("record_count"),
                *(count_if(name).alias(name) for name in flags),
            )
        )
        return counts_df.writeStream.outputMode("update").foreachBatch(
            lambda df, _: self.days.upsert(df)
        )


class FeedScorer(StreamJob):
    """Scores each non-withdrawn record once, using the model published in `model_dir`.

    Records with a class unseen during training cannot be scored and are quarantined instead.
    """

    schema = FEED_SCHEMA
    _SCORES = (
        "record_id bigint, passenger_id bigint, probability double, prediction int"
    )

    def __init__(self, spark: SparkSession, output_dir: str, model_dir: str):
        super().__init__(spark, output_dir)
        self.model = load_model(spark, model_dir)
        for table in ("scores", "quarantine"):
            files.make_folder(spark, f"{output_dir}/{table}")

    def scores(self) -> DataFrame:
        return (
            self.spark.read.schema(self._SCORES)
            .parquet(f"{self.output_dir}/scores")
            .drop("batch_no")
        )

    def quarantine(self) -> DataFrame:
        return (
            self.spark.read.schema(FEED_SCHEMA)
            .parquet(f"{self.output_dir}/quarantine")
            .drop("batch_no")
        )

    def result(self) -> DataFrame:
        """Return all processed records with an `is_scored` flag, plus the probability and prediction if scored."""
        scored_df = self.scores().select(
            "record_id", ID, lit(True).alias("is_scored"), "probability", "prediction"
        )
        quarantined_df = self.quarantine().select(
            "record_id", ID, lit(False).alias("is_scored")
        )
        return scored_df.unionByName(quarantined_df, allowMissingColumns=True)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        deduplicated_df = deduplicate_stream(
            stream_df.filter("withdrawn IS NOT TRUE"), ["record_id"]
        )
        return deduplicated_df.writeStream.foreachBatch(self._score)

    def _score(self, batch_df: DataFrame, batch_no: int) -> None:
        scored_df = self.model.score_records(materialize(batch_df))
        quarantined = when(isnull("probability"), col("record")).alias("set_aside")
        output_df = materialize(
            scored_df.select(
                "record.record_id",
                f"record.{ID}",
                "probability",
                "prediction",
                quarantined,
            )
        )

        def write_batch(df: DataFrame, table: str) -> None:
            # A batch replayed after a restart goes to the same partition directory, so the write is idempotent.
            df.write.parquet(
                files.prepare_output_path(
                    self.spark, f"{self.output_dir}/{table}/batch_no={batch_no}"
                )
            )

        run_concurrently(
            self.spark,
            lambda: write_batch(
                output_df.filter("set_aside IS NULL").drop("set_aside"), "scores"
            ),
            lambda: write_batch(
                output_df.filter("set_aside IS NOT NULL").select("set_aside.*"),
                "quarantine",
            ),
        )
