"""Queries that run the incremental and streaming jobs by replaying their full input history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_seconds

from tabgrove.forest import ForestSettings
from tabgrove.plans.backtest import backtest
from tabgrove.plans.corrections import FamilyCodes, PassengerTable
from tabgrove.plans.fitted_recipe import fit_model, load_model, publish_model
from tabgrove.plans.training import retrain
from tabgrove.queries import shared_sql as sql
from tabgrove.queries.csv_files import CLASSIFIED_LINES
from tabgrove.queries.forests import REPORT_FOREST
from tabgrove.sources.scratch import create_scratch_folder
from tabgrove.sources.tables import ID, LABEL, read_feed, read_table, read_train
from tabgrove.streaming import (
    DeliveryProfile,
    FeedCleaner,
    FeedProfile,
    FeedScorer,
    LineIngest,
    StreamJob,
    TicketRateTracker,
    VoteCombiner,
)
from tabgrove.streaming.replay import split_by_arrival, replay

_LATEST = f"""{sql.PASSENGERS}, {sql.FEED_RECORDS},
latest AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY recorded_at DESC NULLS LAST, record_id DESC) = 1
)"""

_MERGED = f"""{_LATEST},
merged AS (
    SELECT * FROM train ANTI JOIN latest USING (passenger_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (recorded_at, received_at, withdrawn) FROM latest WHERE withdrawn IS NOT TRUE
)"""


def _read_feed_batches(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return split_by_arrival(read_feed(spark, tables_dir), unix_seconds("received_at"))


def _replay_feed(job: StreamJob, tables_dir: str) -> DataFrame:
    return replay(job, read_feed(job.spark, tables_dir), unix_seconds("received_at"))


def corrections_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Initialize the passenger table from train, upsert each feed batch and return the final snapshot."""
    passenger_table = PassengerTable(spark, create_scratch_folder(spark, "passengers"))
    passenger_table.start_from(read_train(spark, tables_dir))
    for batch_df in _read_feed_batches(spark, tables_dir):
        passenger_table.merge(batch_df)
    return passenger_table.current()


CORRECTIONS_UPSERT_SQL = f"WITH {_MERGED} SELECT * FROM merged"


def refresh_target_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Materialize the family target encodings from train and refresh them after each feed batch."""
    scratch_dir = create_scratch_folder(spark, "family-codes")
    passenger_table = PassengerTable(spark, f"{scratch_dir}/passengers")
    passenger_table.start_from(
        read_train(spark, tables_dir).select(ID, LABEL, "full_name")
    )
    encodings = FamilyCodes(passenger_table, f"{scratch_dir}/families")
    encodings.refresh()
    for batch_df in _read_feed_batches(spark, tables_dir):
        passenger_table.merge(batch_df)
        encodings.refresh()
    return encodings.current()


REFRESH_TARGET_CODES_SQL = f"""
WITH {_MERGED},
families AS (
    SELECT {sql.FAMILY_SPACED} AS family, count(*) AS labelled_rows, count(*) FILTER (survived = 1) AS positives,
        avg(survived) AS m, (SELECT avg(survived) FROM merged) AS p
    FROM merged WHERE survived IS NOT NULL GROUP BY 1
)
SELECT family, labelled_rows, positives, {sql.smoothed_rate("labelled_rows", "m", "p")} AS family_code FROM families
"""


def retrain_on_corrections(
    spark: SparkSession, tables_dir: str, settings: ForestSettings = REPORT_FOREST
) -> DataFrame:
    """Upsert the feed, retrain on the labelled passengers and score the unlabelled ones."""
    return retrain(
        corrections_upsert(spark, tables_dir),
        create_scratch_folder(spark, "retrained"),
        settings,
    )


def model_backtest(
    spark: SparkSession, tables_dir: str, settings: ForestSettings = REPORT_FOREST
) -> DataFrame:
    """Publish a model fitted on train and backtest it on new feed passengers, overall and by sex, class and day."""
    scratch_dir = create_scratch_folder(spark, "backtest")
    train_df = read_train(spark, tables_dir)
    publish_model(spark, fit_model(train_df, settings), f"{scratch_dir}/model")
    return backtest(
        load_model(spark, f"{scratch_dir}/model"),
        read_feed(spark, tables_dir),
        train_df,
        f"{scratch_dir}/report",
    )


def stream_manifest_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream raw lines into typed and quarantine tables, and return each file's line counts by status."""
    job = LineIngest(spark, create_scratch_folder(spark, "ingest"))
    return replay(job, read_table(spark, tables_dir, "manifest_lines"), col("line_no"))


STREAM_MANIFEST_INGEST_SQL = f"""
WITH {CLASSIFIED_LINES}
SELECT split, file_name, count(*) FILTER (status = 'accepted') AS accepted_lines,
    count(*) FILTER (status = 'rejected') AS rejected_lines, count(*) FILTER (status = 'skipped') AS skipped_lines,
    count(DISTINCT passenger_id) FILTER (status = 'accepted') AS distinct_passengers
FROM classified GROUP BY split, file_name
"""


def stream_clean_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the feed through imputers fitted on train, keeping the latest cleaned record for each passenger."""
    return _replay_feed(
        FeedCleaner(
            spark,
            create_scratch_folder(spark, "cleaned"),
            read_train(spark, tables_dir),
        ),
        tables_dir,
    )


STREAM_CLEAN_FEED_SQL = f"""
WITH {_LATEST},
together AS (
    SELECT * REPLACE (nullif(age, -1) AS age) FROM (
        SELECT 'train' AS split, * FROM train
        UNION ALL BY NAME SELECT 'feed' AS split, * FROM latest WHERE withdrawn IS NOT TRUE
    )
)
SELECT passenger_id, record_id, coalesce(age, {sql.AGE_MEDIAN}) AS age, coalesce(fare, {sql.FARE_MEDIAN}) AS fare,
    coalesce(embarked, {sql.mode_sql("embarked", "train")}) AS embarked, {sql.DECK} AS deck
FROM together QUALIFY split = 'feed'
"""


def stream_score_feed(
    spark: SparkSession, tables_dir: str, settings: ForestSettings = REPORT_FOREST
) -> DataFrame:
    """Publish a model fitted on train, then score the streaming feed, quarantining records it cannot encode."""
    scratch_dir = create_scratch_folder(spark, "scoring")
    publish_model(
        spark,
        fit_model(read_train(spark, tables_dir), settings),
        f"{scratch_dir}/model",
    )
    return _replay_feed(
        FeedScorer(spark, f"{scratch_dir}/output", f"{scratch_dir}/model"), tables_dir
    )


def stream_ticket_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain each ticket's frequency and survival rate as the feed inserts, reassigns and deletes passengers."""
    job = TicketRateTracker(
        spark,
        create_scratch_folder(spark, "ticket-rates"),
        read_train(spark, tables_dir),
    )
    return _replay_feed(job, tables_dir)


STREAM_TICKET_RATES_SQL = f"""
WITH {_MERGED}
SELECT ticket, count(*) AS ticket_frequency, count(survived) AS labelled_rows, avg(survived) AS outcome_rate
FROM merged WHERE ticket IS NOT NULL GROUP BY ticket
"""


def stream_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate the streaming feed into daily counts of records, missing values and late arrivals."""
    return _replay_feed(
        FeedProfile(spark, create_scratch_folder(spark, "feed-profile")), tables_dir
    )


STREAM_NULL_PROFILE_SQL = f"""
WITH {sql.FEED_RECORDS}
SELECT make_timestamp(epoch_us(recorded_at))::DATE AS recorded_on, count(*) AS record_count,
    count(*) - count(nullif(age, -1)) AS missing_age, count(*) - count(fare) AS missing_fare,
    count(*) - count(nullif(cabin, '')) AS missing_cabin, count(*) - count(nullif(embarked, '')) AS missing_embarked,
    count(*) FILTER (epoch_us(received_at) - epoch_us(recorded_at) > 3600000000) AS late_records
FROM records WHERE recorded_at IS NOT NULL GROUP BY 1
"""


def stream_bounded_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream feed deliveries into daily counts, deduplicating with 48 hours of state and recovering later arrivals."""
    job = DeliveryProfile(spark, create_scratch_folder(spark, "delivery-profile"))
    return replay(
        job,
        read_table(spark, tables_dir, "feed_deliveries", job.schema),
        unix_seconds("delivered_at"),
    )


STREAM_BOUNDED_DEDUP_SQL = """
WITH deliveries AS (
    SELECT *, epoch_us(delivered_at) - epoch_us(received_at) > 48 * 3600000000 AS is_overdue,
        row_number() OVER in_order = 1 AS is_first,
        first(make_timestamp(epoch_us(recorded_at))::DATE) OVER in_order AS recorded_on
    FROM feed_deliveries WINDOW in_order AS (PARTITION BY record_id, received_at ORDER BY delivered_at, delivery_id)
)
SELECT recorded_on, count(*) FILTER (is_first) AS record_count,
    count(*) FILTER (is_first AND (age IS NULL OR isnan(age) OR age = -1)) AS missing_age,
    count(*) FILTER (is_first AND (fare IS NULL OR isnan(fare))) AS missing_fare,
    count(*) FILTER (is_first AND coalesce(cabin, '') = '') AS missing_cabin,
    count(*) FILTER (is_first AND coalesce(embarked, '') = '') AS missing_embarked,
    count(*) FILTER (is_first AND epoch_us(received_at) - epoch_us(recorded_at) > 3600000000) AS late_records,
    count(*) AS delivery_count, count(*) FILTER (is_overdue) AS overdue_deliveries,
    count(*) FILTER (is_first AND is_overdue) AS recovered_records
FROM deliveries GROUP BY recorded_on
"""


def stream_fold_ensemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream out-of-order fold predictions and emit each passenger's average once all five have arrived."""
    job = VoteCombiner(spark, create_scratch_folder(spark, "votes"))
    return replay(
        job, read_table(spark, tables_dir, "fold_votes"), F.hash(ID, "fold", "p1")
    )


STREAM_FOLD_ENSEMBLE_SQL = f"""
WITH {sql.FOLD_VOTES}
SELECT passenger_id, {sql.exact_mean("vote")} AS probability, (probability >= 0.5)::INT AS survived
FROM votes WHERE fold BETWEEN 1 AND 5 GROUP BY passenger_id HAVING count(vote) = 5
"""
