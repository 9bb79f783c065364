"""Tests for streaming jobs, including recovery from a crash after a batch is written but before it is committed."""

from datetime import timedelta
from itertools import permutations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, timestamp_seconds, unix_seconds
from pyspark.sql.streaming import DataStreamWriter

from tabgrove.forest import ForestSettings
from tabgrove.operators.ensemble import average_votes
from tabgrove.operators.relational import small_table
from tabgrove.plans.fitted_recipe import fit_model, publish_model
from tabgrove.queries import csv_files, feeds
from tabgrove.sources.tables import read_feed, read_table, read_train
from tabgrove.streaming import (
    DeliveryProfile,
    FeedCleaner,
    FeedProfile,
    FeedScorer,
    LineIngest,
    TicketRateTracker,
    VoteCombiner,
    repeats,
)
from tabgrove.streaming.replay import split_by_arrival, replay
from tests.helpers import assert_rows, connect_duckdb, to_pandas, collect_sorted_rows


@pytest.fixture
def run_with_a_crash(tmp_path, monkeypatch):
    """Run a job on a subset of rows, then on all rows; crash once after writing the second batch and restart."""
    crashed_batch_ids = []
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_crash(writer, write_batch):
        def write_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == 1 and not crashed_batch_ids:
                crashed_batch_ids.append(batch_id)
                raise RuntimeError("stopped")

        return original_foreach_batch(writer, write_and_crash)

    def run(create_job, df):
        input_dir = f"{tmp_path}/inbox"
        df.where(F.hash(*df.columns) > 0).write.parquet(input_dir)
        create_job(f"{tmp_path}/output").catch_up(input_dir)
        df.write.parquet(input_dir, mode="append")
        with pytest.raises(StreamingQueryException, match="stopped"):
            create_job(f"{tmp_path}/output").catch_up(input_dir)
        job = create_job(f"{tmp_path}/output")
        job.catch_up(input_dir)
        return job

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_crash)
    return run


@pytest.mark.parametrize(
    ("job_type", "table", "statement"),
    [
        pytest.param(
            FeedProfile, "passenger_feed", feeds.STREAM_NULL_PROFILE_SQL, id="profile"
        ),
        pytest.param(
            VoteCombiner, "fold_votes", feeds.STREAM_FOLD_ENSEMBLE_SQL, id="votes"
        ),
    ],
)
def test_state_recovers_after_crash(
    spark, awkward_tables, run_with_a_crash, job_type, table, statement
):
    job = run_with_a_crash(
        lambda folder: job_type(spark, folder), read_table(spark, awkward_tables, table)
    )
    assert_rows(
        job.result(), connect_duckdb(awkward_tables).sql(statement).to_arrow_table()
    )


@pytest.mark.parametrize(
    ("job_type", "statement"),
    [
        pytest.param(FeedCleaner, feeds.STREAM_CLEAN_FEED_SQL, id="cleaner"),
        pytest.param(TicketRateTracker, feeds.STREAM_TICKET_RATES_SQL, id="rates"),
    ],
)
def test_restart_does_not_reread_training_data(
    spark, awkward_tables, run_with_a_crash, job_type, statement
):
    train_df = read_train(spark, awkward_tables)
    train_dfs = iter([train_df, train_df.limit(0), None])
    job = run_with_a_crash(
        lambda folder: job_type(spark, folder, next(train_dfs)),
        read_feed(spark, awkward_tables),
    )
    assert_rows(
        job.result(), connect_duckdb(awkward_tables).sql(statement).to_arrow_table()
    )


def test_stream_scoring_is_exactly_once_and_matches_batch(
    spark, awkward_tables, run_with_a_crash, tmp_path
):
    model = fit_model(
        read_train(spark, awkward_tables), ForestSettings(trees=4, max_depth=3)
    )
    publish_model(spark, model, f"{tmp_path}/model")
    feed_df = read_feed(spark, awkward_tables)
    job = run_with_a_crash(
        lambda folder: FeedScorer(spark, folder, f"{tmp_path}/model"), feed_df
    )

    active_df = feed_df.where("withdrawn IS NOT TRUE").distinct()
    expected_df = model.transform(
        active_df.where("NOT pclass <=> 4").withColumn("age", F.expr("nullif(age, -1)"))
    )
    assert collect_sorted_rows(job.scores()) == collect_sorted_rows(
        expected_df.select(job.scores().columns)
    )
    assert_rows(
        job.quarantine().drop("age", "fare"),
        active_df.where("pclass = 4").drop("age", "fare"),
    )


def test_stream_score_feed_scores_valid_records(spark, small_tables):
    active_pdf = to_pandas(
        read_feed(spark, small_tables).where("withdrawn IS NOT TRUE").distinct()
    )
    scores_pdf = to_pandas(feeds.stream_score_feed(spark, small_tables)).merge(
        active_pdf, how="outer", validate="1:1"
    )
    assert len(scores_pdf) == len(active_pdf)
    assert (
        list(scores_pdf["is_scored"])
        == list(scores_pdf["pclass"] != 4)
        == list(scores_pdf["probability"].notna())
    )
    train_pdf = to_pandas(read_train(spark, small_tables))
    predicted = scores_pdf.groupby("sex")["probability"].mean()
    observed = train_pdf.groupby("sex")["survived"].mean()
    assert (
        predicted["female"] - predicted["male"]
        >= (observed["female"] - observed["male"]) / 2
    )


def test_line_ingest_matches_batch_read(spark, awkward_tables, tmp_path):
    for batch_df in split_by_arrival(
        read_table(spark, awkward_tables, "manifest_lines"), -col("line_no"), 2
    ):
        batch_df.write.parquet(f"{tmp_path}/inbox", mode="append")
        LineIngest(spark, f"{tmp_path}/output").catch_up(f"{tmp_path}/inbox")
    job = LineIngest(spark, f"{tmp_path}/output")
    job.catch_up(f"{tmp_path}/inbox")
    assert_rows(job.passengers(), csv_files.csv_scan(spark, awkward_tables))
    assert_rows(job.quarantine(), csv_files.csv_quarantine(spark, awkward_tables))


@pytest.mark.parametrize("hours", [0, 48])
def test_bounded_dedup_counts_each_record_once_after_crash(
    spark, awkward_tables, tmp_path, monkeypatch, hours
):
    deliveries_df = read_table(spark, awkward_tables, "feed_deliveries")
    original_apply = DeliveryProfile._apply

    def apply_and_crash(*args):
        original_apply(*args)
        raise RuntimeError("stopped")

    def run_job():
        job = DeliveryProfile(
            spark, f"{tmp_path}/output", timedelta(hours=hours), recover_every=1 + hours
        )
        job.catch_up(f"{tmp_path}/inbox")
        return job

    for batch_index, batch_df in enumerate(
        split_by_arrival(deliveries_df, unix_seconds("delivered_at"), 2)
    ):
        batch_df.write.parquet(f"{tmp_path}/inbox", mode="append")
        if batch_index == 1:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="stopped"
            ):
                patch.setattr(DeliveryProfile, "_apply", apply_and_crash)
                run_job()
        job = run_job()
    statement = feeds.STREAM_BOUNDED_DEDUP_SQL.replace("48 *", f"{hours} *")
    assert_rows(
        job.result(), connect_duckdb(awkward_tables).sql(statement).to_arrow_table()
    )
    late_df = deliveries_df.where(
        f"delivered_at > received_at + INTERVAL {hours} HOURS"
    )
    assert_rows(job.overdue().select("delivery_id"), late_df.select("delivery_id"))
    assert to_pandas(job.result())["recovered_records"].sum() > 10


def test_batches_skip_expired_ledger_records(
    spark, awkward_tables, tmp_path, monkeypatch
):
    template_df = read_table(spark, awkward_tables, "feed_deliveries").limit(1)
    job = DeliveryProfile(spark, f"{tmp_path}/output")
    read_ledger = DeliveryProfile._ledger_from
    ledgers = []

    def capture_ledger(*args):
        ledgers.append(read_ledger(*args))
        return ledgers[-1]

    monkeypatch.setattr(DeliveryProfile, "_ledger_from", capture_ledger)
    for day in range(1, 5):
        # Each daily batch contains the records for that day and the previous day.
        batch_df = template_df.withColumn(
            "record_id", explode(lit([day - 1, day]).cast("array<long>"))
        )
        epoch_seconds = {
            "received_at": col("record_id") * 86400,
            "delivered_at": lit(day * 86400),
        }
        job._apply(
            batch_df.withColumns(
                {name: timestamp_seconds(expr) for name, expr in epoch_seconds.items()}
            ),
            day,
        )
    assert [
        len({path.rpartition("/")[0] for path in ledger.inputFiles()})
        for ledger in ledgers
    ] == [0, 1, 1, 1]
    assert_rows(job.result().select("record_count", "delivery_count"), [(5, 8)])


def test_mean_vote_at_threshold_predicts_positive_in_any_order(spark, tmp_path):
    orderings = list(enumerate(permutations([0.1, 0.3, 0.5, 0.7, 0.9])))
    rows = [
        (index, fold, None, vote)
        for index, order in orderings
        for fold, vote in enumerate(order, 1)
    ]
    rows += [
        (-1 - index, fold, None, vote)
        for index, order in orderings
        for fold in range(1, 6)
        for vote in order
    ]
    votes_df = small_table(spark, rows, VoteCombiner.schema)
    streamed_df = replay(
        VoteCombiner(spark, str(tmp_path)), votes_df, col("fold"), count=1
    )
    assert collect_sorted_rows(streamed_df.drop("passenger_id")) == [(0.5, 1)] * 240
    assert (
        collect_sorted_rows(
            average_votes(votes_df, "passenger_id", "p1").drop("passenger_id")
        )
        == [(5, 0.5)] * 240
    )


def test_replay_sizes_state_partitions_from_input_and_preserves_session_config(
    spark, awkward_tables, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "500")
    original_conf = session.conf.getAll
    replay(
        FeedProfile(session, str(tmp_path)),
        read_feed(session, awkward_tables),
        col("record_id"),
        count=1,
    )
    assert len(list((tmp_path / "checkpoint/state/0").glob("[0-9]*"))) == 4
    assert session.conf.getAll == original_conf


def test_duplicates_are_dropped_before_shuffle(spark):
    df = spark.range(30_000, numPartitions=2).selectExpr(
        "IF(id % 3 = 0, 0, id) AS record_id"
    )
    deduplicated_df = repeats._deduplicate_within_batches(df, ["record_id"])
    assert (
        deduplicated_df.where("record_id = 0").count() < 10
        and deduplicated_df.distinct().count() == 20_001
    )


def test_split_by_arrival_assigns_each_row_to_one_batch(spark):
    batches = split_by_arrival(spark.range(30), F.expr("nullif(id, 29)"))
    assert [len(collect_sorted_rows(batch_df)) for batch_df in batches] == [11, 10, 9]
    assert [
        batch_df.count() for batch_df in split_by_arrival(spark.range(0), col("id"))
    ] == [0]
