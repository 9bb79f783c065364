"""Tests for keyed tables and the passenger and aggregate tables built on them, using synthetic records."""

from datetime import UTC, datetime
from types import SimpleNamespace

import pytest

from tabgrove.operators.relational import small_table
from tabgrove.plans.corrections import PassengerTable, TicketRates
from tabgrove.sources import keyed_table
from tabgrove.sources.journal import Journal
from tabgrove.sources.keyed_table import DELETED, KeyedTable
from tabgrove.sources.scratch import create_scratch_folder, get_checkpoint_dir
from tests.helpers import assert_rows, physical_plan

FIELDS = "passenger_id long, survived int, ticket string"


def records(spark, *rows):
    """Feed records from (record_id, day of recording, withdrawn, passenger_id, survived, ticket)."""
    feed_rows = [
        (record_id, day and datetime(2024, 3, day, tzinfo=UTC), *rest)
        for record_id, day, *rest in rows
    ]
    return small_table(
        spark,
        feed_rows,
        f"record_id long, recorded_at timestamp, withdrawn boolean, {FIELDS}",
    )


@pytest.fixture
def passengers(spark, tmp_path):
    table = PassengerTable(spark, f"{tmp_path}/passengers")
    table.start_from(
        small_table(spark, [(1, 1, "A"), (2, 0, "A"), (3, 1, "B")], FIELDS)
    )
    return table


@pytest.mark.parametrize("rewrite_share", [0, 1000])
def test_keyed_table_matches_dict_semantics_across_compactions(
    spark, tmp_path, monkeypatch, rewrite_share
):
    monkeypatch.setattr(keyed_table, "REWRITE_SHARE", rewrite_share)
    table, expected = KeyedTable(spark, str(tmp_path), ["key"], compact_after=3), {}
    for changes in (
        {1: "a", 2: "b", None: "c"},
        {1: None, None: "d"},
        {1: "e", 3: None},
        {None: None},
        {2: "f"},
    ):
        rows = [(key, value, value is None) for key, value in changes.items()]
        table.upsert(
            small_table(spark, rows, f"key int, value string, {DELETED} boolean")
        )
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert_rows(table.read(), expected.items())
    assert_rows(
        table.read(table.keys_of(small_table(spark, [(2,), (9,)], "key int"))),
        [(2, "f")],
    )
    assert_rows(table.read(version=2), [(2, "b"), (None, "d")])
    assert table.version() == 5 and [
        changes.count() for changes in table.changes_since(1)
    ] == [2, 2, 1, 1]


def test_journal_returns_latest_entry_at_any_length(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    assert journal.latest() is None
    for step in range(19):
        journal.append(step=step)
        assert journal.latest() == {"number": step, "step": step}
    assert [entry["step"] for entry in journal.matching()] == list(range(19))


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.create(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            spark.range(5, 50).filter("IF(id = 49, raise_error('stopped'), true)")
        )
    assert_rows(table.read(), [(0,), (1,)])
    with pytest.raises(FileExistsError):
        table.create(spark.range(1))


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1, 0)])
def test_merge_keeps_latest_record_regardless_of_batch_order(spark, passengers, order):
    batches = [
        records(
            spark,
            (11, 5, True, 1, 1, "A"),
            (12, 5, None, 2, None, None),
            (10, 2, True, 4, 0, "C"),
        ),
        records(
            spark,
            (20, 4, False, 1, 0, "Z"),
            (21, None, False, 2, 1, "Z"),
            (22, 2, False, 4, 1, "D"),
        ),
    ]
    for batch_index in order:
        passengers.merge(batches[batch_index])
    assert_rows(
        passengers.current(), [(2, None, None, 12), (3, 1, "B", None), (4, 1, "D", 22)]
    )
    assert all(changes.isEmpty() for changes in passengers.stored.changes_since(2))


def test_small_merge_does_not_read_snapshot(spark, tmp_path):
    table = PassengerTable(spark, str(tmp_path))
    table.stored.compact_after = 2
    table.start_from(
        spark.range(50_000).selectExpr(
            "id AS passenger_id", "0 AS survived", "md5(string(id)) AS ticket"
        )
    )
    snapshot_files = {
        path: path.read_bytes() for path in tmp_path.glob("snapshot-*/*.parquet")
    }
    # Zero out the snapshot files so that any attempt to read them fails.
    for path, content in snapshot_files.items():
        path.write_bytes(bytes(len(content)))
    for day in (1, 2, 3):
        table.merge(records(spark, (day, day, day == 3, day, 1, "A")))
    for path, content in snapshot_files.items():
        path.write_bytes(content)
    assert_rows(table.current().groupBy("survived").count(), [(0, 49_997), (1, 2)])


@pytest.mark.parametrize(
    ("count", "pushed"), [(3, "In(id"), (1000, "GreaterThanOrEqual(id")]
)
def test_key_filter_is_pushed_down_to_scan(spread_out, tmp_path, count, pushed):
    table = KeyedTable(spread_out, str(tmp_path), ["id"])
    table.create(spread_out.range(5000))
    matched_df = table.read(table.keys_of(spread_out.range(100, 100 + count)))
    assert pushed in physical_plan(matched_df)
    assert_rows(matched_df, [(key,) for key in range(100, 100 + count)])


def test_ticket_rates_refresh_applies_missed_changes(spark, passengers, tmp_path):
    TicketRates(passengers, f"{tmp_path}/tickets").refresh()
    passengers.merge(
        records(spark, (1, 1, False, 3, None, "A"), (2, 1, False, 4, None, "C"))
    )
    passengers.merge(records(spark, (3, 2, True, 2, 0, "A")))

    reopened_rates = TicketRates(passengers, f"{tmp_path}/tickets")
    for _ in range(2):
        reopened_rates.refresh()
        assert_rows(reopened_rates.current(), [("A", 2, 1, 1.0), ("C", 1, 0, None)])


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    assert create_scratch_folder(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/test-"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)
