"""Test the staged jobs that process a data directory and the CLI that runs them."""

import csv
import gzip
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tabgrove import cli
from tabgrove.errors import MissingColumnsError, UnseenCategoryWarning
from tabgrove.forest import ForestSettings
from tabgrove.functions.columns import columns
from tabgrove.operators.relational import rows_of_split
from tabgrove.plans import staged
from tabgrove.plans.cleaning import clean_passengers
from tabgrove.plans.combined_recipe import FeatureMatrix
from tabgrove.plans.fitted_recipe import fit_model
from tabgrove.plans.training import cross_validate_forests
from tabgrove.queries import csv_files, feeds
from tabgrove.session import run_concurrently
from tabgrove.sources import csv_tables
from tabgrove.sources.tables import CSV_HEADERS, read_feed, read_passengers
from tabgrove.stages import MatrixEncoder
from tabgrove.streaming import FeedScorer
from tests.helpers import assert_rows, read_csv_folder, connect_duckdb, physical_plan


class InjectedFailure(Exception):
    pass


@pytest.fixture
def data_dir(tmp_path, small_tables) -> Path:
    """Create a data directory with the small train and test tables as raw CSV files with CRLF line endings."""
    (tmp_path / "raw").mkdir()
    for split in ("train", "test"):
        table = pq.read_table(f"{small_tables}/passengers_{split}.parquet")
        with (tmp_path / "raw" / f"{split}.csv").open(
            "w", newline="", encoding="utf-8"
        ) as file:
            header = map(CSV_HEADERS.get, table.column_names)
            csv.writer(file).writerows([header, *map(dict.values, table.to_pylist())])
    return tmp_path


@pytest.fixture(scope="module")
def wide_matrix(spark) -> FeatureMatrix:
    """Build a single-partition matrix of 600 train and 300 test rows with 39 synthetic titles containing newlines."""
    df = spark.range(900, numPartitions=1).selectExpr(
        "IF(id < 600, 'train', 'test') AS split",
        "id AS passenger_id",
        "IF(id < 600, int(id % 2), NULL) AS survived",
        "concat('Jr,', chr(10), id % 39) AS title",
    )
    model = MatrixEncoder(one_hot=["title"]).fit(rows_of_split(df, "train"))
    return FeatureMatrix(model.transform(df), model)


def assert_matrix_round_trip(matrix: FeatureMatrix, output_dir: Path) -> None:
    expected_df = matrix.model.expand(
        matrix.rows, keep=["split", "passenger_id", "survived"]
    )
    assert_rows(
        staged.read_matrices(matrix.rows.sparkSession, str(output_dir)), expected_df
    )


def append_line(path: Path, line: str) -> None:
    with path.open("a") as file:
        file.write(line + "\n")


def test_stages_resume_after_failure_and_rerun_only_when_stale(
    spark, data_dir, monkeypatch
):
    def fail_after_partial_write(matrix, output_dir):
        staged.write_csv(
            matrix.rows.select("passenger_id"), f"{output_dir}/{staged.X_TRAIN}"
        )
        raise InjectedFailure

    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(staged, "write_matrices", fail_after_partial_write)
        staged.run_stages(spark, str(data_dir))

    with pytest.warns(UnseenCategoryWarning):
        assert staged.run_stages(spark, str(data_dir)) == ["features"]
    assert staged.run_stages(spark, str(data_dir)) == []

    header, train_records = read_csv_folder(data_dir / staged.X_TRAIN)
    assert header[:5] == ["passenger_id", "pclass", "age", "fare", "sex_female"]
    assert "title_Mrs/Ms/Miss" in header and "survived" not in header
    assert read_csv_folder(data_dir / staged.X_TEST)[0] == header
    label_header, labels = read_csv_folder(data_dir / staged.Y_TRAIN)
    assert label_header == ["passenger_id", "survived"]
    assert sorted(record[0] for record in labels) == sorted(
        record[0] for record in train_records
    )

    # Both records are synthetic; the second is intentionally truncated.
    append_line(
        data_dir / "raw/train.csv",
        '900001,1,1,"New, Mr. Comer",male,30,0,0,T,9,,S\n900002,1,1,"Cut',
    )
    assert staged.run_stages(spark, str(data_dir)) == ["clean", "features"]
    assert len(read_csv_folder(data_dir / staged.X_TRAIN)[1]) == len(train_records) + 1
    quarantined = [
        read_csv_folder(data_dir / staged.QUARANTINE / split)[1]
        for split in ("train", "test")
    ]
    assert quarantined == [
        [["train", "train.csv", "open_quote", '900002,1,1,"Cut']],
        [],
    ]

    next((data_dir / staged.TEST_CLEAN).glob("*.csv")).write_text("passenger_id\n")
    assert staged.run_stages(spark, str(data_dir), ["clean"]) == ["clean"]


def test_feature_stage_rejects_incomplete_cleaning_output(spark, data_dir, monkeypatch):
    def fail_after_partial_write(df, combined_path, split_paths):
        staged.write_csv(df.filter("split = 'train'"), combined_path)
        raise InjectedFailure

    monkeypatch.setattr(staged, "write_split_csv", fail_after_partial_write)
    with pytest.raises(InjectedFailure):
        staged.run_stages(spark, str(data_dir), ["clean"])
    with pytest.raises(RuntimeError, match="cleaning stage"):
        staged.run_stages(spark, str(data_dir), ["features"])


def test_feature_stage_fails_on_unseen_pclass_in_test_split(spark, data_dir):
    # Add a synthetic passenger.
    append_line(
        data_dir / "raw/test.csv", '900001,4,"New, Mr. Comer",male,30,0,0,T,9,,S'
    )
    with pytest.raises(Exception, match="Unseen value in column pclass: 4"):
        staged.run_stages(spark, str(data_dir))
    assert not (data_dir / "processed").exists()


def test_write_csv_limits_records_per_file_for_wide_output(spark, tmp_path):
    wide_df = spark.range(50_000, numPartitions=1).selectExpr(
        "id", *(f"0 AS c{i}" for i in range(99))
    )
    csv_tables.write_csv(wide_df, f"{tmp_path}/wide")
    record_counts = [
        len(path.read_text().splitlines()) - 1
        for path in (tmp_path / "wide").glob("*.csv")
    ]
    assert sorted(record_counts) == [10_000, 40_000]
    assert (
        csv_tables.read_csv_text(spark, f"{tmp_path}/wide")
        .select("id")
        .distinct()
        .count()
        == 50_000
    )


def test_wide_matrix_round_trips_through_size_limited_files(
    wide_matrix, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_tables, "FIELDS_PER_FILE", 4000)
    staged.write_matrices(wide_matrix, str(tmp_path))
    assert [
        len(list((tmp_path / name).glob("*.csv")))
        for name in staged.STAGE_OUTPUTS["features"]
    ] == [6, 3, 1]
    assert_matrix_round_trip(wide_matrix, tmp_path)


def test_large_matrix_is_compressed_losslessly(
    spark, wide_matrix, tmp_path, monkeypatch
):
    staged.write_matrices(wide_matrix, f"{tmp_path}/small")
    monkeypatch.setattr(staged, "MAX_PLAIN_FIELDS", 900 * 40 - 1)
    staged.write_matrices(wide_matrix, f"{tmp_path}/large")
    for name in (staged.X_TRAIN, staged.X_TEST):
        (csv_path,), (gzip_path,) = tmp_path.glob(f"small/{name}/*.csv"), tmp_path.glob(
            f"large/{name}/*.csv.gz"
        )
        assert gzip.decompress(gzip_path.read_bytes()) == csv_path.read_bytes()
        assert 20 * gzip_path.stat().st_size < csv_path.stat().st_size
    assert_matrix_round_trip(wide_matrix, tmp_path / "large")


def test_compressed_csv_read_is_spread_across_partitions(spark, tmp_path):
    # Pack read partitions to capacity, as happens for a large output. Each partition fits two small files.
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.files.maxPartitionBytes", "8m")
    wide_df = session.range(50_000, numPartitions=1).selectExpr(
        "id", *(f"0 AS c{i}" for i in range(99))
    )
    csv_tables.write_csv(wide_df, f"{tmp_path}/wide", compression="gzip")
    loaded_df = csv_tables.read_csv_text(session, f"{tmp_path}/wide")
    partition_counts_df = (
        loaded_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert_rows(partition_counts_df.select("count"), [(10_000,), (20_000,), (20_000,)])
    assert_rows(loaded_df.selectExpr("bigint(id)"), wide_df.select("id"))


@pytest.mark.parametrize(("limit", "broadcast"), [("10m", ["survived"]), ("2k", [])])
def test_compressed_matrix_is_never_broadcast(
    spark, wide_matrix, tmp_path, monkeypatch, limit, broadcast
):
    monkeypatch.setattr(staged, "MAX_PLAIN_FIELDS", 0)
    staged.write_matrices(wide_matrix, str(tmp_path))
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    loaded_df = staged.read_matrices(session, str(tmp_path))
    selected_cols = columns(loaded_df.columns[:4])
    plan = physical_plan(loaded_df.select(selected_cols))
    assert (
        re.findall(
            r"BroadcastExchange.*?FileScan csv \[passenger_id#\d+,(\w+)",
            plan,
            re.DOTALL,
        )
        == broadcast
    )
    expected_df = wide_matrix.model.expand(
        wide_matrix.rows, keep=["split", "passenger_id", "survived"]
    )
    assert_rows(loaded_df.select(selected_cols), expected_df.select(selected_cols))


def test_data_directory_must_exist(spark, tmp_path, monkeypatch):
    monkeypatch.delenv("DATA_DIR", raising=False)
    with pytest.raises(ValueError, match="DATA_DIR"):
        staged.run_stages(spark)
    with pytest.raises(FileNotFoundError, match="does not exist"):
        staged.run_stages(spark, f"{tmp_path}/absent")
    monkeypatch.setenv("DATA_DIR", str(tmp_path))
    with pytest.raises(FileNotFoundError, match="raw/train"):
        staged.run_stages(spark)
    with pytest.raises(SystemExit):
        cli.main(["--data-dir", f"{tmp_path}/absent", "clean"])


def test_cleaning_error_lists_missing_columns(spark, small_tables):
    with pytest.raises(MissingColumnsError, match="sex, fare"):
        clean_passengers(read_passengers(spark, small_tables).drop("fare", "sex"))


def test_cli_produces_predictions_from_raw_files(spark, data_dir, monkeypatch):
    monkeypatch.setenv("DATA_DIR", str(data_dir))
    for command in (
        ["clean"],
        ["predict", "--trees", "10"],
        ["fit", "--trees", "10"],
        ["score"],
    ):
        cli.main(command)

    test_ids = {
        record[0] for record in read_csv_folder(data_dir / staged.TEST_CLEAN)[1]
    }
    ensemble_preds, single_model_preds = (
        dict(read_csv_folder(data_dir / "output" / name)[1])
        for name in ("submission", "scored")
    )
    assert set(ensemble_preds) == set(single_model_preds) == test_ids

    raw_df = staged.read_raw(spark, str(data_dir))
    settings = ForestSettings(trees=10)
    train_df, test_df = (
        rows_of_split(raw_df, split).drop("split") for split in ("train", "test")
    )
    expected_dfs = run_concurrently(
        spark,
        lambda: cross_validate_forests(train_df, test_df, f"{data_dir}/again", settings)
        .predictions()
        .drop("probability"),
        lambda: fit_model(train_df, settings)
        .transform(test_df)
        .select("passenger_id", "prediction"),
    )
    for actual, expected_df in zip((ensemble_preds, single_model_preds), expected_dfs):
        assert actual == {
            str(key): str(prediction) for key, prediction in expected_df.collect()
        }
        assert set(actual.values()) == {"0", "1"}
    assert len(read_csv_folder(data_dir / "output/fold_metrics")[1]) == 5
    assert len(read_csv_folder(data_dir / "output/mean_roc")[1]) == 100
    assert "importance_rank" in read_csv_folder(data_dir / "output/importances")[0]


def test_cli_upserts_corrections_retrains_and_scores_stream(
    spark, awkward_tables, tmp_path
):
    read_feed(spark, awkward_tables).write.parquet(f"{tmp_path}/inbox")
    for command in (
        ["correct", f"{tmp_path}/inbox"],
        ["retrain", "--trees", "3"],
        ["stream", "score", f"{tmp_path}/inbox"],
    ):
        cli.main(
            ["--data-dir", str(tmp_path), "--tables-dir", awkward_tables, *command]
        )

    conn = connect_duckdb(awkward_tables)
    unlabelled_ids = conn.sql(
        f"SELECT passenger_id FROM ({feeds.CORRECTIONS_UPSERT_SQL}) WHERE survived IS NULL"
    ).fetchall()
    assert sorted(
        (int(key),) for key, _ in read_csv_folder(tmp_path / "predictions")[1]
    ) == sorted(unlabelled_ids)
    expected_ids = conn.sql(
        "SELECT DISTINCT record_id FROM passenger_feed WHERE withdrawn IS NOT TRUE"
    ).fetchall()
    scorer = FeedScorer(spark, f"{tmp_path}/streams/score", f"{tmp_path}/model")
    assert_rows(scorer.result().select("record_id"), expected_ids)


def test_ensemble_command_and_report_write_same_predictions(
    spark, awkward_tables, tmp_path
):
    cli.main(
        [
            "--data-dir",
            str(tmp_path),
            "ensemble",
            f"{awkward_tables}/fold_votes.parquet",
        ]
    )
    cli.main(
        [
            "--data-dir",
            str(tmp_path),
            "--tables-dir",
            awkward_tables,
            "report",
            "prediction_csv_sink",
        ]
    )
    header, records = read_csv_folder(tmp_path / "output/ensemble")
    assert header == ["PassengerId", "Survived"] and ["21", "1"] in records
    assert sorted(
        read_csv_folder(tmp_path / "reports/prediction_csv_sink")[1]
    ) == sorted(records)


def test_header_order_mismatch_is_logged(spark, tmp_path, caplog):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw/test.csv").write_text(
        "PassengerId,Pclass,Sex,Name,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked\n"
    )
    assert staged.read_raw(spark, str(tmp_path), ["test"]).isEmpty()
    assert "1 raw headers differ" in caplog.text


def test_load_command_maps_columns_by_header_name(spark, tmp_path):
    # The passengers and malformed records are synthetic.
    (tmp_path / "raw/train").mkdir(parents=True)
    lines = [
        "",
        "Fare,Name,Survived,PassengerId,Age",
        '512,"Two\nLines, Mr. A",1,1,30',
        '9,"Cut',
        "9,B,2,2,30",
    ]
    (tmp_path / "raw/train/a.csv").write_text("\n".join(lines))
    (tmp_path / "raw/test.csv").write_text(
        f"{','.join(reversed(CSV_HEADERS.values()))}\nS,,5,T,0,0,7,male,C,3,x,3"
    )
    for _ in range(2):
        cli.main(["--data-dir", str(tmp_path), "load"])

    loaded_df = read_passengers(spark, f"{tmp_path}/tables").select(
        "split", "survived", "full_name", "age", "fare", "sex"
    )
    assert_rows(
        loaded_df,
        [
            ("train", 1, "Two\nLines, Mr. A", 30, 512, None),
            ("test", None, "C", 7, 5, "male"),
        ],
    )
    quarantined = sorted(read_csv_folder(tmp_path / "tables/quarantine")[1])
    assert quarantined == [
        ["train", "a.csv", "bad_label", "9,B,2,2,30"],
        ["train", "a.csv", "open_quote", '9,"Cut'],
    ]
    missing_cols = ["Cabin", "Embarked", "Parch", "Pclass", "Sex", "SibSp", "Ticket"]
    assert sorted(read_csv_folder(tmp_path / "tables/missing_columns")[1]) == [
        ["train", "a.csv", name] for name in missing_cols
    ]


def test_cleaning_preserves_valid_records_and_values(spark, awkward_tables):
    non_imputed_cols = [
        "split",
        "passenger_id",
        "survived",
        "pclass",
        "full_name",
        "sex",
        "sibsp",
        "parch",
        "ticket",
    ]
    cleaned_df = csv_files.prepare_job(spark, awkward_tables)
    assert_rows(
        cleaned_df.select(non_imputed_cols),
        csv_files.csv_scan(spark, awkward_tables).select(non_imputed_cols),
    )
    assert_rows(
        cleaned_df.filter("split = 'holdout'").select("full_name", "embarked"),
        [("Two\nLines, Mr. B", "S\r")],
    )


@pytest.mark.parametrize(("options", "trees"), [([], 1750), (["--trees", "3"], 3)])
def test_report_command_respects_trees_option(
    spark, tmp_path, monkeypatch, options, trees
):
    def count_trees(session, tables_dir, settings=None):
        """Return one row per tree."""
        return session.range(settings.trees)

    monkeypatch.setattr(cli, "all_queries", lambda: {"count_trees": count_trees})
    cli.main(["--data-dir", str(tmp_path), "report", "count_trees", *options])
    assert len(read_csv_folder(tmp_path / "reports/count_trees")[1]) == trees
