"""Command-line interface. Each subcommand runs one job against a data directory."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import timedelta
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from tabgrove import __version__, streaming
from tabgrove.forest import ForestSettings
from tabgrove.operators.relational import SPLIT, TEST, TRAIN, rows_of_split
from tabgrove.plans import staged, training, tuning
from tabgrove.plans.backtest import backtest
from tabgrove.plans.corrections import FamilyCodes, PassengerTable
from tabgrove.plans.fitted_recipe import fit_model, load_model, publish_model
from tabgrove.queries.catalog import all_queries
from tabgrove.session import build_session
from tabgrove.sources.csv_tables import write_csv, write_submission
from tabgrove.streaming.deliveries import DEFAULT_MAX_DELAY

STREAM_JOBS = {
    "ingest": streaming.LineIngest,
    "clean": streaming.FeedCleaner,
    "score": streaming.FeedScorer,
    "tickets": streaming.TicketRateTracker,
    "profile": streaming.FeedProfile,
    "deliveries": streaming.DeliveryProfile,
    "votes": streaming.VoteCombiner,
}


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    staged.ingest_lines_by_header(
        staged.raw_lines(spark, options.data_dir), options.data_dir
    )


def _run_stages(spark: SparkSession, options: argparse.Namespace) -> None:
    staged.run_stages(
        spark, options.data_dir, options.stages, options.tables_dir, options.force
    )


def _read(
    spark: SparkSession, options: argparse.Namespace, *splits: str
) -> list[DataFrame]:
    passengers = staged.read_input(spark, options.data_dir, options.tables_dir, splits)
    return [rows_of_split(passengers, split).drop(SPLIT) for split in splits]


def _predict(spark: SparkSession, options: argparse.Namespace) -> None:
    train, test = _read(spark, options, TRAIN, TEST)
    output_dir = f"{options.data_dir}/output"
    result = training.train_and_predict(
        train, test, output_dir, ForestSettings(trees=options.trees)
    )
    training.write_reports(result, output_dir)


def _fit(spark: SparkSession, options: argparse.Namespace) -> None:
    (train,) = _read(spark, options, TRAIN)
    publish_model(
        spark,
        fit_model(train, ForestSettings(trees=options.trees)),
        f"{options.data_dir}/model",
    )


def _tune(spark: SparkSession, options: argparse.Namespace) -> None:
    (train,) = _read(spark, options, TRAIN)
    candidates = list(product(options.depths, options.leaf_rows))
    report = tuning.tune_forest(
        train,
        f"{options.data_dir}/model",
        ForestSettings(trees=options.trees),
        candidates,
    )
    write_csv(report, f"{options.data_dir}/output/tuning")


def _backtest(spark: SparkSession, options: argparse.Namespace) -> None:
    model = load_model(spark, f"{options.data_dir}/model")
    records = spark.read.parquet(options.records)
    backtest(
        model,
        records,
        *_read(spark, options, TRAIN),
        f"{options.data_dir}/output/backtest",
    )


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    model = load_model(spark, f"{options.data_dir}/model")
    (test,) = _read(spark, options, TEST)
    write_submission(
        model.transform(test), f"{options.data_dir}/output/scored", "prediction"
    )


def _ensemble(spark: SparkSession, options: argparse.Namespace) -> None:
    training.predict_from_votes(
        spark.read.parquet(options.votes), f"{options.data_dir}/output/ensemble"
    )


def _open_passenger_table(
    spark: SparkSession, options: argparse.Namespace
) -> PassengerTable:
    passengers = PassengerTable(spark, f"{options.data_dir}/current/passengers")
    if not passengers.stored.exists():
        passengers.start_from(*_read(spark, options, TRAIN))
    return passengers


def _apply_corrections(spark: SparkSession, options: argparse.Namespace) -> None:
    passengers = _open_passenger_table(spark, options)
    passengers.merge(spark.read.parquet(options.records))
    FamilyCodes(passengers, f"{options.data_dir}/current/families").refresh()


def _retrain(spark: SparkSession, options: argparse.Namespace) -> None:
    passengers = _open_passenger_table(spark, options).current()
    training.retrain(passengers, options.data_dir, ForestSettings(trees=options.trees))


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    job_type = STREAM_JOBS[options.job]
    output_dir = f"{options.data_dir}/streams/{options.job}"
    match options.job:
        case "clean" | "tickets" if not job_type.has_started(spark, output_dir):
            job = job_type(spark, output_dir, *_read(spark, options, TRAIN))
        case "score":
            job = job_type(spark, output_dir, f"{options.data_dir}/model")
        case "deliveries":
            job = job_type(spark, output_dir, options.max_delay)
        case _:
            job = job_type(spark, output_dir)
    if options.every:
        job.start(
            streaming.file_stream(spark, options.inbox, job.schema), options.every
        ).awaitTermination()
    else:
        job.catch_up(options.inbox)


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    query = all_queries()[options.query]
    extra_args = (
        [ForestSettings(trees=options.trees)]
        if "settings" in inspect.signature(query).parameters
        else []
    )
    report = query(spark, options.tables_dir or options.data_dir, *extra_args)
    write_csv(report, f"{options.data_dir}/reports/{options.query}")


def _parse_hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _format_help_listing(registry: dict[str, object]) -> str:
    return "\n".join(
        f"{name}: {entry.__doc__.splitlines()[0]}" for name, entry in registry.items()
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tabgrove", description="Features and random forests for passenger tables."
    )
    parser.add_argument("--version", action="version", version=__version__)
    parser.add_argument(
        "--data-dir",
        help="holds the raw files and receives all output (default: $DATA_DIR)",
    )
    parser.add_argument(
        "--tables-dir",
        help="read typed Parquet tables from here instead of the raw files",
    )
    parser.add_argument(
        "--master",
        help="the Spark master (default: that of spark-submit, or all local cores)",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, summary: str, details: str | None = None, **defaults
    ) -> argparse.ArgumentParser:
        formatter = argparse.RawDescriptionHelpFormatter
        command = commands.add_parser(
            name,
            help=summary,
            description=summary,
            epilog=details,
            formatter_class=formatter,
        )
        command.set_defaults(**defaults)
        return command

    def add_trees_option(command: argparse.ArgumentParser) -> None:
        command.add_argument(
            "--trees", type=int, default=ForestSettings().trees, help="trees per forest"
        )

    add_command(
        "load",
        "read the raw files by their headings into tables/, for use as --tables-dir",
        run=_load,
    )

    for name, stages, summary in (
        ("clean", ["clean"], "fill missing values and write interim/"),
        ("features", ["features"], "turn interim/ into the matrices in processed/"),
        (
            "prepare",
            ["clean", "features"],
            "clean, then make the features, skipping what is finished",
        ),
    ):
        command = add_command(name, summary, run=_run_stages, stages=stages)
        command.add_argument(
            "--force", action="store_true", help="also redo a finished stage"
        )

    for name, handler, summary in (
        (
            "predict",
            _predict,
            "cross-validate five forests; write their predictions and reports to output/",
        ),
        (
            "fit",
            _fit,
            "learn the train-only recipe and a forest, and publish them to model/",
        ),
        (
            "retrain",
            _retrain,
            "fit on current/ instead of train, and write predictions/ for those without an outcome",
        ),
    ):
        add_trees_option(add_command(name, summary, run=handler))

    command = add_command(
        "tune",
        "choose depth and leaf size by held-out AUC; publish the best to model/",
        run=_tune,
    )
    depths, leaf_rows = (sorted(set(values)) for values in zip(*tuning.CANDIDATES))
    command.add_argument(
        "--depths", type=int, nargs="+", default=depths, help="the depths to try"
    )
    command.add_argument(
        "--leaf-rows",
        type=int,
        nargs="+",
        default=leaf_rows,
        help="the leaf sizes to try",
    )
    add_trees_option(command)

    command = add_command(
        "backtest", "judge model/ by later outcomes into output/backtest", run=_backtest
    )
    command.add_argument("records", help="Parquet with feed records")

    add_command(
        "score", "score the test rows with model/ into output/scored", run=_score
    )

    command = add_command(
        "ensemble",
        "average the logged votes of fold models into output/ensemble",
        run=_ensemble,
    )
    command.add_argument("votes", help="Parquet with passenger_id, fold and p1")

    command = add_command(
        "correct",
        "merge feed records into the passengers and families in current/",
        run=_apply_corrections,
    )
    command.add_argument("records", help="Parquet with a batch of feed records")

    summary = "run a streaming job into streams/, going on from where it last stopped"
    command = add_command(
        "stream", summary, _format_help_listing(STREAM_JOBS), run=_stream
    )
    command.add_argument("job", choices=STREAM_JOBS)
    command.add_argument("inbox", help="the folder in which Parquet files arrive")
    command.add_argument(
        "--every",
        help="keep running at an interval such as '1 minute' (default: catch up and stop)",
    )
    delay_help = "deliveries: the hours after which a record is forgotten and its deliveries are set aside"
    command.add_argument(
        "--max-delay", type=_parse_hours, default=DEFAULT_MAX_DELAY, help=delay_help
    )

    command = add_command(
        "report",
        "write a query's result to reports/ as CSV",
        _format_help_listing(all_queries()),
        run=_report,
    )
    command.add_argument(
        "query", choices=all_queries(), metavar="query", help="one of the names below"
    )
    add_trees_option(command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tabgrove").setLevel(logging.INFO)
    spark = build_session(options.master)
    try:
        options.data_dir = staged.resolve_data_dir(spark, options.data_dir)
    except (ValueError, FileNotFoundError) as exc:
        parser.error(str(exc))
    options.run(spark, options)
