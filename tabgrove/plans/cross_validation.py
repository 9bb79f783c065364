"""Cross-validating forests on a matrix, with results that are kept so that a stopped run can resume."""

import hashlib
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, expr, lit, when

from tabgrove.forest import (
    FeatureSpace,
    ForestModel,
    ForestSettings,
    TrainingSet,
    grow_without_folds,
    trees_per_pass,
)
from tabgrove.forest.model import count_scores
from tabgrove.forest.space import CODES
from tabgrove.functions.numeric import row_mean, threshold_predict
from tabgrove.operators import roc
from tabgrove.operators.ensemble import rank_by_mean, unpivot_folds
from tabgrove.operators.folds import DEFAULT_FOLDS, DEFAULT_SEED, FOLD, stratified_folds
from tabgrove.operators.relational import (
    TEST,
    TRAIN,
    digest_agg,
    rows_of_split,
    small_table,
)
from tabgrove.plans.combined_recipe import FeatureMatrix
from tabgrove.session import run_concurrently
from tabgrove.sources.journal import Journal
from tabgrove.sources.scratch import materialize, materialize_measured
from tabgrove.sources.tables import ID, LABEL

_METRICS = {
    FOLD: "int",
    "fit_rows": "bigint",
    "validation_rows": "bigint",
    "validation_positives": "bigint",
    "train_auc": "double",
    "validation_auc": "double",
    "accuracy": "double",
    "oob_score": "double",
}


@dataclass(frozen=True)
class CrossValidation:
    """The stored results of all folds. Each journal entry covers the folds whose forests were grown together."""

    journal: Journal
    entries: list[dict]
    feature_names: list[str]

    def metrics(self) -> DataFrame:
        """Per fold: its row counts, train and validation AUC, validation `accuracy`, and out-of-bag accuracy."""
        scores = [
            fold["oob_score"] for fold in self._folds() if fold["oob_score"] is not None
        ]
        mean_score = sum(scores) / len(scores) if scores else None
        rows = [
            (*(fold[name] for name in _METRICS), mean_score) for fold in self._folds()
        ]
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _METRICS.items()
        )
        return small_table(self.journal.spark, rows, f"{schema}, mean_oob_score double")

    def importances(self) -> DataFrame:
        """One (column_no, fold, feature, importance) row per feature and fold."""
        rows = [
            (number, fold[FOLD], name, importance)
            for fold in self._folds()
            for number, (name, importance) in enumerate(
                zip(self.feature_names, fold["importances"])
            )
        ]
        return small_table(
            self.journal.spark,
            rows,
            "column_no int, fold int, feature string, importance double",
        )

    def ranked_importances(self) -> DataFrame:
        """`importances` with each feature's `mean_importance` and its `importance_rank`, from 1."""
        importances = self.importances()
        ranks = rank_by_mean(importances, [], "column_no", "importance").drop(
            "fold_count"
        )
        return importances.join(ranks, "column_no")

    def validation_steps(self) -> DataFrame:
        """Each fold's validation curve, in the form of `roc_steps`."""
        return self.journal.spark.read.parquet(*self._paths("validation_curves"))

    def fold_curves(self) -> DataFrame:
        """Every point of each fold's validation curve, with the curve's area `auc`."""
        areas = create_map(
            *(
                lit(fold[name])
                for fold in self._folds()
                for name in (FOLD, "validation_auc")
            )
        )
        points = roc.roc_points(self.validation_steps(), [FOLD], with_counts=True)
        return points.withColumn("auc", areas[col(FOLD)].cast("double"))

    def mean_curve(self) -> DataFrame:
        """The mean validation curve with its band, its area `mean_auc`, and the deviation of the folds' areas."""
        steps = self.validation_steps()
        areas = roc.summarize_auc(steps, [], FOLD).first()
        summary = {"mean_auc": areas["mean_curve_auc"], "std_auc": areas["std_auc"]}
        band = roc.mean_band(roc.resample_curves(steps, [FOLD]), []).drop("fold_count")
        return band.withColumns(
            {name: lit(value).cast("double") for name, value in summary.items()}
        )

    def test_votes(self) -> DataFrame:
        """One (passenger_id, fold, probability) row per test row and fold."""
        return unpivot_folds(
            self._vote_table(), [ID], self._vote_columns(), "probability"
        )

    def predictions(self) -> DataFrame:
        """Per test row, the mean `probability` of the fold forests and the outcome that it predicts."""
        mean = row_mean(*map(col, self._vote_columns()))
        return self._vote_table().select(
            ID, mean.alias("probability"), threshold_predict(mean).alias(LABEL)
        )

    def _folds(self) -> list[dict]:
        return sorted(
            (fold for entry in self.entries for fold in entry["folds"]),
            key=lambda fold: fold[FOLD],
        )

    def _paths(self, output: str) -> list[str]:
        return [
            f"{self.journal.path(entry['name'])}/{output}" for entry in self.entries
        ]

    def _vote_columns(self) -> list[str]:
        return [f"fold_{fold[FOLD]}" for fold in self._folds()]

    def _vote_table(self) -> DataFrame:
        tables = []
        for entry, path in zip(self.entries, self._paths("test_votes")):
            votes = ", ".join(f"fold_{fold[FOLD]} double" for fold in entry["folds"])
            tables.append(
                self.journal.spark.read.schema(f"{ID} bigint, {votes}").parquet(path)
            )
        return reduce(lambda left, right: left.join(right, ID), tables)


def run_fingerprint(*parts: object) -> str:
    """What stored results must match to be reused: a hash of the given digests and settings."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()


def cross_validate(
    matrix: FeatureMatrix,
    run_dir: str,
    settings: ForestSettings = ForestSettings(),
    folds: int = DEFAULT_FOLDS,
    seed: int = DEFAULT_SEED,
    folds_at_once: int | None = None,
) -> CrossValidation:
    """For each stratified fold, grow a forest on the other folds, measure it, and let it score the test rows.

    Results go to `run_dir` as folds finish, and a later call with the same rows and settings does only what is left.
    By default as many folds are grown at once as can share a pass over the rows.
    """
    spark = matrix.rows.sparkSession
    labelled = rows_of_split(matrix.rows, TRAIN)
    space, folded = run_concurrently(
        spark,
        lambda: FeatureSpace.learn(labelled, matrix.model.features, settings.max_bins),
        lambda: stratified_folds(labelled, ID, LABEL, folds, seed),
    )
    train, (test, test_digest) = run_concurrently(
        spark,
        lambda: TrainingSet.of(folded, space, LABEL, FOLD),
        lambda: materialize_measured(
            space.clustered(rows_of_split(matrix.rows, TEST), ID),
            digest_agg([ID, CODES]),
        ),
    )
    journal = Journal(spark, run_dir)
    identity = run_fingerprint(
        train.digest, test_digest, matrix.model.feature_names, settings, folds
    )

    done = {
        fold[FOLD]
        for entry in journal.matching(identity=identity)
        for fold in entry["folds"]
    }
    pending = [fold for fold in range(1, folds + 1) if fold not in done]
    step = folds_at_once or max(1, trees_per_pass(space, settings) // settings.trees)
    for start in range(0, len(pending), step):
        forests = grow_without_folds(train, settings, pending[start : start + step])
        name = journal.new_name("folds")
        journal.append(
            identity=identity,
            name=name,
            folds=_evaluate(forests, train, test, journal.path(name)),
        )
    return CrossValidation(
        journal, journal.matching(identity=identity), matrix.model.feature_names
    )


def _evaluate(
    forests: dict[int, ForestModel], train: TrainingSet, test: DataFrame, folder: str
) -> list[dict]:
    """Write the forests' validation curves and test votes to `folder`, and return each fold's measures."""

    def validate() -> list[Row]:
        steps = materialize(
            roc.roc_steps_from_counts(count_scores(forests, train), [FOLD, "held_out"])
        )
        steps.filter("held_out").drop("held_out", "oob_rows", "oob_hits").write.parquet(
            f"{folder}/validation_curves"
        )
        return _compute_fold_metrics(steps).collect()

    def score_test() -> None:
        votes = [
            forest.votes()["probability"].alias(f"fold_{fold}")
            for fold, forest in forests.items()
        ]
        test.select(ID, *votes).write.parquet(f"{folder}/test_votes")

    measured, _ = run_concurrently(test.sparkSession, validate, score_test)
    return [
        row.asDict() | {"importances": forests[row[FOLD]].importances()}
        for row in measured
    ]


def _compute_fold_metrics(steps: DataFrame) -> DataFrame:
    right = when(threshold_predict(col("threshold")) == 1, col("positives")).otherwise(
        col("negatives")
    )
    sides = steps.groupBy(FOLD, "held_out").agg(
        roc.area_under_steps().alias("auc"),
        F.sum(right).alias("hits"),
        expr("sum(positives) AS positives"),
        expr("sum(positives + negatives) AS rows"),
        expr("try_divide(sum(oob_hits), sum(oob_rows)) AS oob_score"),
    )
    measures = (
        "sum(IF(held_out, 0, rows)) AS fit_rows",
        "sum(IF(held_out, rows, 0)) AS validation_rows",
        "sum(IF(held_out, positives, 0)) AS validation_positives",
        "max(auc) FILTER (WHERE NOT held_out) AS train_auc",
        "max(auc) FILTER (WHERE held_out) AS validation_auc",
        "max(hits / rows) FILTER (WHERE held_out) AS accuracy",
        "max(oob_score) FILTER (WHERE NOT held_out) AS oob_score",
    )
    return sides.groupBy(FOLD).agg(*map(expr, measures))
