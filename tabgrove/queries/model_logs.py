"""Reports on the validation scores, fold votes and feature importances logged by external models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tabgrove.functions import numeric
from tabgrove.functions.missing import normalize_nulls
from tabgrove.operators import ensemble, roc
from tabgrove.operators.folds import DEFAULT_FOLDS, FOLD
from tabgrove.plans.training import predict_from_votes
from tabgrove.queries import shared_sql as sql
from tabgrove.sources.csv_tables import read_csv
from tabgrove.sources.scratch import create_scratch_folder
from tabgrove.sources.tables import ID, LABEL, read_table

_RUN = "run_id"
_CURVE = (_RUN, FOLD)

_SCORED = "scored AS (SELECT * FROM validation_scores WHERE survived IS NOT NULL AND NOT isnan(score))"

_POINTS = f"""{_SCORED},
ties AS (
    SELECT run_id, fold, score, count(*) FILTER (survived = 1) AS hits, count(*) FILTER (survived = 0) AS misses
    FROM scored GROUP BY ALL
    UNION ALL SELECT DISTINCT run_id, fold, NULL, 0, 0 FROM scored
),
points AS (
    SELECT *, row_number() OVER falling - 1 AS point_no, sum(hits) OVER falling AS tp, sum(misses) OVER falling AS fp,
        sum(hits) OVER whole AS positives, sum(misses) OVER whole AS negatives
    FROM ties
    WINDOW whole AS (PARTITION BY run_id, fold), falling AS (PARTITION BY run_id, fold ORDER BY score DESC NULLS FIRST)
)"""


def _compute_roc_steps(
    spark: SparkSession, tables_dir: str, curve: tuple[str, ...] = _CURVE
) -> DataFrame:
    return roc.roc_steps(
        read_table(spark, tables_dir, "validation_scores"), curve, LABEL, "score"
    )


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the full ROC curve per run and fold: the origin plus one point per distinct score."""
    return roc.roc_points(_compute_roc_steps(spark, tables_dir), _CURVE)


ROC_CURVE_SQL = f"""
WITH {_POINTS}
SELECT run_id, fold, point_no, score AS threshold, fp / nullif(negatives, 0) AS fpr, tp / nullif(positives, 0) AS tpr
FROM points
"""


def _auc_sql(group_cols: str) -> str:
    return f"""
WITH {_SCORED},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY {group_cols} ORDER BY score) + (count(*) OVER (PARTITION BY {group_cols}, score) - 1) / 2
        AS mid_rank
    FROM scored
)
SELECT {group_cols}, count(*) FILTER (survived = 1) AS positives, count(*) FILTER (survived = 0) AS negatives,
    (sum(mid_rank) FILTER (survived = 1) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM ranked GROUP BY {group_cols}
"""


def fold_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per run and fold."""
    return roc.roc_auc(_compute_roc_steps(spark, tables_dir), _CURVE)


FOLD_AUC_SQL = _auc_sql("run_id, fold")


def pooled_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per run with folds pooled. It drops if the folds use different score scales."""
    return roc.roc_auc(_compute_roc_steps(spark, tables_dir, (_RUN,)), [_RUN])


POOLED_AUC_SQL = _auc_sql("run_id")


def approx_fold_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the ROC AUC per run and fold to within 0.002, in one pass without sorting or shuffling scores."""
    return roc.approx_roc_auc(
        read_table(spark, tables_dir, "validation_scores"), _CURVE, LABEL, "score"
    )


def roc_interpolate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interpolate each fold's ROC curve at 100 evenly spaced false positive rates."""
    return roc.resample_curves(_compute_roc_steps(spark, tables_dir), _CURVE)


ROC_INTERPOLATE_SQL = f"""
WITH {_POINTS},
grid AS (
    SELECT DISTINCT run_id, fold, unnest(range(100)) AS place
    FROM points WHERE point_no = 0 AND positives * negatives > 0
)
SELECT grid.run_id, grid.fold, place::INT AS point_no, place / 99 AS fpr,
    CASE place WHEN 0 THEN 0 WHEN 99 THEN 1
        ELSE (tp - hits * (fp - place * negatives / 99) / misses) / positives END AS tpr
FROM grid LEFT JOIN points ON grid.run_id = points.run_id AND grid.fold = points.fold
    AND (fp - misses) * 99 <= place * negatives AND place * negatives < fp * 99
"""


def mean_roc_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each run's mean ROC curve across folds, with a band of one standard deviation."""
    return roc.mean_band(roc_interpolate(spark, tables_dir), [_RUN])


MEAN_ROC_BAND_SQL = f"""
SELECT run_id, point_no, fpr, count(*)::INT AS fold_count, avg(tpr) AS mean_tpr,
    CASE WHEN stddev_pop(tpr) < 1e-12 THEN 0 ELSE stddev_pop(tpr) END AS std_tpr,
    CASE WHEN mean_tpr - std_tpr < 1e-12 THEN 0 ELSE mean_tpr - std_tpr END AS tpr_lower,
    least(mean_tpr + std_tpr, 1) AS tpr_upper
FROM ({ROC_INTERPOLATE_SQL}) GROUP BY run_id, point_no, fpr
"""


def auc_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the AUC of each run's mean ROC curve, and the mean and standard deviation of its per-fold AUCs."""
    return roc.summarize_auc(_compute_roc_steps(spark, tables_dir), [_RUN], FOLD)


AUC_SUMMARY_SQL = f"""
WITH strips AS (
    SELECT run_id, (fpr - lag(fpr) OVER along) * (mean_tpr + lag(mean_tpr) OVER along) / 2 AS strip
    FROM ({MEAN_ROC_BAND_SQL}) WINDOW along AS (PARTITION BY run_id ORDER BY point_no)
)
SELECT run_id, count(*)::INT AS fold_count, any_value(area) AS mean_curve_auc, avg(auc) AS mean_fold_auc,
    stddev_pop(auc) AS std_auc
FROM ({FOLD_AUC_SQL}) JOIN (SELECT run_id, sum(strip) AS area FROM strips GROUP BY run_id) USING (run_id)
WHERE auc IS NOT NULL GROUP BY run_id
"""


def threshold_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert each logged score to a binary prediction, treating scores >= 0.5 as positive."""
    scores_df = normalize_nulls(read_table(spark, tables_dir, "validation_scores"))
    return scores_df.select(
        *_CURVE,
        ID,
        "score",
        numeric.threshold_predict(col("score")).alias("prediction"),
    )


THRESHOLD_PREDICT_SQL = """
SELECT run_id, fold, passenger_id, score, (score >= 0.5)::INT AS prediction
FROM (SELECT * REPLACE (if(isnan(score), NULL, score) AS score) FROM validation_scores)
"""


def threshold_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the confusion matrix and accuracy per run and fold, treating scores >= 0.5 as positive."""
    return roc.confusion_counts(
        read_table(spark, tables_dir, "validation_scores"), _CURVE, LABEL, "score"
    )


THRESHOLD_ACCURACY_SQL = f"""
WITH {_SCORED}
SELECT run_id, fold, count(*) FILTER (score >= 0.5 AND survived = 1) AS true_positives,
    count(*) FILTER (score >= 0.5 AND survived = 0) AS false_positives,
    count(*) FILTER (score < 0.5 AND survived = 0) AS true_negatives,
    count(*) FILTER (score < 0.5 AND survived = 1) AS false_negatives,
    (true_positives + true_negatives) / count(*) AS accuracy
FROM scored GROUP BY run_id, fold
"""


def fold_ensemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average each passenger's predicted probability across the fold models that produced one."""
    return ensemble.average_votes(read_table(spark, tables_dir, "fold_votes"), ID, "p1")


FOLD_ENSEMBLE_SQL = f"""
WITH {sql.FOLD_VOTES}
SELECT passenger_id, count(vote)::INT AS fold_count, {sql.exact_mean("vote")} AS probability
FROM votes GROUP BY passenger_id
"""


def ensemble_submission(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average the fold votes, predict 1 at >= 0.5, write the submission file and return the prediction details."""
    submission_path = f"{create_scratch_folder(spark, 'ensemble')}/submission"
    return predict_from_votes(
        read_table(spark, tables_dir, "fold_votes"), submission_path
    )


ENSEMBLE_SUBMISSION_SQL = (
    f"SELECT *, (probability >= 0.5)::INT AS survived FROM ({FOLD_ENSEMBLE_SQL})"
)


def prediction_csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the same CSV as `ensemble_submission` and read it back as a downstream consumer would."""
    submission_path = f"{create_scratch_folder(spark, 'ensemble')}/submission"
    predict_from_votes(read_table(spark, tables_dir, "fold_votes"), submission_path)
    return read_csv(
        spark, submission_path, StructType.fromDDL("PassengerId bigint, Survived int")
    )


PREDICTION_CSV_SINK_SQL = f"""
SELECT passenger_id AS PassengerId, survived AS Survived FROM ({ENSEMBLE_SUBMISSION_SQL}) WHERE fold_count > 0
"""


def unpivot_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpivot the logged feature importances to one row per experiment, feature and completed fold."""
    importances_df = read_table(spark, tables_dir, "importance_log").distinct()
    fold_cols = [f"fold_{fold}" for fold in range(1, DEFAULT_FOLDS + 1)]
    return ensemble.unpivot_folds(
        importances_df, ["experiment_id", "feature"], fold_cols, "importance"
    )


UNPIVOT_FOLDS_SQL = """
SELECT * FROM (
    SELECT experiment_id, feature, unnest([1, 2, 3, 4, 5]) AS fold,
        unnest([fold_1, fold_2, fold_3, fold_4, fold_5]) AS importance
    FROM (SELECT DISTINCT * FROM importance_log)
)
WHERE NOT isnan(importance)
"""


def rank_by_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank each experiment's features by mean importance across folds."""
    return ensemble.rank_by_mean(
        unpivot_folds(spark, tables_dir), ["experiment_id"], "feature", "importance"
    )


RANK_BY_MEAN_SQL = f"""
SELECT experiment_id, feature, count(*)::INT AS fold_count, {sql.exact_mean("importance")} AS mean_importance,
    (row_number() OVER (PARTITION BY experiment_id ORDER BY mean_importance DESC, feature))::INT AS importance_rank
FROM ({UNPIVOT_FOLDS_SQL}) GROUP BY experiment_id, feature
"""
