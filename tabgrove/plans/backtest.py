"""Backtesting of a published model against labels that arrived after training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when, zeroifnull

from tabgrove.functions.dates import utc_date
from tabgrove.functions.numeric import threshold_predict
from tabgrove.operators import roc
from tabgrove.plans.corrections import get_latest_records
from tabgrove.plans.fitted_recipe import PassengerModel
from tabgrove.sources.csv_tables import write_csv
from tabgrove.sources.scratch import materialize
from tabgrove.sources.tables import ID, LABEL

_GROUP_KEYS = ["segment", "category"]


def backtest(
    model: PassengerModel, records_df: DataFrame, train_df: DataFrame, report_path: str
) -> DataFrame:
    """Score feed passengers who are not in `train_df` and whose latest record is labelled, and write a report.

    The report has one overall row and one per sex, class and UTC date received. Each row contains `labelled_rows`,
    `scored_rows` (those the model can encode), and the `positives`, `mean_probability`, `accuracy` and `auc` of the
    scored rows.
    """
    labelled_df = get_latest_records(records_df).filter(
        f"withdrawn IS NOT TRUE AND {LABEL} IS NOT NULL"
    )
    scored_df = model.score_records(
        labelled_df.join(train_df.select(ID), ID, "left_anti")
    )
    segments = {
        "all": lit("all"),
        "sex": col("sex"),
        "pclass": col("pclass"),
        "received_on": utc_date(col("received_at")),
    }
    segment_exprs = [
        value.cast("string").alias(segment) for segment, value in segments.items()
    ]
    df = scored_df.select("record.*", col("probability").alias("threshold")).select(
        LABEL, "threshold", *segment_exprs
    )
    counts_df = materialize(
        df.unpivot([LABEL, "threshold"], list(segments), *_GROUP_KEYS)
        .groupBy(*_GROUP_KEYS, "threshold")
        .agg(
            expr(f"count_if({LABEL} = 1) AS positives"),
            expr(f"count_if({LABEL} <> 1) AS negatives"),
        )
    )
    steps_df = roc.roc_steps_from_counts(
        counts_df.filter("threshold IS NOT NULL"), _GROUP_KEYS
    )
    unscored_df = counts_df.filter("threshold IS NULL").select(
        *_GROUP_KEYS, expr("positives + negatives AS unscored")
    )

    num_rows = col("positives") + col("negatives")
    num_correct = when(
        threshold_predict(col("threshold")) == 1, col("positives")
    ).otherwise(col("negatives"))
    report_df = materialize(
        steps_df.unionByName(unscored_df, allowMissingColumns=True)
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.sum(coalesce(num_rows, "unscored")).alias("labelled_rows"),
            zeroifnull(F.sum(num_rows)).alias("scored_rows"),
            zeroifnull(F.sum("positives")).alias("positives"),
            (F.sum(num_rows * col("threshold")) / F.sum(num_rows)).alias(
                "mean_probability"
            ),
            (F.sum(num_correct) / F.sum(num_rows)).alias("accuracy"),
            roc.area_under_steps().alias("auc"),
        )
    )
    write_csv(report_df, report_path)
    return report_df
