"""Target encoding of categorical columns, optionally out-of-fold to avoid target leakage."""

from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, count_if, expr, get, lit, when

from tabgrove.functions.columns import column, require_columns
from tabgrove.functions.numeric import smoothed_rate
from tabgrove.operators.folds import DEFAULT_FOLDS
from tabgrove.operators.lookup import Lookup, join_lookups
from tabgrove.stages.base import Stage


@dataclass(eq=False)
class TargetModel(Stage, Model):
    """Writes the smoothed positive rate of the row's category to `output`.

    Each encoding uses a subset of the training rows: subset 0 is all of them, and subset k excludes fold k. `tallies`
    holds each category's row and positive counts per subset, and `priors` the overall positive rate per subset.
    """

    output: str
    tallies: Lookup
    priors: list[float | None]
    fold: str | None = None
    rows_output: str | None = None

    def _transform(self, df: DataFrame) -> DataFrame:
        subset_index = lit(0)
        if self.fold in df.columns:
            subset_index = when(
                column(self.fold).between(1, len(self.priors) - 1), column(self.fold)
            ).otherwise(0)

        def select_for_subset(cols: list[Column]) -> Column:
            return get(array(*cols), subset_index.cast("int"))

        row_count = select_for_subset(
            [col(f"_rows_{i}") for i in range(len(self.priors))]
        )
        positive_count = select_for_subset(
            [col(f"_positives_{i}") for i in range(len(self.priors))]
        )
        prior = select_for_subset([lit(prior).cast("double") for prior in self.priors])
        outputs = {self.output: smoothed_rate(row_count, positive_count, prior)}
        if self.rows_output:
            outputs[self.rows_output] = coalesce(row_count, lit(0))
        return (
            join_lookups(df, self.tallies)
            .withColumns(outputs)
            .drop(*self.tallies.values)
        )


@dataclass(eq=False)
class TargetEncoder(Stage, Estimator):
    """Computes each category's positive rate for a 0/1 label, smoothed towards the overall rate. Null is a category.

    With `fold`, the encoder is cross-fitted: a row with a fold from 1 to `folds` is encoded using only the other
    folds, and any other row using all of them. This keeps a row's own label from leaking into the features that later
    `Pipeline` stages train on. All folds share one aggregation and one join.
    """

    source: str
    label: str
    output: str
    fold: str | None = None
    folds: int = DEFAULT_FOLDS
    rows_output: str | None = None

    def _fit(self, df: DataFrame) -> TargetModel:
        require_columns(df, filter(None, [self.source, self.label, self.fold]))
        subset_filters = [lit(True)]
        if self.fold:
            subset_filters += [
                ~column(self.fold).eqNullSafe(fold_id)
                for fold_id in range(1, self.folds + 1)
            ]
        count_exprs = []
        for i, in_subset in enumerate(subset_filters):
            count_exprs.append(count_if(in_subset).alias(f"_rows_{i}"))
            count_exprs.append(
                count_if(in_subset & (column(self.label) == 1)).alias(f"_positives_{i}")
            )

        labelled_df = df.filter(column(self.label).isNotNull())
        counts_df = labelled_df.groupBy(column(self.source)).agg(*count_exprs)
        lookup = Lookup.of_unique(counts_df, [self.source], null_is_key=True)
        priors = [
            expr(f"try_divide(sum(_positives_{i}), sum(_rows_{i}))")
            for i in range(len(subset_filters))
        ]
        return TargetModel(
            self.output,
            lookup,
            list(lookup.table.agg(*priors).first()),
            self.fold,
            self.rows_output,
        )
