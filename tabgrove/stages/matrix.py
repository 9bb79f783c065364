"""A standardized feature matrix, stored with a column count that is independent of category cardinality.

A matrix is a DataFrame with one column per source, plus a list of `Feature`s that define how each matrix column is
derived from it. Indicator columns are expanded only when the matrix is written, and their means and standard
deviations are computed from the category counts, so no step aggregates or shuffles a wide DataFrame.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from tabgrove.errors import check_choice
from tabgrove.functions.columns import (
    columns,
    quote_identifier,
    require_columns,
    deduplicate_names,
)
from tabgrove.session import run_concurrently
from tabgrove.stages.base import Stage
from tabgrove.stages.encode import OneHotModel, OrdinalModel, warn_unseen_categories
from tabgrove.stages.scale import Scaling, StandardScaler
from tabgrove.stages.vocabulary import Vocabulary, learn_vocabularies


@dataclass(frozen=True)
class Feature:
    """A matrix column: the scaled value of `source` or, if `category_no` is set, of that category's indicator."""

    name: str
    source: str
    category_no: int | None = None
    scaling: Scaling = Scaling()

    def value(self) -> Column:
        source = quote_identifier(self.source)
        unscaled = (
            source if self.category_no is None else f"{source} <=> {self.category_no}"
        )
        return self.scaling.apply(expr(f"double({unscaled})"))

    def text(self) -> Column:
        """Return `value` as a string. An indicator has only two values, so they are formatted once, not per row."""
        if self.category_no is None:
            return self.value().cast("string")
        off_value, on_value = (
            (flag - self.scaling.mean) / self.scaling.scale for flag in (0, 1)
        )
        return expr(
            f"IF({quote_identifier(self.source)} <=> {self.category_no}, '{on_value}', '{off_value}')"
        )


@dataclass(eq=False)
class MatrixModel(Stage, Model):
    """Replaces ordinal source columns with their codes and one-hot source columns with their category indices."""

    ordinal: OrdinalModel
    one_hot: OneHotModel
    features: list[Feature]

    @property
    def feature_names(self) -> list[str]:
        return [feature.name for feature in self.features]

    def check_unseen(self, encoded_df: DataFrame) -> None:
        """Warn about unseen categories in transformed rows, and fail fast on an unseen ordinal value."""
        ordinal_cols = [vocabulary.source for vocabulary in self.ordinal.vocabularies]
        if ordinal_cols or self.one_hot.sources:
            warn_unseen_categories(
                encoded_df, self.one_hot.sources, also_evaluate=ordinal_cols
            )

    def expand(
        self, encoded_df: DataFrame, keep: Sequence[str], as_text: bool = False
    ) -> DataFrame:
        """Select the `keep` columns followed by every standardized feature. Use `as_text` for CSV output."""
        feature_cols = map(Feature.text if as_text else Feature.value, self.features)
        names = deduplicate_names(self.feature_names, taken=keep)
        return encoded_df.select(*columns(keep), *feature_cols).toDF(*keep, *names)

    def expand_as(
        self, encoded_df: DataFrame, keep: Sequence[str], layout: Mapping[str, str]
    ) -> DataFrame:
        """Like `expand`, with a fixed `layout` of column name to feature name. Unseen categories are all zeros."""
        by_name = {feature.name: feature for feature in reversed(self.features)}
        feature_cols = [
            by_name[name].value() if name in by_name else lit(0.0)
            for name in layout.values()
        ]
        return encoded_df.select(*columns(keep), *feature_cols).toDF(*keep, *layout)

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.one_hot.category_numbers(self.ordinal.transform(df))


@dataclass(eq=False)
class MatrixEncoder(Stage, Estimator):
    """Fits a matrix of numeric `leading` columns, `ordinal` codes, `one_hot` indicators and numeric `trailing` columns.

    Every feature is standardized. `on_unseen` applies to the ordinal columns, as in `OrdinalEncoder`.
    """

    leading: Sequence[str] = ()
    ordinal: Sequence[str] = ()
    one_hot: Sequence[str] = ()
    trailing: Sequence[str] = ()
    on_unseen: str = "error"

    def __post_init__(self) -> None:
        super().__post_init__()
        check_choice("on_unseen", self.on_unseen, ("error", "null"))

    def _fit(self, df: DataFrame) -> MatrixModel:
        numeric_cols = [*self.leading, *self.trailing]
        require_columns(df, [*numeric_cols, *self.ordinal, *self.one_hot])
        scaler, vocabularies = run_concurrently(
            df.sparkSession,
            lambda: StandardScaler(numeric_cols).fit(df),
            lambda: learn_vocabularies(df, [*self.ordinal, *self.one_hot]),
        )
        ordinal = OrdinalModel(
            vocabularies[: len(self.ordinal)], suffix="", on_unseen=self.on_unseen
        )
        one_hot = OneHotModel(vocabularies[len(self.ordinal) :], on_unseen="warn")
        scalings = scaler.scalings | {
            vocab.source: _compute_rank_scaling(vocab) for vocab in ordinal.vocabularies
        }

        def build_numeric_features(names: Sequence[str]) -> list[Feature]:
            return [Feature(name, name, scaling=scalings[name]) for name in names]

        features = build_numeric_features(
            [*self.leading, *self.ordinal]
        ) + _indicator_features(one_hot)
        return MatrixModel(
            ordinal, one_hot, features + build_numeric_features(self.trailing)
        )


def _compute_rank_scaling(vocabulary: Vocabulary) -> Scaling:
    """Compute the scaling of a column's ordinal codes from the row count of each code."""
    if vocabulary.size == 0:
        return Scaling(None, None)
    if vocabulary.table is None:
        codes = np.arange(vocabulary.size)
        row_counts = [count for _, count in vocabulary.listed]
        mean, mean_square = (
            float(np.average(codes**power, weights=row_counts)) for power in (1, 2)
        )
    else:
        moments = (f"sum(power(code, {power}) * rows) / sum(rows)" for power in (1, 2))
        mean, mean_square = vocabulary.table.table.selectExpr(*moments).first()
    return Scaling(mean, math.sqrt(mean_square - mean**2) or 1.0)


def _indicator_features(one_hot: OneHotModel) -> list[Feature]:
    indicators = one_hot.indicators()
    total_rows = Counter()
    for indicator in indicators:
        total_rows[indicator.source] += indicator.rows

    features = []
    for indicator in indicators:
        proportion = indicator.rows / total_rows[indicator.source]
        scaling = Scaling(proportion, math.sqrt(proportion * (1 - proportion)) or 1.0)
        features.append(
            Feature(indicator.name, indicator.source, indicator.category_no, scaling)
        )
    return features
