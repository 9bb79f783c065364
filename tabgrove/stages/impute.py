"""Missing value imputation using per-group or global statistics."""

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, explode, lit, raise_error, when

from tabgrove.errors import check_choice
from tabgrove.functions.columns import column, columns, require_columns
from tabgrove.functions.missing import present
from tabgrove.operators.lookup import Lookup, join_lookups
from tabgrove.operators.quantiles import group_medians, quantiles_from_counts
from tabgrove.operators.relational import union_all
from tabgrove.operators.sketches import sketch_accuracy
from tabgrove.operators.statistics import (
    approx_group_medians,
    group_means,
    group_modes,
    modes_from_counts,
    drop_null_keys,
)
from tabgrove.sources.scratch import materialize
from tabgrove.stages.base import Stage

_STATISTIC = "_statistic"


@dataclass(eq=False)
class ImputerModel(Stage, Model):
    """Imputes `target` from fitted statistics. Non-missing values are left unchanged.

    A row has no statistic if one of its group keys is null, or its group had no values during fitting. A missing value
    then falls back to `overall` if available, fails the job if `must_fill` is set, and otherwise stays null.
    """

    target: str
    statistics: Lookup
    missing_marker: float | str | None = None
    output: str | None = None
    filled_flag: str | None = None
    overall: Lookup | None = None
    must_fill: bool = False

    def with_statistic(self, df: DataFrame, output: str) -> DataFrame:
        """Add each row's fill value as the `output` column."""
        if not self.statistics.keys:
            return df.withColumn(output, self.statistics.table.scalar())
        joined_df = join_lookups(df, self.statistics.renamed({_STATISTIC: output}))
        if self.overall is None:
            return joined_df
        return joined_df.withColumn(
            output, coalesce(column(output), self.overall.table.scalar())
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, [self.target, *self.statistics.keys])
        value = present(df, self.target, *_marker_as_tuple(self.missing_marker))
        error_exprs = (
            [raise_error(f"No statistic to fill column {self.target} with")]
            if self.must_fill
            else []
        )
        outputs = {
            self.output or self.target: coalesce(value, _STATISTIC, *error_exprs)
        }
        if self.filled_flag:
            outputs[self.filled_flag] = value.isNull() & column(_STATISTIC).isNotNull()
        return self.with_statistic(df, _STATISTIC).withColumns(outputs).drop(_STATISTIC)


def _marker_as_tuple(marker: object) -> tuple:
    return () if marker is None else (marker,)


@dataclass(eq=False)
class _Imputer(Stage, Estimator):
    target: str
    groups: Sequence[str] = ()
    missing_marker: float | str | None = None
    output: str | None = None
    filled_flag: str | None = None
    on_unseen: str = "null"

    def __post_init__(self) -> None:
        super().__post_init__()
        check_choice("on_unseen", self.on_unseen, ("null", "overall", "error"))

    @abstractmethod
    def _statistics(self, df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Return one row per group with the statistic of its non-missing values."""

    def _fit(self, df: DataFrame) -> ImputerModel:
        require_columns(df, [self.target, *self.groups])
        value = present(df, self.target, *_marker_as_tuple(self.missing_marker))
        observed_df = df.filter(value.isNotNull()).select(
            columns([*self.groups, self.target])
        )

        def build_lookup(group_cols: Sequence[str]) -> Lookup:
            return Lookup.of_unique(
                self._statistics(drop_null_keys(observed_df, group_cols), group_cols),
                group_cols,
            )

        return self._model(
            build_lookup(self.groups),
            build_lookup([]) if self.groups and self.on_unseen == "overall" else None,
        )

    def _model(self, statistics: Lookup, overall: Lookup | None = None) -> ImputerModel:
        settings = self.missing_marker, self.output, self.filled_flag
        return ImputerModel(
            self.target,
            statistics,
            *settings,
            overall,
            must_fill=self.on_unseen == "error",
        )


@dataclass(eq=False)
class GroupImputer(_Imputer):
    """Computes the mean or median of a numeric column per group, or globally if `groups` is empty.

    Null, NaN and `missing_marker` count as missing in both fit and transform. The result replaces `target` unless
    `output` is given, and `filled_flag` names a boolean column that marks imputed rows. Medians are exact unless
    `rank_error` is given, which uses a quantile sketch instead of sorting each group's distinct values.

    If a row's group has no statistic, a missing value stays null (`on_unseen="null"`), falls back to the global
    statistic (`"overall"`), or fails the job (`"error"`).
    """

    strategy: str = "mean"
    rank_error: float | None = None

    def __post_init__(self) -> None:
        super().__post_init__()
        check_choice("strategy", self.strategy, ("mean", "median"))
        if self.rank_error is not None:
            sketch_accuracy(self.rank_error)

    def _statistics(self, df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        if self.strategy == "mean":
            return group_means(df, {self.target: _STATISTIC}, group_cols)
        if self.rank_error is None:
            return group_medians(df, self.target, group_cols, _STATISTIC)
        return approx_group_medians(
            df, self.target, group_cols, _STATISTIC, self.rank_error
        )


@dataclass(eq=False)
class ModeImputer(_Imputer):
    """Like `GroupImputer`, but imputes the mode of a column of any type. Ties resolve to the smallest value."""

    def _statistics(self, df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        return group_modes(df, self.target, group_cols, _STATISTIC)


def fit_together(
    df: DataFrame, specs: Sequence[tuple[GroupImputer | ModeImputer, Column]]
) -> list[ImputerModel]:
    """Fit imputers of modes and exact medians, each on the rows that meet its condition, from one scan of the rows."""
    imputers = [imputer for imputer, _ in specs]
    median_ids = [
        i for i, imputer in enumerate(imputers) if isinstance(imputer, GroupImputer)
    ]
    is_exact = all(
        (imputers[i].strategy, imputers[i].rank_error) == ("median", None)
        for i in median_ids
    )
    if not is_exact or any(imputer.on_unseen == "overall" for imputer in imputers):
        raise ValueError(
            "Only modes and exact medians without an overall fallback can be fitted together"
        )
    keys = list(dict.fromkeys(name for imputer in imputers for name in imputer.groups))
    require_columns(df, [*keys, *(imputer.target for imputer in imputers)])
    counts_df = _count_values(df, specs, keys)
    imputer_id = col("_imputer")

    def get_counts(value: Column) -> DataFrame:
        return counts_df.select(
            imputer_id, *columns(keys), value.alias("_value"), "_rows"
        ).filter("_value IS NOT NULL")

    group_cols = ["_imputer", *keys]
    outputs = {
        i: "quantile" if i in median_ids else f"_mode_{i}" for i in range(len(specs))
    }
    dfs = [
        modes_from_counts(get_counts(col(f"_value_{i}")), group_cols, outputs[i])
        for i in outputs
        if i not in median_ids
    ]
    if median_ids:
        values = coalesce(*(col(f"_value_{i}").cast("double") for i in median_ids))
        dfs.append(
            quantiles_from_counts(
                get_counts(values), group_cols, steps=lit([1]), parts=lit(2)
            ).drop("step")
        )
    combined_lookup = Lookup.of_unique(union_all(dfs), group_cols)

    def get_statistics(index: int, keys: Sequence[str]) -> Lookup:
        statistic = col(outputs[index]).alias(_STATISTIC)
        stats_df = combined_lookup.table.filter(imputer_id == index).select(
            *columns(keys), statistic
        )
        return replace(combined_lookup, table=stats_df, keys=list(keys))

    return [
        imputer._model(get_statistics(i, imputer.groups))
        for i, imputer in enumerate(imputers)
    ]


def _count_values(
    df: DataFrame, specs: Sequence[tuple[_Imputer, Column]], keys: Sequence[str]
) -> DataFrame:
    """Compute value counts per `_imputer`, setting the keys and values that an imputer does not use to null."""
    imputer_id, masked_cols = col("_imputer"), {}
    for key in keys:
        ids_using_key = [
            i for i, (imputer, _) in enumerate(specs) if key in imputer.groups
        ]
        masked_cols[key] = when(imputer_id.isin(ids_using_key), column(key))
    for i, (imputer, condition) in enumerate(specs):
        is_training_row = reduce(
            lambda acc, key: acc & column(key).isNotNull(), imputer.groups, condition
        )
        value = present(df, imputer.target, *_marker_as_tuple(imputer.missing_marker))
        masked_cols[f"_value_{i}"] = when((imputer_id == i) & is_training_row, value)
    exploded_df = df.withColumn("_imputer", explode(lit(list(range(len(specs))))))
    return materialize(
        exploded_df.withColumns(masked_cols)
        .groupBy(imputer_id, *columns(masked_cols))
        .agg(count("*").alias("_rows"))
    )
