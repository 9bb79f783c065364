"""Stages that wrap user-supplied functions or other stages. To chain stages, use `pyspark.ml.Pipeline`."""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model, Transformer
from pyspark.sql import Column, DataFrame

from tabgrove.errors import check_choice
from tabgrove.functions.columns import column, columns, require_columns
from tabgrove.session import map_concurrently
from tabgrove.stages.base import Stage


@dataclass(eq=False)
class FunctionTransformer(Stage, Transformer):
    """Writes `rule(*inputs)` to `output`. `rule` takes and returns columns, so it may also be a pandas UDF."""

    rule: Callable[..., Column]
    inputs: Sequence[str]
    output: str

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.inputs)
        return df.withColumn(self.output, self.rule(*columns(self.inputs)))


def fit_concurrently(
    stages: Sequence[tuple[Estimator | Transformer, DataFrame]],
) -> list[Transformer]:
    """Fit each estimator on its DataFrame concurrently. Transformers are returned unchanged."""

    def fit(pair: tuple[Estimator | Transformer, DataFrame]) -> Transformer:
        stage, df = pair
        return stage.fit(df) if isinstance(stage, Estimator) else stage

    return map_concurrently(stages[0][1].sparkSession, fit, stages) if stages else []


@dataclass(frozen=True)
class Branch:
    """A stage of a `ColumnTransformer`, with its input and output columns.

    `outputs` defaults to the columns that the stage adds or, if it adds none, its inputs. Without a stage, the
    inputs pass through.
    """

    stage: Estimator | Transformer | None
    inputs: Sequence[str]
    outputs: Sequence[str] | None = None


@dataclass(eq=False)
class ColumnTransformerModel(Stage, Model):
    """Applies fitted branches as projections of one DataFrame, so combining their outputs needs no join."""

    branches: list[Branch]
    keys: Sequence[str]
    remainder: str

    def output_names(self, input_names: Sequence[str]) -> list[str]:
        """Return the output column names for `input_names`: the keys, each branch's outputs, then any remainder."""
        names = [
            *self.keys,
            *(name for branch in self.branches for name in branch.outputs),
        ]
        names += self._remainder(input_names)
        if duplicates := [name for name, count in Counter(names).items() if count > 1]:
            raise ValueError(
                f"Output columns would be repeated: {', '.join(duplicates)}"
            )
        return names

    def _remainder(self, input_names: Sequence[str]) -> list[str]:
        used_cols = {
            *self.keys,
            *(name for branch in self.branches for name in branch.inputs),
        }
        return (
            [name for name in input_names if name not in used_cols]
            if self.remainder == "passthrough"
            else []
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(
            df,
            [*self.keys, *(name for branch in self.branches for name in branch.inputs)],
        )
        # Give inputs and branch outputs temporary aliases so that no branch can read or overwrite them.
        input_aliases = {
            name: f"_input_{self.uid}_{i}" for i, name in enumerate(df.columns)
        }
        output_aliases = []
        aliased_df = df.toDF(*input_aliases.values())
        for branch in self.branches:
            input_df = aliased_df.withColumns(
                {name: column(input_aliases[name]) for name in branch.inputs}
            )
            result = branch.stage.transform(input_df) if branch.stage else input_df
            aliases = [
                f"_output_{self.uid}_{len(output_aliases) + i}"
                for i in range(len(branch.outputs))
            ]
            aliased_df = result.select(
                columns([*aliased_df.columns, *branch.outputs])
            ).toDF(*aliased_df.columns, *aliases)
            output_aliases += aliases
        cols = [
            *map(input_aliases.get, self.keys),
            *output_aliases,
            *map(input_aliases.get, self._remainder(df.columns)),
        ]
        return aliased_df.select(cols).toDF(*self.output_names(df.columns))


@dataclass(eq=False)
class ColumnTransformer(Stage, Estimator):
    """Fits independent stages on column subsets; each receives the raw input, never another stage's output.

    `keys` always come first. Columns that no branch uses are dropped, or kept with `remainder="passthrough"`.
    """

    branches: Sequence[Branch]
    keys: Sequence[str] = ()
    remainder: str = "drop"

    def __post_init__(self) -> None:
        super().__post_init__()
        check_choice("remainder", self.remainder, ("drop", "passthrough"))

    def _fit(self, df: DataFrame) -> ColumnTransformerModel:
        require_columns(
            df,
            [*self.keys, *(name for branch in self.branches for name in branch.inputs)],
        )
        input_dfs = [df.select(columns(branch.inputs)) for branch in self.branches]
        models = fit_concurrently(
            [
                (branch.stage, input_df)
                for branch, input_df in zip(self.branches, input_dfs)
            ]
        )
        fitted_branches = []
        for branch, model, input_df in zip(self.branches, models, input_dfs):
            outputs = branch.outputs
            if outputs is None:
                transformed_cols = (
                    model.transform(input_df.limit(0)).columns
                    if model
                    else input_df.columns
                )
                outputs = [
                    name for name in transformed_cols if name not in branch.inputs
                ] or transformed_cols
            fitted_branches.append(Branch(model, branch.inputs, outputs))
        return ColumnTransformerModel(fitted_branches, self.keys, self.remainder)
