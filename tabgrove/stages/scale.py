"""Standardization of numeric columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, lit, stddev_pop

from tabgrove.functions.columns import require_columns
from tabgrove.functions.missing import present
from tabgrove.stages.base import Stage


@dataclass(frozen=True)
class Scaling:
    """The mean and scale used to standardize a column; both are None if all its values are missing."""

    mean: float | None = 0.0
    scale: float | None = 1.0

    def apply(self, value: Column) -> Column:
        return (
            lit(None).cast("double")
            if self.mean is None
            else (value - self.mean) / self.scale
        )


@dataclass(eq=False)
class ScalerModel(Stage, Model):
    """Writes each column's z-score to `<column><suffix>`. Null and NaN map to null."""

    scalings: dict[str, Scaling]
    suffix: str

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.scalings)
        z_scores = {
            name + self.suffix: scaling.apply(present(df, name))
            for name, scaling in self.scalings.items()
        }
        return df.withColumns(z_scores)


@dataclass(eq=False)
class StandardScaler(Stage, Estimator):
    """Computes the mean and population standard deviation of all `inputs` in one pass. Constant columns get scale 1."""

    inputs: Sequence[str]
    suffix: str = "_z"

    def _fit(self, df: DataFrame) -> ScalerModel:
        require_columns(df, self.inputs)
        values = [present(df, name).cast("double") for name in self.inputs]
        agg_exprs = [
            array(F.min(value), F.max(value), avg(value), stddev_pop(value))
            for value in values
        ]
        scalings = {}
        for name, (minimum, maximum, mean, stddev) in zip(
            self.inputs, df.agg(*agg_exprs).first() if values else ()
        ):
            # Comparing min and max detects a constant column even when its mean has floating-point error.
            constant_scaling = Scaling(minimum, None if minimum is None else 1.0)
            scalings[name] = (
                constant_scaling if minimum == maximum else Scaling(mean, stddev or 1.0)
            )
        return ScalerModel(scalings, self.suffix)
