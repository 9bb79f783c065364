"""`pyspark.ml` pipeline stages that are fitted on one DataFrame and can transform any other."""

from tabgrove.stages.base import Stage
from tabgrove.stages.binning import BinningModel, QuantileBinner, QuantileCut
from tabgrove.stages.compose import (
    Branch,
    ColumnTransformer,
    ColumnTransformerModel,
    FunctionTransformer,
)
from tabgrove.stages.encode import (
    OneHotEncoder,
    OneHotModel,
    OrdinalEncoder,
    OrdinalModel,
)
from tabgrove.stages.impute import GroupImputer, ImputerModel, ModeImputer
from tabgrove.stages.matrix import Feature, MatrixEncoder, MatrixModel
from tabgrove.stages.scale import ScalerModel, Scaling, StandardScaler
from tabgrove.stages.target import TargetEncoder, TargetModel

__all__ = [
    "BinningModel",
    "Branch",
    "ColumnTransformer",
    "ColumnTransformerModel",
    "Feature",
    "FunctionTransformer",
    "GroupImputer",
    "ImputerModel",
    "MatrixEncoder",
    "MatrixModel",
    "ModeImputer",
    "OneHotEncoder",
    "OneHotModel",
    "OrdinalEncoder",
    "OrdinalModel",
    "QuantileBinner",
    "QuantileCut",
    "ScalerModel",
    "Scaling",
    "Stage",
    "StandardScaler",
    "TargetEncoder",
    "TargetModel",
]
