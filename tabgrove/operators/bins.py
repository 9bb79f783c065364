"""Numeric binning with predefined edges."""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def with_bins(
    df: DataFrame,
    bin_specs: Mapping[str, tuple[Column, Sequence[float]]],
    right_closed: bool,
) -> DataFrame:
    """Add a zero-based bin index column for each `output column: (value, inner edges)` entry in `bin_specs`.

    A value on an edge goes in the lower bin if `right_closed`, otherwise in the upper bin. Null and NaN map to null.
    """
    if not bin_specs:
        return df
    inputs, splits, bin_exprs = {}, [], {}
    for i, (output_col, (value, edges)) in enumerate(bin_specs.items()):
        # Bucketizer is left-closed, sorts -0.0 below 0.0, requires at least two bins, and puts NaN in an extra bin.
        inner_edges = [
            math.nextafter(edge, math.inf) if right_closed else edge + 0.0
            for edge in edges
        ] or [0.0]
        inputs[f"_value_{i}"] = value + 0.0
        splits.append([-math.inf, *inner_edges, math.inf])
        bucket = f"_bucket_{i}"
        bin_exprs[output_col] = expr(
            f"IF({bucket} <= {len(inner_edges)}, least(int({bucket}), {len(edges)}), NULL)"
        )

    bucket_cols = [f"_bucket_{i}" for i in range(len(bin_specs))]
    bucketizer = Bucketizer(
        splitsArray=splits,
        inputCols=list(inputs),
        outputCols=bucket_cols,
        handleInvalid="keep",
    )
    return (
        bucketizer.transform(df.withColumns(inputs))
        .withColumns(bin_exprs)
        .drop(*inputs, *bucket_cols)
    )
