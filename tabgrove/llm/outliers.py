"""Per-group robust Mahalanobis distances from minimum covariance determinant (MCD) estimates, in Spark SQL.

A group's MCD estimate is the mean and covariance of the fixed-size subset of its points with the smallest covariance
determinant. It is found by concentration steps (C-steps; Rousseeuw and Van Driessen, 1999) from two initializations:
keep the points nearest to the current estimate, then refit on them. Each step is one pass over all points of all
groups. Moments are aggregated into narrow distance bins (the `shell` column), so the nearest subset is found without
sorting a group's points.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    log1p,
    sort_array,
    struct,
)

from tabgrove.llm.steps import build_group_lookup
from tabgrove.operators.lookup import Lookup, join_lookups

_SHELLS_PER_LOG_UNIT = 64
_MAX_STEPS = 30

# Stop iterating once no group's log determinant decreases by more than this.
_TOLERANCE = 0.02


def fit_estimates(
    points: DataFrame, min_stddevs: Sequence[float], support: float
) -> Lookup:
    """Fit MCD `estimates` to the `point` column of each `group`, one per initialization, sorted best first.

    `support` is the fraction of a group used for an estimate; points tied at the cutoff are weighted equally. The
    squares of `min_stddevs` are added to the variances, so even constant and single-point groups can be fitted.
    """
    num_dims = len(min_stddevs)
    if not 0.5 <= support < 1 or min(min_stddevs) <= 0:
        raise ValueError(
            "The support must lie in [0.5, 1), and all floors must be positive"
        )
    # If the estimates are too large to broadcast, this hash salts the join to spread large groups across tasks.
    points = points.select("group", "point", F.hash("*").alias("content"))
    moment_aggs = [
        F.sum(expr(term)).alias(name) for name, term in _moment_terms(num_dims).items()
    ]
    # One initialization uses the covariance of all points, the other only the diagonal regularization.
    group_moments = (
        points.groupBy("group")
        .agg(*moment_aggs)
        .selectExpr("*", "n AS rows", "double('inf') AS before")
    )
    estimates = _estimates_from_moments(
        group_moments.withColumn("start", explode(lit([0, 1]))), min_stddevs, "start"
    )

    # Consistency correction: trimming a normal distribution shrinks its covariance by this factor.
    consistency = support / _chi_square_cdf(
        chi_square_quantile(support, num_dims), num_dims + 2
    )
    for _ in range(_MAX_STEPS):
        with_estimate = join_lookups(points, estimates).select(
            "group", "point", explode("estimates").alias("estimate")
        )
        distance_bin = floor(log1p(F.pow("distance", 2)) * _SHELLS_PER_LOG_UNIT).alias(
            "shell"
        )
        keys = [
            "group",
            "estimate.start",
            col("estimate.log_determinant").alias("before"),
            distance_bin,
        ]
        bins = (
            _with_mahalanobis_distance(with_estimate, num_dims)
            .groupBy(*keys)
            .agg(*moment_aggs)
        )
        estimates = _estimates_from_moments(
            _trimmed_moments(bins, num_dims, support), min_stddevs, f"{consistency}D"
        )
        if not estimates.table.agg(F.max("gain") > _TOLERANCE).first()[0]:
            break
    return estimates


def with_distance(points: DataFrame, estimates: Lookup, num_dims: int) -> DataFrame:
    """Add the Mahalanobis `distance` of each `point` from its group's best estimate, or null if there is none."""
    with_estimate = join_lookups(points, estimates).withColumn(
        "estimate", get("estimates", 0)
    )
    return _with_mahalanobis_distance(with_estimate, num_dims).select(
        *points.columns, "distance"
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile: the squared distance that covers `probability` of a normal distribution."""
    low, high = 0.0, 10.0 * dof + 100
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _chi_square_cdf(value: float, dof: int) -> float:
    powers = (dof / 2 + term for term in range(int(value) + 100))
    return math.fsum(
        math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
        for power in powers
    )


def _moment_terms(num_dims: int) -> dict[str, str]:
    products = {
        f"p{i}_{j}": f"point[{i}] * point[{j}]"
        for j, i in combinations_with_replacement(range(num_dims), 2)
    }
    return {"n": "1D", **{f"s{i}": f"point[{i}]" for i in range(num_dims)}, **products}


def _trimmed_moments(bins: DataFrame, num_dims: int, support: float) -> DataFrame:
    """Sum the nearest bins' moments per group and initialization, prorating the last bin to reach `support`."""
    window = Window.partitionBy("group", "start").orderBy("shell")
    total_rows = F.sum("n").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    with_counts = bins.repartition("group").withColumns(
        {"rows": total_rows, "inside": F.sum("n").over(window) - col("n")}
    )
    remaining = ceil(support * col("rows")) - col("inside")
    weighted = with_counts.filter(remaining > 0).withColumn(
        "weight", least(remaining / col("n"), lit(1.0))
    )
    sums = [expr(f"sum(weight * {name}) AS {name}") for name in _moment_terms(num_dims)]
    return weighted.groupBy("group", "start", "before", "rows").agg(*sums)


def _estimates_from_moments(
    moments: DataFrame, min_stddevs: Sequence[float], scale_expr: str
) -> Lookup:
    """Convert moments to a mean and the covariance's Cholesky factor, stored as a row-major packed lower triangle."""
    num_dims = len(min_stddevs)

    def build_residual_expr(i: int, j: int) -> str:
        covariance = f"{scale_expr} * (p{i}_{j} / n - s{i} * s{j} / n / n) + {min_stddevs[i] ** 2 * (i == j)}D"
        return " - ".join([covariance, *(f"l{i}_{k} * l{j}_{k}" for k in range(j))])

    for j in range(num_dims):
        off_diagonal = [
            f"({build_residual_expr(i, j)}) / l{j}_{j} AS l{i}_{j}"
            for i in range(j + 1, num_dims)
        ]
        moments = moments.selectExpr(
            "*", f"sqrt({build_residual_expr(j, j)}) AS l{j}_{j}"
        ).selectExpr("*", *off_diagonal)
    log_determinant = expr(" + ".join(f"2 * ln(l{i}_{i})" for i in range(num_dims)))
    estimate = struct(
        log_determinant.alias("log_determinant"),
        "start",
        array(*(expr(f"s{i} / n") for i in range(num_dims))).alias("mean"),
        array(*(f"l{i}_{j}" for i in range(num_dims) for j in range(i + 1))).alias(
            "factor"
        ),
    )
    groups = moments.groupBy("group").agg(
        sort_array(collect_list(estimate)).alias("estimates"),
        F.max(col("before") - log_determinant).alias("gain"),
        F.max("rows").cast("long").alias("rows"),
    )
    return build_group_lookup(groups, ["group"], "rows")


def _with_mahalanobis_distance(df: DataFrame, num_dims: int) -> DataFrame:
    """Solve `factor @ z = point - mean` by forward substitution and add the norm of z as `distance`."""
    for i in range(num_dims):
        *off_diagonal, diagonal = (
            f"estimate.factor[{i * (i + 1) // 2 + j}]" for j in range(i + 1)
        )
        residual = " - ".join(
            [
                f"point[{i}]",
                f"estimate.mean[{i}]",
                *(f"{entry} * z{j}" for j, entry in enumerate(off_diagonal)),
            ]
        )
        df = df.selectExpr("*", f"({residual}) / {diagonal} AS z{i}")
    return df.selectExpr(
        "*", f"sqrt({' + '.join(f'z{i} * z{i}' for i in range(num_dims))}) AS distance"
    )
