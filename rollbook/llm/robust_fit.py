"""Minimum covariance determinant (MCD) estimation for many cohorts at once, without sampling.

The MCD estimate is the mean and covariance of the fixed-size subset of a cohort whose covariance
has the smallest determinant. It is computed with the concentration steps (C-steps) of Rousseeuw and
Van Driessen: refit on the points nearest to the current estimate, and repeat while the determinant
decreases.

Each step is one aggregation. Points are aggregated into narrow distance bins (``shell``), so no
cohort is sorted or collected, and a task processes only one cohort's few hundred bins at a time.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from math import exp, lgamma, log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.corpus import store
from rollbook.operators.joins import join_groups
from rollbook.workspace import materialize_measuring

# An estimate has converged once a step reduces its log-determinant by less than this.
TOLERANCE = 1e-3

_SHELLS_PER_DOUBLING = 32
_ESTIMATE_SCHEMA = (
    "cohort long, start int, centre array<double>, whitening array<double>, "
    "log_determinant double, settled boolean"
)


def fit_cohorts(
    points: DataFrame, min_stddev: Sequence[float], support: float
) -> DataFrame:
    """Estimate the ``centre`` and ``whitening`` matrix per ``cohort`` from its ``point`` arrays.

    ``support`` is the fraction of points used in each estimate. ``min_stddev`` is squared and added
    to the covariance diagonal, since a coordinate that is constant across most points would
    otherwise make the covariance singular. Two initializations are tried, and the result with the
    smaller determinant is returned.
    """
    if not 0.5 <= support < 1:
        raise ValueError("The support must be at least a half, and less than all.")
    dimensions = len(min_stddev)
    # Consistency correction: the nearest points of a normal sample underestimate its covariance.
    cutoff = chi_square_quantile(support, dimensions)
    consistency_factor = support / _chi_square_cdf(cutoff, dimensions + 2)

    def update_estimate(bins: pd.DataFrame) -> pd.DataFrame:
        return _concentration_step(
            np.square(min_stddev), support, consistency_factor, bins
        )

    coordinates = [f"point[{i}]" for i in range(dimensions)]
    products = [
        " * ".join(pair) for pair in combinations_with_replacement(coordinates, 2)
    ]
    moments = F.expr(
        f"array({', '.join(f'sum({x})' for x in ['1D', *coordinates, *products])})"
    )
    distance_bin = F.floor(
        F.log2(squared_mahalanobis_distance(dimensions) + 1e-3) * _SHELLS_PER_DOUBLING
    )

    estimates = store(_initial_estimates(points, min_stddev))
    while True:
        updated = (
            join_groups(points, estimates.where("NOT settled"), ["cohort"])
            .groupBy("cohort", "start", distance_bin.alias("shell"))
            .agg(moments.alias("moments"), F.max("log_determinant").alias("before"))
            .groupBy("cohort", "start")
            .applyInPandas(update_estimate, _ESTIMATE_SCHEMA)
        )
        estimates, metrics = materialize_measuring(
            estimates.where("settled").unionByName(updated),
            moving=F.count_if(~F.col("settled")),
        )
        if not metrics["moving"]:
            break
    best = F.min(F.struct("log_determinant", "start", "centre", "whitening")).alias(
        "best"
    )
    return (
        estimates.groupBy("cohort")
        .agg(best)
        .select("cohort", "best.centre", "best.whitening")
    )


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``point`` under its cohort's estimate."""
    whitened_coords = [
        " + ".join(
            f"whitening[{i * dimensions + j}] * (point[{j}] - centre[{j}])"
            for j in range(i + 1)
        )
        for i in range(dimensions)
    ]
    return F.expr(" + ".join(f"pow({coord}, 2)" for coord in whitened_coords))


def chi_square_quantile(share: float, dimensions: int) -> float:
    """Compute the chi-square quantile (inverse CDF) at probability ``share`` by bisection."""
    low, high = 0.0, 10.0 * dimensions + 100
    while high - low > 1e-9:
        mid = (low + high) / 2
        is_below = _chi_square_cdf(mid, dimensions) < share
        low, high = (mid, high) if is_below else (low, mid)
    return high


def _chi_square_cdf(x: float, dimensions: int) -> float:
    powers = (dimensions / 2 + term for term in range(int(x) + 50))
    return sum(exp(power * log(x / 2) - x / 2 - lgamma(power + 1)) for power in powers)


def _initial_estimates(points: DataFrame, min_stddev: Sequence[float]) -> DataFrame:
    """Build two initial estimates per cohort, one at the medians and one at the means.

    Values are rounded before taking the median to bound its memory usage.
    """
    axes = range(len(min_stddev))

    def build_estimate(center_sql: str, variance_sql: str) -> Column:
        scales = [
            f"1 / sqrt({variance_sql.format(i)} + {min_stddev[i] ** 2}D)" for i in axes
        ]
        whitening = [scales[i] if i == j else "0D" for i in axes for j in axes]
        return F.expr(
            f"struct(array({', '.join(map(center_sql.format, axes))}) AS centre, "
            f"array({', '.join(whitening)}) AS whitening)"
        )

    estimates = F.array(
        build_estimate("median(rint(point[{}] * 100) / 100)", "0D"),
        build_estimate("avg(point[{}])", "var_pop(point[{}])"),
    )
    return (
        points.groupBy("cohort")
        .agg(estimates.alias("starts"))
        .select("cohort", F.posexplode("starts").alias("start", "estimate"))
        .selectExpr(
            "cohort",
            "start",
            "estimate.*",
            "double('inf') AS log_determinant",
            "false AS settled",
        )
    )


def _concentration_step(
    min_variance: np.ndarray,
    support: float,
    consistency_factor: float,
    bins: pd.DataFrame,
) -> pd.DataFrame:
    """Refit the estimate on the nearest distance bins, giving the boundary bin partial weight."""
    dimensions = len(min_variance)
    moments = np.stack(bins.sort_values("shell")["moments"].to_list())
    counts = moments[:, 0]
    support_size = np.ceil(support * counts.sum())
    means = (
        np.clip((support_size - (counts.cumsum() - counts)) / counts, 0, 1)
        @ moments
        / support_size
    )

    center = means[1 : dimensions + 1]
    products = np.zeros((dimensions, dimensions))
    rows, columns = np.triu_indices(dimensions)
    products[rows, columns] = products[columns, rows] = means[dimensions + 1 :]
    covariance = consistency_factor * (products - np.outer(center, center)) + np.diag(
        min_variance
    )
    log_determinant = np.linalg.slogdet(covariance).logabsdet
    return bins.iloc[:1][["cohort", "start"]].assign(
        centre=[center],
        whitening=[np.linalg.inv(np.linalg.cholesky(covariance)).ravel()],
        log_determinant=log_determinant,
        settled=bins["before"].iloc[0] - log_determinant < TOLERANCE,
    )
