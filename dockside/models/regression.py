"""Per-system ridge regression of utilization on the weather metrics.

Means and covariances are sufficient statistics for a ridge fit. They are ordinary aggregates, so all systems
are fitted in one pass regardless of skew, and only a 4 x 4 linear solve per system runs in Python.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockside.functions.rules import METRICS

COEFFICIENTS = ("intercept", *(f"{metric}_slope" for metric in METRICS))

_REGRESSION_COLUMNS = (*METRICS, "utilization_rate")


def fit(observations: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Fit one model per ``system_id``, minimizing squared error plus ``penalty`` times the sum of squared slopes."""
    output_fields = [*COEFFICIENTS, "rmse"]

    @F.arrow_udf(", ".join(f"{name} double" for name in output_fields))
    def solve(counts: pa.Array, means: pa.Array, covariances: pa.Array) -> pa.Array:
        num_variables = len(_REGRESSION_COLUMNS)
        mean = means.flatten().to_numpy().reshape(-1, num_variables)
        covariance = (
            covariances.flatten().to_numpy().reshape(-1, num_variables, num_variables)
        )
        ridge = np.eye(num_variables - 1) * (penalty / counts.to_numpy())[:, None, None]
        slopes = np.linalg.solve(
            covariance[:, :-1, :-1] + ridge, covariance[:, :-1, -1:]
        )[:, :, 0]
        residual_weights = np.column_stack([-slopes, np.ones(len(slopes))])
        mse = np.einsum("si,sij,sj->s", residual_weights, covariance, residual_weights)
        columns = [
            (residual_weights * mean).sum(axis=1),
            *slopes.T,
            np.sqrt(np.maximum(mse, 0)),
        ]
        return pa.StructArray.from_arrays(columns, output_fields)

    covariances = [
        F.covar_pop(*sorted((row, column)))
        for row in _REGRESSION_COLUMNS
        for column in _REGRESSION_COLUMNS
    ]
    moments_df = observations.groupBy("system_id").agg(
        F.count("*").alias("observations"),
        F.array(*map(F.avg, _REGRESSION_COLUMNS)).alias("means"),
        F.array(*covariances).alias("covariances"),
    )
    fitted_df = moments_df.withColumn(
        "model", solve("observations", "means", "covariances")
    )
    return fitted_df.select("system_id", "observations", "model.*")
