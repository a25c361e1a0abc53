"""Regression metrics for any number of models, computed in a single aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, greatest, lit, sqrt, try_divide, when

from gaugeworks.functions.basic import column
from gaugeworks.operators.profile import variance

# Lower bound on the MAPE denominator, so zero labels are included without dividing by zero.
_EPSILON = 2.0**-52


def regression_metrics(
    df: DataFrame,
    num_inputs: Column | int,
    group_cols: Sequence[str] = (),
    label: str = "label",
    prediction: str = "prediction",
    adjust_for_rows: int | None = None,
) -> DataFrame:
    """Compute metrics per group, over the ``n`` rows with a non-null label and prediction.

    The metrics are ``mse``, ``rmse``, ``mape`` (as a fraction), ``r2``, ``adjusted_r2`` and
    ``relative_error`` (100 times the MSE divided by the minimum label). Undefined metrics are null.

    Args:
        num_inputs: the model's number of inputs, as a constant or a column.
        adjust_for_rows: the row count to use in adjusted R-squared instead of ``n``.
    """
    y = column(label)
    error = column(label) - column(prediction)
    n, mse = count("*"), avg(error * error)
    r2 = 1 - try_divide(mse, variance(y))
    sample_size = n if adjust_for_rows is None else lit(adjust_for_rows)
    dof = sample_size - F.max(lit(num_inputs)) - 1
    valid_df = df.filter(y.isNotNull() & column(prediction).isNotNull())
    return valid_df.groupBy(*map(column, group_cols)).agg(
        n.alias("n"),
        mse.alias("mse"),
        sqrt(mse).alias("rmse"),
        avg(F.abs(error) / greatest(F.abs(y), lit(_EPSILON))).alias("mape"),
        r2.alias("r2"),
        when(dof > 0, 1 - (1 - r2) * (sample_size - 1) / dof).alias("adjusted_r2"),
        try_divide(100 * mse, F.min(y)).alias("relative_error"),
    )
