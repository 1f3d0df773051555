"""Prediction error metrics and rounding helpers for deterministic comparisons."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bround, col, count, sqrt, when

# Computed values are compared at this precision so that floating-point summation order never
# breaks a tie. Reported metrics use fewer decimals.
COMPARISON_DECIMALS = 9
REPORT_DECIMALS = 4


def round_for_comparison(value: Column | str) -> Column:
    """Round away floating-point noise before a value is ranked or tested against a threshold."""
    return F.round(value, COMPARISON_DECIMALS)


def round_for_report(value: Column | str) -> Column:
    """Round a value for a results table using half-even rounding."""
    return bround(value, REPORT_DECIMALS)


def prediction_error(
    label_col: str = "rating", prediction_col: str = "prediction"
) -> Column:
    """Return the prediction minus the label, or null if the prediction is missing."""
    return col(prediction_col) - col(label_col)


def mse(errors: Column) -> Column:
    """Return the mean squared error over the rows that have a prediction."""
    return avg(errors * errors)


def rmse(errors: Column) -> Column:
    """Return the root mean squared error over the rows that have a prediction."""
    return sqrt(mse(errors))


def mae(errors: Column) -> Column:
    """Return the mean absolute error over the rows that have a prediction."""
    return avg(F.abs(errors))


def strict_rmse(errors: Column) -> Column:
    """Return the RMSE, or null if any prediction is missing, so skipping hard rows cannot lower it."""
    return when(count(errors) == count("*"), rmse(errors))
