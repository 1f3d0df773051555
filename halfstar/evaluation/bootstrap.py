"""Bootstrap confidence interval for the RMSE, computed in a single pass over the errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, percentile, sqrt

from halfstar.functions.metrics import prediction_error
from halfstar.operators.sampling import DEFAULT_SEED, ROW_KEY, ticket, with_row_keys
from halfstar.sources.scratch import materialize_with_totals

N_BUCKETS = 2048
N_RESAMPLES = 2000


def bootstrap_rmse_interval(
    predictions: DataFrame,
    confidence: float = 0.95,
    n_resamples: int = N_RESAMPLES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the exact RMSE of the ``n`` scored rows and its bootstrap percentile interval.

    Rows are randomly assigned to a fixed number of buckets, and the bucket totals are resampled
    with replacement. Their sums vary like those of resampled rows, but the cost of a resample is
    independent of the row count.
    """
    errors = predictions.select(prediction_error().alias("error")).dropna()
    buckets, totals = materialize_with_totals(
        with_row_keys(errors)
        .groupBy(_assign_bucket(seed, "bucket", ROW_KEY))
        .agg(count("*").alias("n"), F.sum(col("error") ** 2).alias("squares")),
        n=F.sum("n"),
        rmse=_pooled_rmse(),
    )
    draws = predictions.sparkSession.range(n_resamples * N_BUCKETS).select(
        expr(f"id div {N_BUCKETS} AS resample"), _assign_bucket(seed, "resample", "id")
    )
    # Safe to broadcast: the table has at most N_BUCKETS rows.
    resampled = draws.join(broadcast(buckets), "bucket").groupBy("resample")
    tail_prob = (1 - confidence) / 2
    return resampled.agg(_pooled_rmse().alias("resampled")).agg(
        lit(totals["n"] or 0).cast("bigint").alias("n"),
        lit(totals["rmse"]).cast("double").alias("rmse"),
        percentile("resampled", tail_prob).alias("rmse_low"),
        percentile("resampled", 1 - tail_prob).alias("rmse_high"),
    )


def _assign_bucket(seed: int, salt: str, key_col: str) -> Column:
    return (ticket(seed, salt, key_col) % N_BUCKETS).alias("bucket")


def _pooled_rmse() -> Column:
    return sqrt(F.sum("squares") / F.sum("n"))
