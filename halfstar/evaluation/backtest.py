"""Expanding-window backtesting of the two-effect model to simulate production use."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    isnull,
    zeroifnull,
)

from halfstar.functions.metrics import rmse
from halfstar.functions.times import quarter_start
from halfstar.models.effects import DEFAULT_PENALTY
from halfstar.operators.joins import LookupTable, join_lookup, look_up_all
from halfstar.session import run_concurrently
from halfstar.sources.schemas import ID_COLUMNS
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import literal_table


def quarterly_backtest(
    ratings: DataFrame, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Evaluate each quarter after the first with a model fitted on all earlier ratings.

    Unseen users and movies get a zero effect and their rows are counted in ``n_cold``; ratings
    without a timestamp are dropped. The models for all quarters are fitted together: movie effects
    from quarterly totals, and user effects only for quarters in which the user has rows to score.
    """
    dated_ratings = ratings.select(
        *ID_COLUMNS, "rating", quarter_start().alias("quarter")
    ).dropna()
    movie_totals, user_quarters = run_concurrently(
        ratings.sparkSession,
        lambda: materialize(
            dated_ratings.groupBy("movie_id", "quarter").agg(
                count("*").alias("n"), F.sum("rating").alias("total")
            )
        ),
        lambda: materialize(
            dated_ratings.groupBy("user_id").agg(collect_set("quarter").alias("active"))
        ),
    )
    prior_stats = _compute_prior_stats(movie_totals)
    movie_scores = materialize(
        _compute_movie_scores(movie_totals, prior_stats, penalty)
    )

    prior_ratings = (
        join_lookup(dated_ratings, user_quarters, "user_id")
        .select(*dated_ratings.columns, explode("active").alias("quarter_start"))
        .filter("quarter < quarter_start")
    )
    user_effect = F.sum(col("rating") - col("movie_score")) / (count("*") + penalty)
    user_effects = materialize(
        join_lookup(prior_ratings, movie_scores, "movie_id", "quarter_start")
        .groupBy("user_id", "quarter_start")
        .agg(user_effect.alias("user_effect"))
    )

    scored = look_up_all(
        dated_ratings.withColumnRenamed("quarter", "quarter_start"),
        [
            LookupTable(prior_stats.drop("later"), ["quarter_start"]),
            LookupTable(movie_scores, ["movie_id", "quarter_start"]),
            LookupTable(user_effects, ["user_id", "quarter_start"]),
        ],
    ).filter("n_fit > 0")
    prediction = coalesce("movie_score", "mean") + zeroifnull("user_effect")
    return scored.groupBy("quarter_start", "n_fit").agg(
        count("*").alias("n_eval"),
        count_if(isnull("movie_score") | isnull("user_effect")).alias("n_cold"),
        rmse(prediction - col("rating")).alias("rmse"),
    )


def _compute_prior_stats(movie_totals: DataFrame) -> DataFrame:
    """For each quarter, return the count and mean of all prior ratings and the ``later`` quarters.

    Ten-digit Unix timestamps span about 2,500 quarters, which bounds the rows collected.
    """
    quarter_totals = sorted(
        movie_totals.groupBy("quarter").agg(F.sum("n"), F.sum("total")).collect()
    )
    start_dates = [start for start, _, _ in quarter_totals]
    rows, prior_count, prior_total = [], 0, 0.0
    for position, (start, n, total) in enumerate(quarter_totals, start=1):
        rows.append(
            (
                start,
                prior_count,
                prior_total / max(prior_count, 1),
                start_dates[position:],
            )
        )
        prior_count = prior_count + n
        prior_total = prior_total + total
    schema = "quarter_start DATE, n_fit BIGINT, mean DOUBLE, later ARRAY<DATE>"
    return literal_table(movie_totals.sparkSession, rows, schema)


def _compute_movie_scores(
    movie_totals: DataFrame, prior_stats: DataFrame, penalty: float
) -> DataFrame:
    """Compute the global mean plus the movie effect as of the start of each quarter."""
    prior_totals = (
        join_lookup(
            movie_totals,
            prior_stats.selectExpr("quarter_start AS quarter", "later"),
            "quarter",
        )
        .select("movie_id", "n", "total", explode("later").alias("quarter_start"))
        .groupBy("movie_id", "quarter_start")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    )
    n, mean = col("n"), col("mean")
    score = mean + (col("total") - n * mean) / (n + penalty)
    return join_lookup(
        prior_totals, prior_stats.select("quarter_start", "mean"), "quarter_start"
    ).select("movie_id", "quarter_start", score.alias("movie_score"))
