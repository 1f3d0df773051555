"""Descriptive aggregates of ratings.

Aggregations by a movie attribute first pre-aggregate per movie, so the movies table is joined to
one row per movie rather than to the individual ratings.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, isnotnull, lit, when

from halfstar.functions.metrics import round_for_comparison
from halfstar.functions.scores import is_on_scale
from halfstar.functions.times import nearest_week
from halfstar.operators.features import build_movie_features
from halfstar.operators.joins import join_lookup
from halfstar.operators.quantiles import as_fraction
from halfstar.operators.ranking import with_row_number
from halfstar.sources.scratch import materialize, materialize_with_totals
from halfstar.sources.tables import union_all

# A genre string is popular if it has at least this many ratings, or this fraction of all ratings.
POPULAR_COUNT = 50_000
POPULAR_MIN_COUNT = 0.005


def profile_datasets(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return each dataset's row count, and the count, distinct ids and mean of its valid ratings."""

    def null_if_invalid(column: str) -> Column:
        return when(is_on_scale(), col(column))

    return union_all(
        df.agg(
            lit(name).alias("dataset"),
            count("*").alias("n_rows"),
            count(null_if_invalid("rating")).alias("n_ratings"),
            count_distinct(null_if_invalid("user_id")).alias("n_users"),
            count_distinct(null_if_invalid("movie_id")).alias("n_movies"),
            avg(null_if_invalid("rating")).alias("mean_rating"),
        )
        for name, df in datasets.items()
    )


def user_stats(ratings: DataFrame) -> DataFrame:
    """Return the rating count, distinct movie count and mean rating per user."""
    return _id_stats(ratings, "user_id", count_distinct("movie_id").alias("n_movies"))


def movie_stats(ratings: DataFrame) -> DataFrame:
    """Return the rating count, distinct user count and mean rating per movie."""
    return _id_stats(ratings, "movie_id", count_distinct("user_id").alias("n_users"))


def score_distribution(ratings: DataFrame) -> DataFrame:
    """Return the frequency of each rating value, as a count and as a fraction of all ratings."""
    counts = ratings.groupBy("rating").agg(count("*").alias("n"))
    counts, totals = materialize_with_totals(counts, n=F.sum("n"))
    return counts.withColumn("share", col("n") / lit(totals["n"]))


def mean_by_week(ratings: DataFrame) -> DataFrame:
    """Return the count and mean rating per nearest week; unknown timestamps get a null week."""
    return _roll_up(_totals(ratings, nearest_week().alias("week")), "week")


def mean_by_period(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the count and mean rating per movie age; unknown release years get a null age."""
    per_movie = _totals(ratings, "movie_id").join(
        build_movie_features(movies), "movie_id", "left"
    )
    return _roll_up(per_movie, "rating_period")


def mean_by_genres(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the count and mean rating per full genre string; unmatched movies get null genres."""
    return _roll_up(
        _totals(ratings, "movie_id").join(movies, "movie_id", "left"), "genres"
    )


def popular_genres(
    ratings: DataFrame,
    movies: DataFrame,
    min_count: int = POPULAR_COUNT,
    min_fraction: float = POPULAR_MIN_COUNT,
) -> DataFrame:
    """Return genre strings with at least ``min_count`` ratings or ``min_fraction`` of the total."""
    genre_stats, totals = materialize_with_totals(
        mean_by_genres(ratings, movies), n=F.sum("n")
    )
    threshold = min(
        min_count, math.ceil((totals["n"] or 0) * as_fraction(min_fraction))
    )
    return genre_stats.filter(isnotnull("genres") & (col("n") >= threshold))


def rank_genres(genre_stats: DataFrame) -> DataFrame:
    """Add ``rank``, ordering genre strings by ascending mean rating."""
    with_sort_key = genre_stats.withColumn("_mean", round_for_comparison("mean_rating"))
    ranked = with_row_number(with_sort_key, "rank", "_mean", "genres")
    return ranked.select(*genre_stats.columns, col("rank").cast("int"))


def popular_genre_rows(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Filter ratings to popular genre strings, adding ``genres`` and ``genre_count``."""
    genre_counts = popular_genres(ratings, movies).select(
        "genres", col("n").alias("genre_count")
    )
    movie_lookup = materialize(
        movies.select("movie_id", "genres").join(genre_counts, "genres")
    )
    return join_lookup(ratings, movie_lookup, "movie_id", how="inner")


def popular_genres_by_week(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the count and mean rating per popular genre string and nearest week."""
    genre_ratings = popular_genre_rows(ratings, movies)
    return _roll_up(
        _totals(genre_ratings, "genres", nearest_week().alias("week")), "genres", "week"
    )


def _id_stats(ratings: DataFrame, key: str, distinct_count: Column) -> DataFrame:
    return ratings.groupBy(key).agg(
        count("*").alias("n"), distinct_count, avg("rating").alias("mean_rating")
    )


def _totals(ratings: DataFrame, *keys: Column | str) -> DataFrame:
    return ratings.groupBy(*keys).agg(
        count("*").alias("n"), F.sum("rating").alias("total")
    )


def _roll_up(totals: DataFrame, *keys: str) -> DataFrame:
    return totals.groupBy(*keys).agg(
        F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("mean_rating")
    )
