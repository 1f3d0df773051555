"""Build model features from the ratings and the movie catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from halfstar.functions.times import nearest_week
from halfstar.functions.titles import release_year, strip_year
from halfstar.operators.joins import join_lookup
from halfstar.operators.ranking import with_row_number
from halfstar.session import run_concurrently
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import union_all

# Reference year for a movie's age, regardless of when the rating was made.
AS_OF_YEAR = 2009


def enrich(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Left join the catalogue onto the ratings; its columns are null for unmatched movies."""
    return join_lookup(ratings, movies, "movie_id")


def build_movie_features(movies: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Move the year from each title into ``release_year`` and add the movie's age."""
    return movies.select(
        "movie_id",
        strip_year().alias("title"),
        "genres",
        release_year().alias("release_year"),
        (as_of_year - release_year()).alias("rating_period"),
    )


def with_features(
    ratings: DataFrame, movies: DataFrame, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Add the columns of :func:`build_movie_features` and the rating's nearest ``week``.

    Titles are parsed before the join, once per movie rather than once per rating.
    """
    return enrich(ratings, build_movie_features(movies, as_of_year)).withColumn(
        "week", nearest_week()
    )


def with_titles(per_movie: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``title``, without its year, to a table with one row per movie."""
    return per_movie.join(
        build_movie_features(movies).select("movie_id", "title"), "movie_id", "left"
    )


def encode_levels(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Label-encode users, movies and genre strings, each in sorted order starting from 1.

    Returns ``factor``, the value as a string in ``level``, its ``code`` and its rating count ``n``.
    """

    def encode(factor: str, counts: DataFrame, key: str) -> DataFrame:
        return with_row_number(counts, "code", key).select(
            lit(factor).alias("factor"),
            col(key).cast("string").alias("level"),
            "code",
            "n",
        )

    user_counts = ratings.groupBy("user_id").agg(count("*").alias("n"))
    movie_counts = materialize(ratings.groupBy("movie_id").agg(count("*").alias("n")))
    counts_with_genres = movie_counts.join(
        movies.filter("genres IS NOT NULL"), "movie_id"
    )
    genre_counts = counts_with_genres.groupBy("genres").agg(F.sum("n").alias("n"))
    return union_all(
        run_concurrently(
            ratings.sparkSession,
            lambda: encode("user", user_counts, "user_id"),
            lambda: encode("movie", movie_counts, "movie_id"),
            lambda: encode("genres", genre_counts, "genres"),
        )
    )
