"""Recommend each user's top unrated movies without a user-movie cross join.

When all users share one movie ranking, each user gets the highest-ranked movies they have not
rated, at a cost linear in the number of ratings. For personalized rankings, user vectors are
multiplied by broadcast blocks of movie vectors, and each task emits only the top results.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from halfstar.functions.metrics import COMPARISON_DECIMALS, round_for_comparison
from halfstar.functions.scores import LIKE_THRESHOLD
from halfstar.operators import kernels
from halfstar.operators.joins import join_lookup
from halfstar.operators.ranking import top_k_per_group, with_row_number
from halfstar.operators.skew import repartition_for_parallelism
from halfstar.sources.schemas import ID_COLUMNS
from halfstar.sources.scratch import materialize, materialize_with_totals
from halfstar.sources.tables import union_all

DEFAULT_NUM_RECOMMENDATIONS = 10
# Page size for scanning the ranking, which bounds the size of the per-user arrays.
PAGE = 4096
# Number of values per broadcast block of movie vectors (32 MB).
BLOCK_NUMBERS = 4_000_000


def recommend_by_popularity(
    ratings: DataFrame,
    users: DataFrame | None = None,
    length: int = DEFAULT_NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Recommend each user's most popular unrated movies, by distinct user count.

    ``users`` defaults to all users in ``ratings``.
    """
    users = ratings.select("user_id").distinct() if users is None else users
    popularity = ratings.groupBy("movie_id").agg(
        count_distinct("user_id").alias("n_users")
    )
    candidates = _generate_unrated_candidates(
        users, ratings, materialize(popularity), "n_users", length
    )
    return _top_k_per_user(candidates, "n_users", length)


def recommend_by_additive_effects(
    users: DataFrame,
    movies: DataFrame,
    ratings: DataFrame,
    threshold: float = LIKE_THRESHOLD,
    length: int = DEFAULT_NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Recommend each user's unrated movies with the highest ``prediction`` above ``threshold``.

    The prediction is the ``score`` in ``movies`` plus the ``effect`` in ``users``.
    """
    movies = materialize(movies)
    candidates = _generate_unrated_candidates(
        users, ratings, movies, "score", length + _count_max_near_ties(movies)
    )
    predictions = candidates.withColumn(
        "prediction", round_for_comparison(col("score") + col("effect"))
    )
    return select_top_predictions(predictions, threshold, length)


def recommend_by_latent_factors(
    users: DataFrame,
    movies: DataFrame,
    ratings: DataFrame,
    threshold: float = LIKE_THRESHOLD,
    length: int = DEFAULT_NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Recommend each user's unrated movies with the highest ``prediction`` above ``threshold``.

    The prediction is the dot product of the ``vector`` columns in ``users`` and ``movies``.
    """
    n_blocks = math.ceil(
        (movies.agg(F.sum(size("vector"))).first()[0] or 1) / BLOCK_NUMBERS
    )
    movie_block = pmod(xxhash64("movie_id"), lit(n_blocks))

    def recommend_from_block(block: int) -> DataFrame:
        block_movies = movies.filter(movie_block == block).toArrow().sort_by("movie_id")
        broadcast = users.sparkSession.sparkContext.broadcast(block_movies)
        rated = ratings.filter(movie_block == block).groupBy("user_id")
        rated = rated.agg(collect_set("movie_id").alias("rated"))
        return (
            repartition_for_parallelism(users, "user_id")
            .join(rated, "user_id", "left")
            .mapInArrow(
                kernels.make_top_k_products_kernel(
                    broadcast, length, threshold, COMPARISON_DECIMALS
                ),
                "user_id BIGINT, movie_id BIGINT, prediction DOUBLE",
            )
        )

    return _top_k_per_user(
        union_all(map(recommend_from_block, range(n_blocks))), "prediction", length
    )


def select_top_predictions(
    predictions: DataFrame,
    threshold: float = LIKE_THRESHOLD,
    length: int = DEFAULT_NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Return each user's movies with the highest ``prediction`` strictly above ``threshold``."""
    return _top_k_per_user(
        predictions.filter(col("prediction") > threshold), "prediction", length
    )


def _top_k_per_user(candidates: DataFrame, score: str, length: int) -> DataFrame:
    ranked = top_k_per_group(candidates, length, "user_id", desc(score), "movie_id")
    return ranked.select(*ID_COLUMNS, "rank", score)


def _generate_unrated_candidates(
    users: DataFrame, ratings: DataFrame, movies: DataFrame, score: str, k: int
) -> DataFrame:
    """Generate candidates that include each user's top ``k`` unrated movies by ``score``."""
    ranking, totals = materialize_with_totals(
        with_row_number(movies, "place", desc(score), "movie_id")
    )
    n_movies = lit(totals["rows"])
    rank = col("place")
    page_start = col("first")
    rated_by_page = materialize(
        join_lookup(ratings.select(*ID_COLUMNS), ranking, "movie_id", how="inner")
        .groupBy("user_id", (rank - (rank - 1) % PAGE).alias("first"))
        .agg(collect_set("place").alias("taken"))
    )

    # If a user has rated n movies, their top k unrated movies are within the first n + k ranks.
    rated_counts = rated_by_page.groupBy("user_id").agg(
        F.sum(size("taken")).alias("n_rated")
    )
    max_rank = least(zeroifnull("n_rated") + k, n_movies)
    pages = (
        users.filter(n_movies > 0)
        .join(rated_counts, "user_id", "left")
        .withColumn("first", explode(sequence(lit(1), max_rank, lit(PAGE))))
        .join(rated_by_page, ["user_id", "first"], "left")
    )
    rated_ranks = coalesce("taken", array())
    scan_end = least(page_start + least(size(rated_ranks) + k, lit(PAGE)) - 1, n_movies)
    unrated_ranks = F.slice(
        array_except(sequence(page_start, scan_end), rated_ranks), 1, k
    )
    candidates = pages.select(*users.columns, explode(unrated_ranks).alias("place"))
    return join_lookup(candidates, ranking, "place", how="inner")


def _count_max_near_ties(movies: DataFrame) -> int:
    """Return the maximum number of movies whose differing scores could round to one prediction.

    These movies may swap ranks for some users, so that many extra candidates are needed. Scores
    this close share a bucket in at least one of two grids offset by half a bucket.
    """
    scaled = col("score") * (10**COMPARISON_DECIMALS / 4)
    buckets = posexplode(array(floor(scaled), floor(scaled + 0.5))).alias(
        "grid", "cell"
    )
    n_tied = when(F.min("score") < F.max("score"), count("*")).alias("tied")
    tie_counts = movies.select("score", buckets).groupBy("grid", "cell").agg(n_tied)
    return tie_counts.agg(F.max("tied")).first()[0] or 0
