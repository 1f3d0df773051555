"""Evaluation of top-k recommendations against the movies users liked in a holdout set."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lit,
    try_divide,
    zeroifnull,
)

from halfstar.functions.scores import LIKE_THRESHOLD
from halfstar.operators.recommend import DEFAULT_NUM_RECOMMENDATIONS
from halfstar.session import map_concurrently
from halfstar.sources.schemas import ID_COLUMNS
from halfstar.sources.scratch import materialize, materialize_with_totals
from halfstar.sources.tables import union_all

Recommender = Callable[[DataFrame], DataFrame]


def evaluate_recommenders(
    recommenders: Mapping[str, Recommender],
    ratings: DataFrame,
    holdout: DataFrame,
    threshold: float = LIKE_THRESHOLD,
    k: int = DEFAULT_NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Compute hits, precision@k, mean recall@k and the distinct movie count per recommender.

    A hit is a recommended movie that is relevant: the user rated it above ``threshold`` in
    ``holdout`` and never in ``ratings``. Every user in ``ratings`` with a relevant movie is counted,
    even without recommendations. Each recommender receives only those users, to avoid extra work.
    """
    join_keys = list(ID_COLUMNS)
    liked_pairs = (
        holdout.filter(col("rating") > threshold).select(*join_keys).distinct()
    )
    rated_pairs = ratings.select(*join_keys).distinct()
    relevant = materialize(
        liked_pairs.join(rated_pairs, join_keys, "anti").withColumn("is_hit", lit(True))
    )
    users, totals = materialize_with_totals(
        relevant.groupBy("user_id")
        .agg(count("*").alias("n_liked"))
        .join(ratings.select("user_id").distinct(), "user_id")
    )
    n_users = lit(totals["rows"]).cast("bigint")

    def evaluate_method(method: str) -> DataFrame:
        recommendations = recommenders[method](users.select("user_id"))
        hits = count("is_hit")
        recall_sum = F.sum(expr("if(is_hit, 1 / n_liked, 0)"))
        return (
            recommendations.join(users, "user_id")
            .join(relevant, join_keys, "left")
            .agg(
                lit(method).alias("method"),
                n_users.alias("n_users"),
                hits.alias("n_hits"),
                try_divide(hits, k * n_users).alias(f"precision_at_{k}"),
                try_divide(zeroifnull(recall_sum), n_users).alias(f"recall_at_{k}"),
                count_distinct("movie_id").alias("n_movies"),
            )
        )

    return union_all(
        map_concurrently(ratings.sparkSession, evaluate_method, recommenders)
    )
