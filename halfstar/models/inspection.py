"""Best, worst and recommended movie lists derived from an additive model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    posexplode,
    signum,
    sort_array,
    struct,
)

from halfstar.functions.metrics import round_for_comparison
from halfstar.functions.scores import LIKE_THRESHOLD
from halfstar.models.additive import AdditiveEffectsModel
from halfstar.models.effects import DEFAULT_PENALTY, Variant, fit_variants
from halfstar.operators.features import enrich, build_movie_features, with_titles
from halfstar.operators.recommend import (
    DEFAULT_NUM_RECOMMENDATIONS,
    recommend_by_additive_effects,
)

DEFAULT_TOP_N = 10


def compute_movie_effects(
    ratings: DataFrame, movies: DataFrame, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Return each rated movie's title, rating count ``n``, and raw and regularized effects."""
    raw = Variant(("movie_id",))
    regularized = Variant(("movie_id",), penalty)
    fitted = fit_variants(ratings, [raw, regularized])
    return with_titles(fitted.tables["movie_id"], movies).select(
        "movie_id",
        "title",
        "n",
        round_for_comparison(expr(fitted.deviation_sql(raw))).alias("raw_effect"),
        round_for_comparison(expr(fitted.deviation_sql(regularized))).alias(
            "reg_effect"
        ),
    )


def get_extreme_effects(
    effects: DataFrame, effect_col: str, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the ``top_n`` best and worst rows of :func:`compute_movie_effects`, breaking ties by lowest id."""
    movies = effects.select("movie_id", "title", "n", col(effect_col).alias("effect"))

    def rank_movies(label: str, sort_key: Column) -> DataFrame:
        top_movies = (
            movies.withColumn("order", sort_key)
            .orderBy("order", "movie_id")
            .limit(top_n)
        )
        collected = top_movies.agg(
            sort_array(collect_list(struct("order", *movies.columns)))
        )
        return collected.select(
            posexplode(collected[0]).alias("place", "movie")
        ).select(
            lit(label).alias("side"),
            (col("place") + 1).alias("rank"),
            *(f"movie.{column}" for column in movies.columns),
            signum("movie.effect").cast("int").alias("effect_sign"),
        )

    return rank_movies("best", -col("effect")).unionByName(
        rank_movies("worst", col("effect"))
    )


def recommend(
    model: AdditiveEffectsModel,
    ratings: DataFrame,
    movies: DataFrame,
    users: DataFrame | None = None,
    threshold: float = LIKE_THRESHOLD,
    num_recommendations: int = DEFAULT_NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Return the top movies not yet rated in ``ratings`` for the model's users, or those in ``users``.

    Scores use only the user, movie and movie property effects. The week effect is excluded because
    it is unknown when a movie will be watched.
    """
    candidates = enrich(
        model.tables["movie_id"].select("movie_id"), build_movie_features(movies)
    )
    tables = {
        name: table
        for name, table in model.tables.items()
        if name in candidates.columns
    }
    movie_model = AdditiveEffectsModel(tables, **model.constants).with_cold_start(
        "zero"
    )
    movie_scores = movie_model.transform(candidates).selectExpr(
        "movie_id", "prediction AS score"
    )

    user_effects = model.tables["user_id"].select("user_id", "effect")
    if users is not None:
        user_effects = user_effects.join(users, "user_id", "semi")
    return recommend_by_additive_effects(
        user_effects, movie_scores, ratings, threshold, num_recommendations
    )
