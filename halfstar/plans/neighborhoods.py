"""Queries for user-based (UBCF) and item-based (IBCF) collaborative filtering.

Unless stated otherwise, models are trained on the dense core and predict ratings for new users.
"""

from pyspark.sql import DataFrame, SparkSession

from halfstar.evaluation.neighborhoods import (
    NEIGHBORHOOD_SIZE_GRIDS,
    Audience,
    evaluate_accuracy,
    compare_with_baselines,
    validate_on_whole_matrix,
)
from halfstar.evaluation.tuning import mark_best
from halfstar.jobs.collaborative import (
    cross_validate_neighborhoods,
    evaluate_neighborhoods,
    tune_neighborhoods,
)
from halfstar.models.additive import fit_effects
from halfstar.models.effects import TWO_FACTORS
from halfstar.models.neighborhood import (
    SPARSE_SHRINKAGE,
    USER_NEIGHBORS,
    ItemKNN,
    ItemKNNModel,
    Profiles,
    SparseUserKNN,
    UserKNN,
)
from halfstar.models.persistence import model_path
from halfstar.models.user_index import UserIndexModel
from halfstar.operators.approximate_similarity import (
    approximate_neighbors,
    sampled_similarities,
)
from halfstar.operators.block_index import build_index
from halfstar.operators.block_search import all_similar
from halfstar.operators.joins import join_lookup
from halfstar.operators.matrix import average_ratings_per_pair, sum_ratings_per_pair
from halfstar.operators.measures import SharedCosine, ShrunkenCosine
from halfstar.operators.similarity import compute_pairwise_similarities
from halfstar.plans.inputs import DataFolder
from halfstar.session import run_concurrently
from halfstar.sources.scratch import (
    materialize,
    scratch_folder,
    short_lived_shuffles,
    tidy,
)

HIGH_SIMILARITY_CRITERIA = SharedCosine(at_least=0.8, min_shared=10)

_MOVIE_PAIR_RENAMES = {"id": "movie_a", "neighbor_id": "movie_b"}


@tidy
def user_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each new user, find all users with cosine similarity >= 0.8 over 10+ co-rated movies."""
    data = DataFolder(spark, data_dir)
    train_profiles, query_profiles = Audience.of(
        data.cells(), sum_ratings_per_pair(data.ratings("newcomer_ratings"))
    )
    matches = all_similar(
        build_index(train_profiles.user_vectors(), HIGH_SIMILARITY_CRITERIA),
        query_profiles.user_vectors(),
    )
    return matches.pairs.withColumnRenamed("id", "user_id")


@tidy
def whole_matrix_neighbors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save an index of the full matrix and query it for each holdout user's top 80 neighbors."""
    data = DataFolder(spark, data_dir)
    output_dir = output_dir or scratch_folder(spark, "user-index")
    with short_lived_shuffles(spark):
        user_vectors = Profiles.of(
            average_ratings_per_pair(data.ratings())
        ).user_vectors()
        index = build_index(user_vectors, ShrunkenCosine(SPARSE_SHRINKAGE))
    UserIndexModel.of(index, USER_NEIGHBORS).save_in(output_dir)
    holdout_users = materialize(
        data.ratings("holdout_ratings").selectExpr("user_id AS id").distinct()
    )
    model = UserIndexModel.load(model_path(output_dir))
    return model.transform(
        join_lookup(user_vectors, holdout_users, "id", how="semi")
    ).withColumnRenamed("id", "user_id")


@tidy
def user_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 80 most similar core users for each new user."""
    return DataFolder(spark, data_dir).newcomers().predictor(UserKNN()).neighbors


@tidy
def approx_user_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to 80 approximate nearest neighbors per user within the dense core."""
    user_vectors = Profiles.of(DataFolder(spark, data_dir).core()).user_vectors()
    return approximate_neighbors(user_vectors, USER_NEIGHBORS).withColumnRenamed(
        "id", "user_id"
    )


@tidy
def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cosine similarity for each pair of core movies over the users who rated both."""
    movie_vectors = Profiles.of(DataFolder(spark, data_dir).core()).movie_vectors()
    return compute_pairwise_similarities(movie_vectors).withColumnsRenamed(
        _MOVIE_PAIR_RENAMES
    )


@tidy
def approx_item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cosine similarity for core movie pairs, sampling users when many rated both."""
    movie_vectors = Profiles.of(DataFolder(spark, data_dir).core()).movie_vectors()
    return sampled_similarities(movie_vectors).withColumnsRenamed(_MOVIE_PAIR_RENAMES)


@tidy
def item_neighbors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the IBCF model, and return each core movie's 700 nearest neighbors."""
    output_dir = output_dir or scratch_folder(spark, "item-neighbors")
    ItemKNN().fit(DataFolder(spark, data_dir).core()).save_in(output_dir)
    return ItemKNNModel.load(model_path(output_dir)).neighbors


@tidy
def ubcf_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each new user's unrated core movies using ratings from the most similar users."""
    return (
        DataFolder(spark, data_dir).newcomers().predictor(UserKNN()).predict_unrated()
    )


@tidy
def ibcf_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each new user's unrated core movies using their own ratings of similar movies."""
    return (
        DataFolder(spark, data_dir).newcomers().predictor(ItemKNN()).predict_unrated()
    )


@tidy
def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute UBCF and IBCF error metrics on the new users' holdout ratings."""
    return evaluate_accuracy(
        *_load_new_users_and_holdout(DataFolder(spark, data_dir))
    ).drop("size")


@tidy
def ubcf_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate UBCF on the new users' holdout ratings with 50 to 80 neighbors."""
    return _sweep_neighborhood_sizes(DataFolder(spark, data_dir), "ubcf")


@tidy
def ibcf_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate IBCF on the new users' holdout ratings with 350 to 700 neighbors."""
    return _sweep_neighborhood_sizes(DataFolder(spark, data_dir), "ibcf")


@tidy
def compare_model_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare neighborhood and additive models on the same holdout entries."""
    data = DataFolder(spark, data_dir)
    observed_ratings = data.ratings().unionByName(data.ratings("newcomer_ratings"))
    (new_users, holdout), additive_model = run_concurrently(
        spark,
        lambda: _load_new_users_and_holdout(data),
        lambda: fit_effects(observed_ratings, TWO_FACTORS),
    )
    return compare_with_baselines(new_users, holdout, additive_model)


@tidy
def neighborhood_model_evaluation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate UBCF and IBCF on entries held out from 25% of the core users."""
    ratings = DataFolder(spark, data_dir).ratings()
    output_dir = output_dir or scratch_folder(spark, "neighborhoods")
    return evaluate_neighborhoods(ratings, output_dir).drop("is_best")


@tidy
def neighborhood_size_tuning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate each neighborhood size on held-out core entries and flag the best sizes."""
    ratings = DataFolder(spark, data_dir).ratings()
    output_dir = output_dir or scratch_folder(spark, "neighborhoods")
    tuning_results = tune_neighborhoods(ratings, output_dir)
    return tuning_results.drop("core_users", "core_movies", "mse", "mae")


@tidy
def neighborhood_cross_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate UBCF and IBCF over four folds of core users."""
    ratings = DataFolder(spark, data_dir).ratings()
    output_dir = output_dir or scratch_folder(spark, "neighborhoods")
    return cross_validate_neighborhoods(ratings, output_dir)


@tidy
def ubcf_full_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict warm-start holdout ratings from the 80 most similar users in the full matrix."""
    data = DataFolder(spark, data_dir)
    cells = average_ratings_per_pair(data.ratings())
    return validate_on_whole_matrix(
        SparseUserKNN(), cells, data.ratings("holdout_ratings")
    )


@tidy
def ibcf_full_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict warm-start holdout ratings from 700 exact movie neighbors in the full matrix."""
    data = DataFolder(spark, data_dir)
    return validate_on_whole_matrix(
        ItemKNN(), data.cells(), data.ratings("holdout_ratings")
    )


def _load_new_users_and_holdout(data: DataFolder) -> tuple[Audience, DataFrame]:
    new_users = data.newcomers()
    return new_users, new_users.hidden_cells(data.ratings("holdout_ratings"))


def _sweep_neighborhood_sizes(data: DataFolder, method: str) -> DataFrame:
    tuning_results = evaluate_accuracy(
        *_load_new_users_and_holdout(data), {method: NEIGHBORHOOD_SIZE_GRIDS[method]}
    )
    return mark_best(tuning_results, "method", "size").drop("method", "mse", "mae")
