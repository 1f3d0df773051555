import logging

import duckdb
import numpy as np
import pytest

from halfstar.evaluation.neighborhoods import Audience
from halfstar.models.neighborhood import (
    ItemKNN,
    ItemKNNModel,
    Profiles,
    SparseUserKNN,
    UserKNN,
)
from halfstar.plans import neighborhoods
from tests.support import assert_same_rows, run_reference_query, create_df

MATRIX_SCHEMA = "user_id BIGINT, movie_id BIGINT, value DOUBLE"
TRAIN_RATINGS = {
    1: {1: 5, 2: 3, 3: 4},
    2: {1: 4, 2: 2, 4: 3.5},
    3: {2: 1, 3: 4.5, 4: 3},
    4: {1: 2, 2: 5, 3: 1, 4: 4},
}
KNOWN_RATINGS = {5: {1: 4.5, 2: 2, 4: 4}}

PREDICTION_ERRORS_SQL = """
WITH centred AS (
  SELECT *, avg(value) OVER (PARTITION BY user_id, role) AS user_mean, value - user_mean AS z
  FROM roles
),
trained AS (SELECT * FROM centred WHERE role = 'train'),
active AS (SELECT * FROM centred WHERE role = 'known'),
hidden AS (SELECT * FROM roles WHERE role = 'unknown'),
settings(method, size) AS (
  SELECT 'ubcf', * FROM range(50, 81, 5) UNION ALL SELECT 'ibcf', * FROM range(350, 701, 25)
),
{{neighborhood_predictions}}
{{hidden_cell_errors}}
"""


def cells(spark, ratings_by_user):
    return create_df(
        spark,
        MATRIX_SCHEMA,
        [
            (u, m, v)
            for u, ratings in ratings_by_user.items()
            for m, v in ratings.items()
        ],
    )


@pytest.fixture(scope="module")
def audience(spark):
    return Audience.of(cells(spark, TRAIN_RATINGS), cells(spark, KNOWN_RATINGS))


def test_user_knn_matches_worked_example(spark, audience):
    predictor = audience.predictor(UserKNN(k=4))
    expected_neighbors = [
        (2, 0.998625, 1),
        (1, 0.980581, 2),
        (3, 0.973417, 3),
        (4, -0.763763, 4),
    ]
    assert_same_rows(
        predictor.neighbors.select("neighbor_id", "similarity", "rank"),
        expected_neighbors,
        1e-6,
    )

    # The nearest neighbor has not rated movie 3, so it affects neither the numerator nor the denominator.
    pair_df = cells(spark, {5: {3: 0}})
    predictions_df = predictor.predict(pair_df, sizes=[1, 2, 3])
    assert_same_rows(predictions_df, [(5, 3, 2, 3.5, 1), (5, 3, 3, 4.330278, 2)], 1e-6)
    with pytest.raises(ValueError):
        predictor.predict(pair_df, sizes=[5])


def test_item_knn_matches_worked_example_on_both_code_paths(spark, audience):
    # User 5 has more than k ratings for the first model, but not for the second.
    for k in 2, 3:
        predictions_df = audience.predictor(ItemKNN(k)).predict(
            cells(spark, {5: {3: 0}}), sizes=[2]
        )
        assert_same_rows(predictions_df, [(5, 3, 2, 3.780109, 2)], 1e-6)


def test_save_and_load_preserves_predictions(spark, tmp_path):
    model = ItemKNN(k=2).fit(cells(spark, TRAIN_RATINGS))
    model.save(f"{tmp_path}/model")
    loaded_model = ItemKNNModel.load(f"{tmp_path}/model")
    input_df = create_df(
        spark, MATRIX_SCHEMA, [(1, 4, 0), (1, 4, 0), (2, 3, 0), (9, 1, 0)]
    )
    scored_rows = loaded_model.transform(input_df).collect()
    assert loaded_model.getK() == 2
    assert sorted(row.prediction is None for row in scored_rows) == [
        False,
        False,
        False,
        True,
    ]
    assert_same_rows(model.transform(input_df), scored_rows)


def test_sparse_user_knn_finds_exact_top_k_neighbors(spark):
    rng, k = np.random.default_rng(0), 5
    rated_mask = rng.random((300, 60)) < rng.uniform(0.1, 0.6, (300, 1))
    rated_mask[:, 0] = True
    ratings = np.where(rated_mask, rng.integers(1, 11, rated_mask.shape) / 2, np.nan)
    centered = np.nan_to_num(ratings - np.nanmean(ratings, axis=1, keepdims=True))
    unit_vectors = centered / np.maximum(
        np.linalg.norm(centered, axis=1, keepdims=True), 1e-6
    )
    overlap = (centered != 0).astype(int) @ (centered != 0).T
    similarities = (
        unit_vectors
        @ unit_vectors.T
        * overlap
        / (overlap + 25)
        * (1 - np.eye(len(centered)))
    ).round(9)
    expected = [
        (user, int(neighbor), rank, float(row[neighbor]))
        for user, row in enumerate(similarities)
        for rank, neighbor in enumerate(np.argsort(-row, kind="stable")[:k], 1)
        if row[neighbor] > 0
    ]

    rows = [
        (int(user), int(movie), float(ratings[user, movie]))
        for user, movie in np.argwhere(rated_mask)
    ]
    profiles = Profiles.of(create_df(spark, MATRIX_SCHEMA, rows))
    neighbors_df = SparseUserKNN(k).fit_profiles(profiles).for_users(profiles).neighbors
    assert_same_rows(
        neighbors_df.select("user_id", "neighbor_id", "rank", "similarity"), expected
    )


def test_full_matrix_user_knn_outperforms_mean_baselines(spark, large_dir):
    validation_pdf = (
        neighborhoods.ubcf_full_validation(spark, large_dir).toArrow().to_pandas()
    )
    scored_pdf = validation_pdf.dropna(subset="prediction")
    train_pdf = run_reference_query(large_dir, "valid_ratings")
    predictions = {
        "neighbors": scored_pdf.prediction,
        "user_mean": scored_pdf.user_id.map(train_pdf.groupby("user_id").rating.mean()),
        "overall_mean": train_pdf.rating.mean(),
    }
    rmse = {
        name: ((predicted - scored_pdf.rating) ** 2).mean() ** 0.5
        for name, predicted in predictions.items()
    }
    assert len(scored_pdf) >= 0.6 * len(validation_pdf)
    assert rmse["neighbors"] < min(rmse["user_mean"], rmse["overall_mean"])
