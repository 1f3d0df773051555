"""Cold-start tests for users and movies absent from the training data."""

import duckdb
import numpy as np
import pytest

from halfstar.jobs.latent import fold_in_users
from halfstar.models.additive import fit_effects
from halfstar.models.effects import DEFAULT_PENALTY, TWO_FACTORS
from halfstar.models.factorization import (
    DEFAULT_VECTOR_PENALTY,
    MatrixFactorizationModel,
)
from halfstar.operators import content
from halfstar.operators.content import recommend_by_genres
from halfstar.plans import recommendations
from halfstar.plans.inputs import DataFolder
from halfstar.sources.schemas import MOVIES
from tests.support import assert_same_rows, create_df, create_ratings_df


@pytest.mark.parametrize("block_bytes", [content.BLOCK_BYTES, 50])
def test_genre_recommendations_include_cold_start_movies(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(content, "BLOCK_BYTES", block_bytes)
    genres_by_movie = {
        1: "A|B",
        2: "A",
        3: "B|A|A|",
        4: "B",
        5: "a| A",
        6: None,
        7: "",
        8: "A",
    }
    movies_df = create_df(
        spark,
        MOVIES,
        [(movie, None, genres) for movie, genres in genres_by_movie.items()],
    )
    # User 1's genre profile is A=2, B=1. The other users have no liked movies with a genre.
    rows = [
        (1, 1, 4.0),
        (1, 1, 4.0),
        (1, 1, 1.0),
        (1, 2, 5.0),
        (1, 99, 5.0),
        (2, 1, 3.5),
        (3, 6, 5.0),
    ]
    expected = [(1, 3, 1, 3 / 10**0.5), (1, 8, 2, 2 / 5**0.5), (1, 4, 3, 1 / 5**0.5)]
    assert_same_rows(
        recommend_by_genres(create_ratings_df(spark, rows), movies_df), expected
    )


def test_fold_in_matches_ridge_solution_and_leaves_saved_model_unchanged(
    spark, tmp_path
):
    vectors = np.random.default_rng(0).normal(size=(4, 6))
    rows = [
        (movie, movie / 10, vector.tolist()) for movie, vector in enumerate(vectors)
    ]
    movie_factors_df = create_df(
        spark, "movie_id BIGINT, offset DOUBLE, vector ARRAY<DOUBLE>", rows
    )
    tables = {
        "movie": movie_factors_df,
        "user": movie_factors_df.withColumnRenamed("movie_id", "user_id"),
    }
    MatrixFactorizationModel(tables, mean=3.0).save(
        str(model_path := tmp_path / "model")
    )
    original_files = {
        path: path.read_bytes() for path in model_path.rglob("*") if path.is_file()
    }

    user_ratings = [(1, 0, 5.0), (1, 0, 5.0), (1, 2, 1.0)]
    other_ratings = [(1, 77, 0.5), (2, 0, 1.0), (3, 77, 4.0)]
    fold_in_users(
        str(model_path),
        create_ratings_df(spark, user_ratings + other_ratings),
        str(tmp_path),
    )

    design_matrix = np.array([[1, *vectors[movie]] for _, movie, _ in user_ratings])
    targets = [rating - 3.0 - movie / 10 for _, movie, rating in user_ratings]
    penalty = np.diag([DEFAULT_PENALTY] + [DEFAULT_VECTOR_PENALTY] * 6)
    expected = np.linalg.solve(
        design_matrix.T @ design_matrix + penalty, design_matrix.T @ targets
    )
    new_user_rows = duckdb.sql(
        f"FROM '{tmp_path}/new_users/*.parquet' ORDER BY user_id"
    ).fetchall()
    assert [row[0] for row in new_user_rows] == [1, 2]
    assert [new_user_rows[0][1], *new_user_rows[0][2]] == pytest.approx(expected)
    assert original_files == {
        path: path.read_bytes() for path in model_path.rglob("*") if path.is_file()
    }


def test_fold_in_outperforms_additive_model_trained_with_new_users(spark, large_dir):
    data = DataFolder(spark, large_dir)
    scored_df = recommendations.fold_in_newcomers(spark, large_dir).withColumnRenamed(
        "prediction", "folded"
    )
    additive_model = fit_effects(
        data.ratings().unionByName(data.ratings("newcomer_ratings")), TWO_FACTORS
    )
    scored_pdf = additive_model.transform(scored_df).toArrow().to_pandas()
    fold_in_rmse, additive_rmse = (
        ((scored_pdf[column] - scored_pdf.rating) ** 2).mean() ** 0.5
        for column in ("folded", "prediction")
    )
    assert len(scored_pdf) >= 500 and fold_in_rmse <= 0.98 * additive_rmse
