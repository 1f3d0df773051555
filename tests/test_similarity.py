import numpy as np
import pytest
from halfstar.operators.similarity import (
    TileSizes,
    nearest_neighbors,
    compute_pairwise_similarities,
)
from halfstar.plans import neighborhoods
from tests.support import assert_same_rows, run_reference_query, create_df

TILE_CONFIGS = {
    "one block": TileSizes(),
    "several blocks": TileSizes(entries=400, ids=60),
    "sharded features": TileSizes(features=8, ids=100),
    "waves": TileSizes(first_wave=2),
    "sharded waves": TileSizes(first_wave=8, features=16),
}


def random_matrix(n_rows: int, n_cols: int, density: np.ndarray | float) -> np.ndarray:
    """Generate random rating deviations in half-star steps, with NaN for missing entries."""
    rng = np.random.default_rng(3)
    values = rng.integers(-4, 5, (n_rows, n_cols)) / 2
    return np.where(rng.random((n_rows, n_cols)) < density, values, np.nan)


def matrix_to_df(spark, matrix: np.ndarray):
    entries = [
        (int(i), int(j), matrix[i, j]) for i, j in np.argwhere(~np.isnan(matrix))
    ]
    return create_df(spark, "id BIGINT, feature BIGINT, z DOUBLE", entries)


def shared_feature_cosines(
    matrix: np.ndarray,
) -> dict[tuple[int, int], tuple[float, int]]:
    cosines = {}
    for i, j in np.ndindex(len(matrix), len(matrix)):
        a, b = matrix[[i, j]][:, ~np.isnan(matrix[i] + matrix[j])]
        if i != j and min(a @ a, b @ b) >= 1e-12:
            cosines[i, j] = round(float(a @ b / np.sqrt((a @ a) * (b @ b))), 9), len(a)
    return cosines


def check_neighbors_and_get_recall(
    neighbor_lists, ids: list[int], matrix: np.ndarray, k: int
) -> float:
    """Validate neighbor lists against exact full-vector cosine similarities and return recall@k."""
    filled = np.nan_to_num(matrix)
    norms = np.linalg.norm(filled, axis=1, keepdims=True)
    unit_vectors = filled / np.where(norms < 1e-6, np.inf, norms)
    cosines = np.maximum(unit_vectors @ unit_vectors.T, 0) * (1 - np.eye(len(ids)))
    row_index = {key: position for position, key in enumerate(ids)}

    assert sorted(row[0] for row in neighbor_lists) == ids
    for key, neighbors, scores in neighbor_lists:
        assert len(set(neighbors)) == len(neighbors) <= k and all(
            score > 0 for score in scores
        )
        assert scores == pytest.approx(
            [cosines[row_index[key], row_index[n]] for n in neighbors], abs=2e-9
        )
        ranking = [(-score, neighbor) for score, neighbor in zip(scores, neighbors)]
        assert ranking == sorted(ranking)
    top_k = np.sort(cosines)[:, -k:]
    hits = sum(
        np.sum(np.array(scores) >= top_k[row_index[key], 0] - 2e-9)
        for key, _, scores in neighbor_lists
    )
    return hits / np.sum(top_k > 5e-10)


# Feature 0 is in every vector and later features are increasingly sparse. The last row is a zero vector.
MATRIX = np.vstack([random_matrix(150, 30, 1 / np.arange(1, 31) ** 0.6), np.zeros(30)])


def brute_force_top_five(query_ids: range) -> list[tuple]:
    cosines = shared_feature_cosines(MATRIX)
    expected = []
    for query_id in query_ids:
        ranking = sorted(
            (-score, j) for (i, j), (score, _) in cosines.items() if i == query_id
        )
        for rank, (_, j) in enumerate(ranking[:5], start=1):
            expected.append((query_id, j, *cosines[query_id, j], rank))
    return expected


@pytest.mark.parametrize("tiling", TILE_CONFIGS)
def test_nearest_neighbors_are_independent_of_tiling(spark, tiling):
    vectors = matrix_to_df(spark, MATRIX)
    actual = nearest_neighbors(
        vectors.where("id % 2 = 0"), vectors, 5, TILE_CONFIGS[tiling]
    )
    assert_same_rows(actual, brute_force_top_five(range(0, len(MATRIX), 2)))


def test_sharded_triangular_self_join_finds_neighbors_for_every_vector(spark):
    vectors = matrix_to_df(spark, MATRIX)
    actual = nearest_neighbors(vectors, vectors, 5, TILE_CONFIGS["sharded features"])
    assert_same_rows(actual, brute_force_top_five(range(len(MATRIX))))


@pytest.mark.parametrize("tiling", ["several blocks", "sharded features"])
def test_pairwise_similarities_are_independent_of_tiling(spark, tiling):
    expected = [
        (i, j, *value)
        for (i, j), value in shared_feature_cosines(MATRIX).items()
        if i < j
    ]
    assert_same_rows(
        compute_pairwise_similarities(
            matrix_to_df(spark, MATRIX), TILE_CONFIGS[tiling]
        ),
        expected,
    )


def test_approx_user_neighbors_reach_90_percent_recall(spark, medium_dir):
    core = run_reference_query(medium_dir, "centred_core").pivot_table(
        "z", "user_id", "movie_id"
    )
    neighbor_lists = neighborhoods.approx_user_neighbors(spark, medium_dir).collect()
    assert (
        check_neighbors_and_get_recall(
            neighbor_lists, core.index.tolist(), core.to_numpy(), 80
        )
        >= 0.9
    )


def test_approx_item_similarity_covers_all_core_movie_pairs(spark, small_dir):
    actual = neighborhoods.approx_item_similarity(spark, small_dir)
    n_movies = run_reference_query(small_dir, "dense_core").movie_id.nunique()
    assert (
        actual.where("movie_a < movie_b").distinct().count()
        == n_movies * (n_movies - 1) // 2
    )
    exact = run_reference_query(small_dir, "item_similarity").drop(columns="n_shared")
    assert_same_rows(actual.dropna(), exact.itertuples(index=False))


def test_approx_item_similarity_sampling_error_is_within_tolerance(spark, large_dir):
    actual = (
        neighborhoods.approx_item_similarity(spark, large_dir).toArrow().to_pandas()
    )
    exact = run_reference_query(large_dir, "item_similarity").query("n_shared >= 20")
    pairs = exact.merge(actual, on=["movie_a", "movie_b"], suffixes=("", "_found"))
    errors = (pairs.similarity_found - pairs.similarity).abs()
    assert (errors > 1e-6).any() and errors[pairs.n_shared < 150].max() < 1e-6
    assert (errors <= 2 / np.sqrt(pairs.n_shared.clip(upper=100)))[
        errors > 1e-6
    ].mean() >= 0.9
