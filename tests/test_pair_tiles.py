"""Tests for tiled similarity over a few high-dimensional vectors, with features streamed per tile."""

import numpy as np
import pytest

from halfstar.operators import similarity
from halfstar.operators.similarity import (
    TileSizes,
    nearest_neighbors,
    compute_pairwise_similarities,
)
from tests.support import assert_same_rows
from tests.test_similarity import random_matrix, shared_feature_cosines, matrix_to_df

# Rows range from dense to very sparse. The last row is a zero vector.
WIDE_MATRIX = np.vstack(
    [random_matrix(24, 400, 1 / np.arange(1, 25)[:, None]), np.zeros(400)]
)


@pytest.mark.parametrize("paired_ids", [6, 13, 100])
def test_high_dimensional_similarity_does_not_materialize_full_vectors(
    spark, monkeypatch, paired_ids
):
    monkeypatch.delattr(similarity._Tiling, "_per_tile")
    vectors_df = matrix_to_df(spark, WIDE_MATRIX)
    tile_sizes = TileSizes(entries=700, paired_ids=paired_ids)
    cosines = shared_feature_cosines(WIDE_MATRIX)
    expected_neighbors = []
    assert_same_rows(
        compute_pairwise_similarities(vectors_df, tile_sizes),
        [(i, j, *value) for (i, j), value in cosines.items() if i < j],
    )

    for query_id in range(len(WIDE_MATRIX)):
        ranking = sorted(
            (-value, j) for (i, j), (value, _) in cosines.items() if i == query_id
        )
        expected_neighbors += [
            (query_id, j, *cosines[query_id, j], rank)
            for rank, (_, j) in enumerate(ranking[:4], start=1)
        ]
    assert_same_rows(
        nearest_neighbors(vectors_df, vectors_df, 4, tile_sizes), expected_neighbors
    )
