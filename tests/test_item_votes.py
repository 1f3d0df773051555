"""Compare pruned item-based KNN predictions with the full set of predictions."""

import numpy as np
import pyarrow as pa
import pytest

from halfstar.models.neighborhood import ItemKNN, Profiles
from halfstar.operators.recommend import select_top_predictions
from tests.support import assert_same_rows, create_df


def test_per_task_pruning_reduces_rows_and_preserves_top_predictions(spark):
    samples = np.random.default_rng(1).integers(0, [30, 25, 11], (200, 3)).tolist()
    rows = [
        (*pair, value) for pair, value in {(u, m): r / 2 for u, m, r in samples}.items()
    ]
    # All predictions for a user with a single rating are tied.
    profiles = Profiles.of(
        create_df(
            spark,
            "user_id BIGINT, movie_id BIGINT, value DOUBLE",
            [*rows, (30, 0, 4.0)],
        )
    )
    predictor = ItemKNN().fit_profiles(profiles).for_users(profiles)
    full_df = predictor.predict_unrated()
    pruned_df = predictor.predict_unrated(best=3)
    assert_same_rows(
        select_top_predictions(pruned_df, 0, 3), select_top_predictions(full_df, 0, 3)
    )
    assert pruned_df.count() < full_df.count() / 3
