"""Compare fits on ratings bundled by user with join-based fits, and check the tables each materializes."""

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from halfstar.evaluation.tuning import (
    compare_variants,
    cross_validate_penalty,
    penalty_grid,
)
from halfstar.models.effects import FIVE_FACTORS, TWO_FACTORS, Variant
from halfstar.models.joint import fit_jointly
from halfstar.operators import bundles
from tests.support import assert_same_rows, create_df

SCHEMA = (
    "user_id BIGINT, movie_id BIGINT, genres STRING, rating_period INT, week INT, rating DOUBLE, "
    "fold INT, is_scored BOOLEAN"
)
NUM_USERS = 300


@pytest.fixture(scope="module")
def ratings(spark):
    samples = (
        np.random.default_rng(0)
        .integers(0, [NUM_USERS, 12, 5, 11, 4], (900, 5))
        .tolist()
    )
    rows = [
        (u, m, [None, "a", "b"][m % 3], m % 2, w or None, r / 2, f + 1, True)
        for u, m, w, r, f in samples
    ]
    return create_df(spark, SCHEMA, rows)


@pytest.fixture
def stored_sizes(spark, monkeypatch) -> list[int]:
    """Record the row count of each Parquet write, and lower GROUP_ROWS to split users into several groups."""
    original_write = DataFrameWriter.parquet
    row_counts = []

    def write_and_count(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        row_counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    monkeypatch.setattr(bundles, "GROUP_ROWS", 400)
    return row_counts


def test_cross_validation_materializes_user_effects_only_if_group_is_oversized(
    ratings, stored_sizes, monkeypatch
):
    bundled = cross_validate_penalty(ratings, penalties=[0, 2, 5]).collect()
    assert max(stored_sizes) < NUM_USERS / 10
    monkeypatch.setattr(bundles, "MAX_GROUP_ROWS", 1)
    assert_same_rows(
        bundled, cross_validate_penalty(ratings, penalties=[0, 2, 5]), 1e-12
    )
    assert max(stored_sizes) > NUM_USERS


@pytest.mark.parametrize("factors", [TWO_FACTORS, FIVE_FACTORS])
def test_bundled_fit_matches_join_based_fit_without_per_iteration_writes(
    ratings, stored_sizes, monkeypatch, factors
):
    bundled = fit_jointly(ratings, factors, tolerance=1e-9, max_iterations=3)
    # Only two per-user tables are written: the counts and the final effects.
    assert sum(size > NUM_USERS / 2 for size in stored_sizes) == 2
    monkeypatch.setattr(bundles, "MAX_LEVEL_BYTES", 0)
    join_based = fit_jointly(ratings, factors, tolerance=1e-9, max_iterations=3)
    for factor in factors:
        assert_same_rows(
            bundled.model.tables[factor], join_based.model.tables[factor], 1e-10
        )


def test_compare_variants_does_not_materialize_user_effects(
    ratings, stored_sizes, monkeypatch
):
    train = ratings.filter("fold > 1 AND movie_id > 0 AND NOT week <=> 1")
    test = ratings.filter("fold = 1")
    variants = {
        "mean": [Variant(())],
        "two": penalty_grid(TWO_FACTORS, [0, 4]),
        "five": penalty_grid(FIVE_FACTORS, [4]),
    }
    bundled = compare_variants(train, test, variants).collect()
    assert max(stored_sizes) < NUM_USERS / 10
    monkeypatch.setattr(bundles, "MAX_GROUP_ROWS", 1)
    assert_same_rows(bundled, compare_variants(train, test, variants), 1e-12)
