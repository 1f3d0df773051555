import numpy as np
import pytest

from halfstar.evaluation.bootstrap import bootstrap_rmse_interval
from halfstar.plans import accuracy, exploration, matrices
from halfstar.plans.definitions import expand_sql_template
from tests.support import connect_duckdb, run_reference_query, create_df

EXACT_PROFILE_SQL = """
SELECT dimension, level, count(*), count(DISTINCT user_id), count(DISTINCT movie_id)
FROM (
  SELECT *, unnest(['all', 'week', 'genres']) AS dimension,
         unnest([NULL, CAST(week AS VARCHAR), genres]) AS level
  FROM ({{training_input}})
)
GROUP BY dimension, level
"""


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = {
        row[:2]: row[2:]
        for row in connect_duckdb(data_dir)
        .sql(expand_sql_template(EXACT_PROFILE_SQL))
        .fetchall()
    }
    estimates = exploration.approx_distinct_profile(spark, data_dir).collect()
    assert len(estimates) == len(exact)
    for dimension, level, n, *distinct_counts in estimates:
        assert n == exact[dimension, level][0]
        assert distinct_counts == pytest.approx(
            exact[dimension, level][1:], rel=0.05, abs=2
        )


def test_approx_percentiles_are_within_rank_error_bound(spark, medium_dir):
    cells = run_reference_query(medium_dir, "cells")
    estimates = matrices.approx_activity_quantiles(spark, medium_dir).collect()
    assert len(estimates) == 8
    for axis, percentile, n_ids, count in estimates:
        activity_counts = np.sort(cells[f"{axis}_id"].value_counts())
        ranks = 1 + np.flatnonzero(activity_counts == count)
        assert n_ids == len(activity_counts)
        assert np.abs(ranks - n_ids * percentile / 100).min() <= n_ids / 1000 + 1


def test_bootstrap_interval_matches_numpy_resampling(spark, medium_dir):
    scored = run_reference_query(medium_dir, "predict_ratings").dropna(
        subset="prediction"
    )
    squared_errors = ((scored.prediction - scored.rating) ** 2).to_numpy()
    resampled_rmse = np.sqrt(
        np.random.default_rng(1)
        .choice(squared_errors, (4000, len(squared_errors)))
        .mean(axis=1)
    )
    low, high = np.percentile(resampled_rmse, [2.5, 97.5])

    actual = accuracy.rmse_bootstrap_interval(spark, medium_dir).first()

    assert actual[:2] == (
        len(squared_errors),
        pytest.approx(np.sqrt(squared_errors.mean())),
    )
    assert actual[2:] == pytest.approx((low, high), abs=0.08 * (high - low))


def test_duplicate_rows_are_resampled_independently(spark):
    scored = spark.range(10_000).selectExpr(
        "0D AS rating", "double(id % 2) AS prediction"
    )
    _, rmse, low, high = bootstrap_rmse_interval(scored).first()
    assert high - low == pytest.approx(1.96 * 0.5 / rmse / 100, rel=0.15)


def test_perfect_predictions_yield_zero_width_interval(spark):
    scored = create_df(
        spark, "rating DOUBLE, prediction DOUBLE", [(3.0, 3.0), (1.0, None)]
    )
    assert bootstrap_rmse_interval(scored).first() == (1, 0.0, 0.0, 0.0)
