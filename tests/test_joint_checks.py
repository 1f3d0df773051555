"""A joint fit rescans the ratings only for optimality checks that could pass."""

import numpy as np
import pytest

from halfstar.models import joint
from halfstar.models.effects import FIVE_FACTORS
from tests.support import create_df


def test_lower_bound_skips_optimality_checks_without_changing_fit(spark, monkeypatch):
    samples = np.random.default_rng(0).integers(0, [50, 12, 5, 11], (900, 4)).tolist()
    rows = [(u, m, [None, "a", "b"][m % 3], m % 2, w, r / 2) for u, m, w, r in samples]
    ratings_df = create_df(
        spark,
        "user_id BIGINT, movie_id BIGINT, genres STRING, rating_period INT, week INT, rating DOUBLE",
        rows,
    )
    original_optimality = joint.optimality
    original_least_excess = joint._LeastSquaresProblem.least_excess
    checks = []
    lower_bounds = []

    def spy_optimality(*args):
        checks.append(original_optimality(*args))
        return checks[-1]

    def stub_least_excess(*args):
        lower_bounds.append(original_least_excess(*args))
        return 0.0

    monkeypatch.setattr(joint, "optimality", spy_optimality)
    fit = joint.fit_jointly(ratings_df, FIVE_FACTORS, tolerance=1.0)
    assert fit.converged and len(checks) == 1

    checks.clear()
    monkeypatch.setattr(joint._LeastSquaresProblem, "least_excess", stub_least_excess)
    baseline_fit = joint.fit_jointly(ratings_df, FIVE_FACTORS, tolerance=1.0)
    assert len(checks) > 1
    assert all(
        bound <= check.excess for bound, check in zip(lower_bounds, checks, strict=True)
    )
    assert (fit.iterations, fit.objective) == pytest.approx(
        (baseline_fit.iterations, baseline_fit.objective)
    )
