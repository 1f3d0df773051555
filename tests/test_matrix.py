import numpy as np
import pytest

from halfstar.jobs.latent import factorize_and_score, run_residual_pca
from halfstar.models.decomposition import imputed_svd, principal_components
from halfstar.models.factorization import MatrixFactorizationModel
from halfstar.operators import low_rank
from halfstar.operators.matrix import assign_roles, dense_core, compute_k_core
from halfstar.plans import matrices
from halfstar.plans.inputs import DataFolder
from tests.support import assert_same_rows, run_reference_query, create_df

MATRIX_SCHEMA = "user_id BIGINT, movie_id BIGINT, value DOUBLE"


def test_dense_core_is_empty_when_rating_counts_are_equal(spark):
    matrix_df = create_df(
        spark,
        MATRIX_SCHEMA,
        [(user, movie, 3) for user in range(5) for movie in range(5)],
    )
    assert dense_core(matrix_df).isEmpty()


def test_k_core_pruning_cascades_through_chain(spark):
    core_rows = [(user, movie, 1.0) for user in (-1, -2) for movie in (-1, 0)]
    chain_rows = [(user, user + offset, 2.0) for user in range(4) for offset in (0, 1)]
    assert_same_rows(
        compute_k_core(create_df(spark, MATRIX_SCHEMA, core_rows + chain_rows), 2, 2),
        core_rows,
    )


def test_iterated_dense_core_matches_stepwise_pruning(spark, awkward_dir):
    expected_pdf = run_reference_query(awkward_dir, "cells")
    previous_count = None
    while previous_count != len(expected_pdf):
        previous_count = len(expected_pdf)
        expected_pdf = expected_pdf[
            expected_pdf.groupby("user_id").value.transform("size") >= 26
        ]
        expected_pdf = expected_pdf[
            expected_pdf.groupby("movie_id").value.transform("size") >= 3
        ]
    assert previous_count > 0
    core_df = matrices.iterated_dense_core(spark, awkward_dir)
    assert_same_rows(core_df, expected_pdf.itertuples(index=False))


def test_holds_out_25_ratings_per_eligible_test_user(spark, medium_dir):
    scheme_df = matrices.evaluation_scheme(spark, medium_dir)
    core_df = scheme_df.drop("fold", "role")
    assert_same_rows(
        core_df, run_reference_query(medium_dir, "dense_core").itertuples(index=False)
    )
    assert_same_rows(assign_roles(core_df.repartition(5)), scheme_df)

    scheme_pdf = scheme_df.toPandas()
    user_folds_pdf = scheme_pdf.drop_duplicates(["user_id", "fold"])
    assert user_folds_pdf.user_id.is_unique and set(user_folds_pdf.fold) == {1, 2, 3, 4}
    assert np.ptp(user_folds_pdf.fold.value_counts()) <= 1
    assert set(scheme_pdf.role) == {"train", "known", "unknown", "unused"}
    for (_, fold), roles in scheme_pdf.groupby(["user_id", "fold"]).role:
        n = len(roles)
        expected_test_counts = (
            {"unknown": 25, "known": n - 25} if n > 25 else {"unused": n}
        )
        assert roles.value_counts().to_dict() == (
            expected_test_counts if fold == 1 else {"train": n}
        )


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_svd_predictions_match_dense_decomposition(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    core_pdf = run_reference_query(data_dir, "dense_core").pivot_table(
        "value", "user_id", "movie_id"
    )
    left_vectors, singular_values, right_vectors = np.linalg.svd(
        core_pdf.fillna(core_pdf.mean()), full_matrices=False
    )
    core_pdf[:] = left_vectors[:, :10] * singular_values[:10] @ right_vectors[:10]
    holdout_pdf = run_reference_query(data_dir, "holdout_input")
    pairs = set(zip(holdout_pdf.user_id, holdout_pdf.movie_id))
    expected = [
        (u, m, core_pdf.at[u, m])
        for u, m in pairs
        if u in core_pdf.index and m in core_pdf.columns
    ]
    assert expected
    assert_same_rows(matrices.svd_predict(spark, data_dir), expected)


def test_pca_matches_dense_decomposition(spark, awkward_dir, tmp_path):
    ratings_pdf = run_reference_query(awkward_dir, "valid_ratings")
    ratings_pdf["residual"] = ratings_pdf.rating - ratings_pdf.rating.mean()
    for key in "movie_id", "user_id":
        grouped_residuals = ratings_pdf.groupby(key).residual
        ratings_pdf["residual"] -= grouped_residuals.transform("sum") / (
            grouped_residuals.transform("size") + 4.8
        )
    core_pdf = ratings_pdf.merge(run_reference_query(awkward_dir, "dense_core"))
    matrix = core_pdf.pivot_table(
        "residual", "user_id", "movie_id", fill_value=0
    ).to_numpy()
    variances = np.linalg.eigvalsh(np.cov(matrix.T))[::-1]
    variance_ratios = variances / variances.sum()
    n_components = int(np.argmax(variance_ratios.cumsum() >= 0.9)) + 1

    explained_df = run_residual_pca(
        DataFolder(spark, awkward_dir).ratings(), str(tmp_path)
    )

    assert_same_rows(
        explained_df,
        zip(
            range(1, n_components + 1),
            variances,
            variance_ratios,
            variance_ratios.cumsum(),
        ),
    )
    scores, loadings = (
        np.array(
            [
                row[name]
                for row in sorted(spark.read.parquet(f"{tmp_path}/{name}").collect())
            ]
        )
        for name in ("scores", "loadings")
    )
    assert scores == pytest.approx((matrix - matrix.mean(axis=0)) @ loadings)
    assert scores.var(axis=0, ddof=1) == pytest.approx(variances[:n_components])


@pytest.mark.parametrize("users", [1, 3])
def test_pca_returns_no_components_for_single_user_or_zero_variance(spark, users):
    matrix_df = create_df(
        spark,
        MATRIX_SCHEMA,
        [(u, movie, 0.1 + movie) for u in range(users) for movie in (1, 2)],
    )
    assert principal_components(matrix_df).explained.isEmpty()


@pytest.fixture(scope="module")
def nearly_rank_four(spark):
    rng = np.random.default_rng(4)
    matrix = rng.normal(size=(30, 4)) @ rng.normal(size=(4, 20)) + rng.normal(
        0, 1e-3, (30, 20)
    )
    return create_df(
        spark, MATRIX_SCHEMA, [(*pair, value) for pair, value in np.ndenumerate(matrix)]
    )


def test_decomposition_join_fallback_matches_broadcast(nearly_rank_four, monkeypatch):
    matrix_df = nearly_rank_four.where("user_id > 0 OR movie_id > 2")

    def run_decompositions() -> list[list]:
        explained_df, pca_factors = principal_components(matrix_df, 0.95)
        reconstructed_dfs = [
            factors.predict(nearly_rank_four)
            for factors in (pca_factors, imputed_svd(matrix_df, 3))
        ]
        return [df.collect() for df in (explained_df, *reconstructed_dfs)]

    broadcast_results = run_decompositions()
    assert len(broadcast_results[0]) == 4
    monkeypatch.setattr(low_rank, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(low_rank, "PRODUCTS_PER_FETCH", 100)
    for actual, expected in zip(run_decompositions(), broadcast_results):
        assert_same_rows(actual, expected)


def test_decomposition_raises_when_not_converged(nearly_rank_four, monkeypatch):
    monkeypatch.setattr(low_rank, "SPARE_DIRECTIONS", 0)
    monkeypatch.setattr(low_rank, "MAX_ITERATIONS", 1)
    with pytest.raises(ArithmeticError, match="not converged"):
        imputed_svd(nearly_rank_four, 3)


def test_pca_raises_when_catalogue_exceeds_collect_limit(nearly_rank_four, monkeypatch):
    monkeypatch.setattr(low_rank, "COLLECTED_BYTES", 8 * 20 * 19)
    with pytest.raises(MemoryError, match="20 movies"):
        principal_components(nearly_rank_four)


def test_factorization_outperforms_additive_model_on_holdout(
    spark, medium_dir, tmp_path
):
    data = DataFolder(spark, medium_dir)
    holdout_df = data.ratings("holdout_ratings")
    scored_df = factorize_and_score(data.ratings(), holdout_df, str(tmp_path))

    scored_pdf = scored_df.toPandas()
    additive_pdf = run_reference_query(medium_dir, "scored_holdout").query("is_warm")
    assert len(scored_pdf) == len(additive_pdf) and scored_pdf.user_id.max() > 2**32
    baseline_error = np.linalg.norm(
        additive_pdf.two_effect_prediction - additive_pdf.rating
    )
    assert (
        np.linalg.norm(scored_pdf.prediction - scored_pdf.rating)
        < 0.99 * baseline_error
    )

    loaded_model = MatrixFactorizationModel.load(f"{tmp_path}/model")
    assert_same_rows(
        loaded_model.transform(holdout_df).dropna(subset="prediction"), scored_df
    )
