import logging
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql.functions import lit

from halfstar.evaluation.errors import check_predictions
from halfstar.evaluation.leaderboard import select_model
from halfstar.evaluation.tuning import cross_validate_penalty, mark_best
from halfstar.jobs.train import cross_validate
from halfstar.models.additive import AdditiveEffects, fit_effects
from halfstar.models.effects import FIVE_FACTORS, TWO_FACTORS, factor_name
from halfstar.models.joint import fit_jointly, optimality
from halfstar.operators.features import with_features
from halfstar.plans import effects
from halfstar.plans.inputs import DataFolder
from tests.support import assert_same_rows, run_reference_query, create_df

SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, week DATE, genres STRING, rating_period INT"
MOVIES = {
    1: ("Comedy", 14),
    2: ("Comedy|Drama", 14),
    3: ("Drama", 41),
    4: ("Comedy", 9),
}
FIRST = date(1996, 1, 7)
SECOND = date(1996, 1, 14)
UNSEEN = date(1996, 1, 21)
TRAIN_ROWS = [
    (1, 1, 5.0, FIRST),
    (1, 2, 3.0, FIRST),
    (1, 3, 4.0, SECOND),
    (2, 1, 4.0, FIRST),
    (2, 2, 2.0, SECOND),
    (2, 4, 3.5, SECOND),
    (3, 2, 1.0, FIRST),
    (3, 3, 4.5, SECOND),
    (3, 4, 3.0, FIRST),
    (4, 1, 5.0, SECOND),
]
TEST_ROWS = [
    (1, 4, 4.0, FIRST),
    (2, 3, 3.5, SECOND),
    (3, 1, 4.0, SECOND),
    (4, 2, 2.5, FIRST),
]


def model_input(spark, rows):
    return create_df(spark, SCHEMA, [(*row, *MOVIES[row[1]]) for row in rows])


@pytest.fixture(scope="module")
def model(spark):
    return fit_effects(model_input(spark, TRAIN_ROWS), penalty=5)


def encode_factor_levels(pdf: pd.DataFrame, factor: str) -> np.ndarray:
    return pdf.groupby(factor, dropna=False).ngroup().to_numpy()


def test_effects_match_worked_example(model):
    expected = {
        "movie_id": [0.4375, -0.5625, 0.214286, -0.071429],
        "user_id": [0.176339, -0.100446, -0.197545, 0.177083],
        "genres": [0.187537, -0.336356, 0.156091],
        "rating_period": [-0.062032, -0.028170, 0.111493],
        "week": [-0.075090, 0.085736],
    }
    assert (model.mean, model.n) == (3.5, 10)
    for factor, values in expected.items():
        actual = [row.effect for row in sorted(model.tables[factor].collect())]
        assert actual == pytest.approx(values, abs=1e-6)


def test_leaderboard_matches_worked_example(spark, caplog):
    train = model_input(spark, TRAIN_ROWS)
    test = model_input(spark, TEST_ROWS)
    validation = model_input(spark, [(4, 3, 1.0, FIRST), (9, 3, 1.0, FIRST)])
    with caplog.at_level(logging.INFO, "halfstar"):
        leaderboard = select_model(train, test, validation, penalties=[5]).leaderboard
    metrics = leaderboard.select(
        "step", "rmse", "improvement_pct", "reg_param", "is_best"
    )
    expected = [
        (1, 0.6124, None, None, False),
        (2, 0.4073, 33.4878, None, False),
        (3, 0.3919, 3.7777, 5.0, False),
        (4, 0.3033, 22.6202, 5.0, True),
    ]
    assert_same_rows(metrics.where("step < 5"), expected)
    assert leaderboard.where("step = 5").select("n_fit", "n_eval").first() == (14, 1)
    assert "Final penalty: 5.0. RMSE: 0.3033" in caplog.text


def test_unseen_week_yields_null_metrics_for_five_effect_steps(spark, caplog):
    test = model_input(spark, [*TEST_ROWS, (1, 1, 3.0, UNSEEN)])
    selection = select_model(model_input(spark, TRAIN_ROWS), test, test)
    null_steps = selection.leaderboard.where("rmse IS NULL AND reg_param IS NULL")
    assert_same_rows(null_steps.select("step", "n_eval"), [(4, 5), (5, 5)])
    assert selection.model is None and "predictions are missing" in caplog.text


def test_cold_start_policies(spark, model, caplog):
    df = model_input(spark, [(9, 1, 3.0, UNSEEN)])
    assert model.transform(df).first().prediction is None
    zero_filled = model.with_cold_start("zero").transform(df).first()
    assert zero_filled.prediction == pytest.approx(
        3.5 + 0.4375 + 0.187537 - 0.028170, abs=1e-6
    )
    assert check_predictions(model, df).first().n_unseen_week == 1
    assert "1 of 1 predictions are missing" in caplog.text
    with pytest.raises(ValueError):
        model.with_cold_start("guess").transform(df)


def test_pipeline_model_with_custom_columns_saves_and_loads(spark, tmp_path):
    df = create_df(
        spark, "shop STRING, stars DOUBLE", [("a", 1.0), (None, 5.0), ("", 3.0)]
    )
    estimator = AdditiveEffects(
        factorCols=["shop"], labelCol="stars", regParam=1, predictionCol="p"
    )
    Pipeline(stages=[estimator]).fit(df).save(f"{tmp_path}/model")
    scored = PipelineModel.load(f"{tmp_path}/model").transform(df)
    assert_same_rows(scored.select("shop", "p"), [("a", 2.0), (None, 4.0), ("", 3.0)])


def test_mark_best_breaks_ties_by_earliest_step_and_ignores_nulls(spark):
    points = [("a", 1, None), ("a", 3, 0.5), ("a", 2, 0.5 + 1e-13), ("b", 1, None)]
    marked = mark_best(
        create_df(spark, "model STRING, step INT, rmse DOUBLE", points), "model", "step"
    )
    assert_same_rows(marked.where("is_best").select("model", "step"), [("a", 2)])


def test_cross_validation_matches_separate_fit_per_fold_and_penalty(
    spark, awkward_dir, tmp_path
):
    data = DataFolder(spark, awkward_dir)
    curves = cross_validate(data.ratings(), data.movies(), str(tmp_path)).toPandas()
    pdf = with_features(
        spark.read.parquet(f"{tmp_path}/folds"), data.movies()
    ).toPandas()
    levels = [encode_factor_levels(pdf, factor) for factor in FIVE_FACTORS]

    assert len(curves) == 4 * 36
    for point in curves.itertuples():
        is_holdout = ((pdf.fold == point.fold) & pdf.is_scored).to_numpy()
        residual = (pdf.rating - pdf.rating.mean()).to_numpy()
        for level in levels:
            sums = np.bincount(level, residual * ~is_holdout)
            counts = np.bincount(level, ~is_holdout)
            residual = residual - (sums / (counts + (point.step - 1) / 5))[level]
        assert (point.n_fit, point.n_eval) == ((~is_holdout).sum(), is_holdout.sum())
        assert point.rmse == pytest.approx(
            np.sqrt(np.mean(residual[is_holdout] ** 2)), abs=1e-9
        )

    best_per_fold = curves.loc[curves.groupby("fold").rmse.idxmin()]
    assert best_per_fold.is_best.all() and curves.is_best.sum() == 4
    assert curves.chosen_reg_param.to_numpy() == pytest.approx(
        best_per_fold.reg_param.mean()
    )


def test_cross_validation_supports_per_fold_training_mean(spark):
    folds_df = model_input(spark, [*TRAIN_ROWS, (1, 4, 1.0, FIRST)]).selectExpr(
        "*", "user_id = 1 AND movie_id = 4 AS is_scored", "if(is_scored, 1, 2) AS fold"
    )
    curves = cross_validate_penalty(folds_df, penalties=[5], folds=2, shared_mean=False)
    expected = [(1, 3.5, 3.655325 - 1), (2, 36 / 11, None)]
    assert_same_rows(curves.select("fold", "mu", "rmse"), expected, tolerance=1e-6)


@pytest.mark.parametrize(
    ("query", "factors", "tolerance"),
    [
        (effects.joint_two_effects, TWO_FACTORS, 0.001),
        (effects.joint_five_effects, FIVE_FACTORS, 0.01),
    ],
)
def test_joint_effects_converge_to_ridge_solution(
    spark, awkward_dir, query, factors, tolerance
):
    train = run_reference_query(awkward_dir, "training_input")
    string_levels = (
        train[list(factors)].convert_dtypes().astype("string").fillna("<null>")
    )
    design = pd.get_dummies(
        string_levels.rename(columns=factor_name), prefix_sep="=", dtype=float
    )
    fitted = {
        f"{factor}={'<null>' if level is None else level}": (n, effect)
        for factor, level, n, effect in query(spark, awkward_dir).collect()
    }
    assert set(fitted) == set(design.columns)

    counts, coefs = np.array([fitted[column] for column in design.columns]).T
    x = design.to_numpy()
    y = (train.rating - train.rating.mean()).to_numpy()
    ridge_coefs = np.linalg.solve(x.T @ x + 4.8 * np.eye(len(coefs)), x.T @ y)
    loss, min_loss = (
        np.sum((y - x @ b) ** 2) + 4.8 * b @ b for b in (coefs, ridge_coefs)
    )
    assert (counts == x.sum(axis=0)).all() and loss <= 1.001 * min_loss
    assert (
        np.abs((x.T @ (y - x @ coefs) - 4.8 * coefs) / (counts + 4.8)).max()
        <= tolerance
    )


def test_joint_fit_reports_non_convergence(spark, caplog):
    train = model_input(spark, TRAIN_ROWS)
    fit = fit_jointly(train, TWO_FACTORS, tolerance=1e-9, max_iterations=1)
    assert (fit.iterations, fit.converged) == (
        1,
        False,
    ) and "had not converged" in caplog.text
    assert fit.objective == pytest.approx(optimality(fit.model, train).objective)
    with pytest.raises(ArithmeticError, match="not converged"):
        fit.converged_model()


def test_joint_fit_on_constant_ratings_has_zero_effects(spark):
    fit = fit_jointly(
        model_input(spark, TRAIN_ROWS).withColumn("rating", lit(3.7)), TWO_FACTORS
    )
    assert fit.converged and fit.objective == pytest.approx(0)
