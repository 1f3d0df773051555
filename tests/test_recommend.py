import random

import pytest

from halfstar.models.factorization import MatrixFactorizationModel
from halfstar.operators import recommend
from halfstar.plans.recommendations import personalized_recommendations
from tests.support import (
    assert_same_rows,
    run_reference_query,
    create_df,
    create_ratings_df,
)


def get_top_recommendations(
    spark, user_effects: dict, movie_scores: dict, rated_pairs: list[tuple], **options
):
    return recommend.recommend_by_additive_effects(
        create_df(spark, "user_id BIGINT, effect DOUBLE", user_effects.items()),
        create_df(spark, "movie_id BIGINT, score DOUBLE", movie_scores.items()),
        create_ratings_df(spark, [(*pair, 3.0) for pair in rated_pairs]),
        **options,
    )


@pytest.mark.parametrize("page", [4, 4096])
def test_recommendations_match_brute_force_scoring(spark, monkeypatch, page):
    monkeypatch.setattr(recommend, "PAGE", page)
    rng = random.Random(2)
    movie_scores = {movie: rng.randint(25, 45) / 10 for movie in range(40)}
    user_effects = {user: rng.uniform(-1, 1) for user in range(41)}
    # User n has rated n movies, ranging from none to all. Some ratings are duplicated in the input.
    rated_pairs = [
        (user, movie) for user in user_effects for movie in rng.sample(range(40), user)
    ]

    expected = []
    for user, effect in user_effects.items():
        candidates = [
            (-round(s + effect, 9), m)
            for m, s in movie_scores.items()
            if (user, m) not in rated_pairs
        ]
        for rank, (negated_score, movie) in enumerate(sorted(candidates)[:10], start=1):
            if -negated_score > 3.5:
                expected.append((user, movie, rank, -negated_score))
    assert_same_rows(
        get_top_recommendations(
            spark, user_effects, movie_scores, rated_pairs + rated_pairs[::7]
        ),
        expected,
    )


def test_ties_after_rounding_are_broken_by_lowest_movie_id(spark):
    movie_scores = {1: 4.0, 2: 4.0 + 1e-10, 3: 4.0 + 3e-10}
    recommendations_df = get_top_recommendations(
        spark, {1: 0.0, 2: 3e-10}, movie_scores, [], length=1
    )
    assert_same_rows(recommendations_df.select("user_id", "movie_id"), [(1, 1), (2, 3)])


def test_personalized_recommendations_match_saved_model_top_predictions(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(recommend, "BLOCK_NUMBERS", 3000)
    recommendations_pdf = personalized_recommendations(
        spark, small_dir, str(tmp_path)
    ).toPandas()
    ratings_pdf = run_reference_query(small_dir, "valid_ratings")
    assert recommendations_pdf.user_id.nunique() >= 0.9 * ratings_pdf.user_id.nunique()

    user_ids = sorted(set(ratings_pdf.user_id))[::10]
    movie_ids = set(ratings_pdf.movie_id)
    unrated_pairs = {(u, m) for u in user_ids for m in movie_ids} - set(
        zip(ratings_pdf.user_id, ratings_pdf.movie_id)
    )
    model = MatrixFactorizationModel.load(f"{tmp_path}/model")
    scored_df = model.transform(
        create_df(spark, "user_id BIGINT, movie_id BIGINT", unrated_pairs)
    )
    candidates_pdf = scored_df.toArrow().to_pandas().round(9).query("prediction > 3.5")
    candidates_pdf = candidates_pdf.sort_values(
        ["prediction", "movie_id"], ascending=[False, True]
    )
    expected_pdf = candidates_pdf.assign(
        rank=candidates_pdf.groupby("user_id").cumcount() + 1
    ).query("rank <= 10")
    actual_pdf = recommendations_pdf[recommendations_pdf.user_id.isin(user_ids)]
    assert_same_rows(
        actual_pdf.itertuples(index=False),
        expected_pdf[actual_pdf.columns].itertuples(index=False),
    )
