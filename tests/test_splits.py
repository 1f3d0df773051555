import pandas as pd
import pytest
from pyspark.sql.functions import count, count_if

from halfstar.operators import sampling, splits
from halfstar.plans import splitting
from halfstar.sources.tables import read_valid_ratings
from tests.support import (
    NO_BROADCAST,
    assert_same_rows,
    run_reference_query,
    create_ratings_df,
    settings,
)


@pytest.fixture(scope="module")
def ratings(spark, awkward_dir):
    return read_valid_ratings(spark, awkward_dir)


def is_warm(holdout: pd.DataFrame, train: pd.DataFrame) -> pd.Series:
    return holdout.user_id.isin(train.user_id) & holdout.movie_id.isin(train.movie_id)


@pytest.mark.parametrize(
    ("scores", "expected"),
    [
        ([], []),
        ([3, 3], [(1, 3, 3)]),
        ([1, 5], [(1, 1, 2), (2, 4, 5)]),
        ([1, 1, 1, 1, 5], [(1, 1, 5)]),
        ([1, 2, 3, 4, 5], [(1, 1, 2), (2, 2, 3), (3, 3, 4), (4, 4, 5)]),
    ],
)
def test_strata_skip_duplicate_boundaries_and_empty_intervals(spark, scores, expected):
    assert (
        splits.compute_rating_strata(
            create_ratings_df(spark, [(1, 1, score) for score in scores])
        )
        == expected
    )


def test_stratified_split_samples_10_percent_of_each_stratum(
    spark, awkward_dir, ratings
):
    split_df = splitting.stratified_split(spark, awkward_dir)
    assert_same_rows(split_df.select(*ratings.columns), ratings)
    expected = run_reference_query(awkward_dir, "rating_strata")[
        ["stratum", "n", "n_tenth"]
    ]
    stratum_counts = split_df.groupBy("stratum").agg(count("*"), count_if("picked"))
    assert_same_rows(stratum_counts, expected.values.tolist())


def test_duplicate_rows_are_sampled_individually(ratings, monkeypatch):
    baseline_df = splits.stratified_sample(ratings)
    duplicates = baseline_df.where(
        "user_id = 1 AND movie_id = 1 AND rating = 4"
    ).toPandas()
    assert len(duplicates) >= 2500 and 0.08 < duplicates.picked.mean() < 0.12
    monkeypatch.setattr(sampling, "COPIES_PER_CHUNK", 64)
    assert_same_rows(splits.stratified_sample(ratings), baseline_df)


def test_fold_assignment_depends_on_seed_but_not_partitioning(spark, ratings):
    folds = splits.stratified_folds(ratings)
    with settings(spark, NO_BROADCAST | {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(splits.stratified_folds(ratings.repartition(5)), folds)
    assert splits.stratified_folds(ratings, seed=2).exceptAll(folds).count() > 1000


def test_folds_are_balanced_and_score_only_warm_start_rows(spark, medium_dir):
    folds = splitting.stratified_folds(spark, medium_dir).toPandas()
    fold_sizes = pd.crosstab(folds.stratum, folds.fold)
    assert list(fold_sizes.columns) == [1, 2, 3, 4]
    assert (fold_sizes.max(axis=1) - fold_sizes.min(axis=1)).max() <= 1
    for fold, holdout in folds.groupby("fold"):
        assert holdout.is_scored.equals(is_warm(holdout, folds[folds.fold != fold]))
    most_rated = folds[folds.movie_id == folds.movie_id.mode()[0]]
    assert most_rated.fold.value_counts(normalize=True).between(0.22, 0.28).all()


def test_three_way_split_holds_out_exactly_the_sampled_warm_start_rows(
    spark, awkward_dir, ratings
):
    split_df = splitting.three_way_split(spark, awkward_dir)
    assert_same_rows(split_df.drop("split"), ratings)

    flagged_df = splits.stratified_sample(ratings)
    expected = splits.get_warm_start_rows(
        flagged_df.where("picked"), flagged_df.where("NOT picked")
    )
    validation = split_df.where("split = 'validation'")
    assert_same_rows(validation.drop("split"), expected.select(*ratings.columns))

    by_split = dict(list(split_df.toPandas().groupby("split")))
    assert is_warm(by_split["test"], by_split["train"]).all()
    assert (
        0.24
        < len(by_split["test"]) / (len(by_split["test"]) + len(by_split["train"]))
        <= 0.25
    )


def test_all_cold_start_holdout_rows_move_to_train(spark):
    train = create_ratings_df(spark, [(1, 1, 3.0), (2, 2, 3.0)])
    holdout = create_ratings_df(
        spark, [(1, 2, 4.0), (3, 1, 4.0), (3, 2, 4.0), (2, 3, 4.0)]
    )
    split_df = splits.move_cold_start_to_train(train, holdout)
    assert split_df.count() == 6
    assert_same_rows(
        split_df.where("split = 'test'").select("user_id", "movie_id"), [(1, 2)]
    )


@pytest.mark.parametrize("share", [0, 1.5])
def test_stratified_sample_rejects_invalid_fraction(spark, share):
    with pytest.raises(ValueError):
        splits.stratified_sample(create_ratings_df(spark, [(1, 1, 3.0)]), share)
