"""Test named queries against hand-computed values and on datasets that reach their thresholds."""

import random
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date
from math import hypot, nan, sqrt

import duckdb
import pytest

from halfstar.plans import exploration, neighborhoods
from halfstar.plans.catalog import named_queries
from halfstar.session import run_concurrently
from tests import folders
from tests.folders import START_EPOCH_S, SECONDS_PER_WEEK
from tests.support import assert_same_rows, run_reference_query


def make_ratings(*rows: tuple, time: int = START_EPOCH_S) -> list[tuple]:
    return [(*row, time) for row in rows]


def make_single_rating_users(n_users: int) -> list[tuple]:
    """Create filler users who each rate one unique movie, so all others qualify for the dense core."""
    return make_ratings(*((key, key, 3.5) for key in range(10_000, 10_000 + n_users)))


def expected_best_and_worst(effect: float) -> list[tuple]:
    best = (1, "Up", 8, effect, 1)
    worst = (2, "Down", 8, -effect, -1)
    return [
        ("best", 1, *best),
        ("best", 2, *worst),
        ("worst", 1, *worst),
        ("worst", 2, *best),
    ]


# The global mean is 3.5, with movie effects of +/-1 and user effects of +/-1/2. With eight ratings, regularization
# scales an effect by 8 / 12.8 = 5/8, leaving residuals of 3/8 and 3/16. The genre effect reduces the 3/8 to 9/64.
RATINGS_2X2 = make_ratings((9, 1, 5.0), (9, 2, 3.0), (10, 1, 4.0), (10, 2, 2.0))
MOVIES = [(1, "Up (1999)", "Comedy"), (2, "Down (1999)", "Drama")]
TWO_EFFECT_RMSE = hypot(3 / 8, 3 / 16)
FIVE_EFFECT_RMSE = hypot(9 / 64, 3 / 16)
BALANCED_TABLES = {
    "ratings": RATINGS_2X2 * 4,
    "tuning_ratings": RATINGS_2X2 + make_ratings((99, 1, 1.0)),
    # In units of 1/64, the predictions are 299, 259, 189, 189 and 149. The last row is a cold-start user.
    "holdout_ratings": make_ratings(
        (9, 1, 5.0), (10, 1, 3.5), (9, 2, 4.0), (9, 2, 4.0), (10, 2, 2.0), (99, 1, 5.0)
    ),
    "movies": MOVIES,
}
TWO_EFFECT_RESIDUAL = 1.5 - (2 + 2 / 7.8) / 6.8

EXAMPLES = {
    "effect_ablation": (
        BALANCED_TABLES,
        [(factor, 4, FIVE_EFFECT_RMSE) for factor in ("none", "period", "week")]
        + [(factor, 4, TWO_EFFECT_RMSE) for factor in ("movie", "genres")]
        + [("user", 4, hypot(9 / 64, 1 / 2))],
    ),
    "error_by_support": (
        BALANCED_TABLES,
        [(axis, 1, 4, 0.0, TWO_EFFECT_RMSE) for axis in ("movie", "user")],
    ),
    "error_by_genre": (
        BALANCED_TABLES,
        [
            ("Comedy", 2, 4.25, 279 / 64, sqrt((21**2 + 35**2) / 2) / 64, 28 / 64),
            (
                "Drama",
                3,
                10 / 3,
                527 / 192,
                sqrt((2 * 67**2 + 21**2) / 3) / 64,
                155 / 192,
            ),
        ],
    ),
    "like_confusion": (BALANCED_TABLES, [(1, 1, 2, 1, 1 / 2, 1 / 3, 2 / 5)]),
    "movie_effect_extremes": (BALANCED_TABLES, expected_best_and_worst(1.0)),
    "regularized_extremes": (BALANCED_TABLES, expected_best_and_worst(5 / 8)),
    "popular_genre_means": (
        BALANCED_TABLES,
        [("Drama", 8, 2.5, 1), ("Comedy", 8, 4.5, 2)],
    ),
    "encode_levels": (
        BALANCED_TABLES,
        [
            ("user", "9", 1, 8),
            ("user", "10", 2, 8),
            ("movie", "1", 1, 8),
            ("movie", "2", 2, 8),
        ]
        + [("genres", "Comedy", 1, 8), ("genres", "Drama", 2, 8)],
    ),
    "temporal_backtest": (
        {
            "ratings": RATINGS_2X2 * 4
            + make_ratings(
                (9, 1, 5.0), (99, 2, 3.0), time=START_EPOCH_S + 13 * SECONDS_PER_WEEK
            )
        },
        [(date(2008, 4, 1), 16, 2, 1, sqrt((9**2 + 2**2) / 2) / 16)],
    ),
    "ratings_quality_audit": (
        {
            "ratings": make_ratings(
                (1, 1, None), (1, 2, 5.5), (3, 7, 4.0), (3, 7, 4.0), (3, 7, 3.0)
            )
            + [(2, 1, nan, None), (2, 2, 3.7, START_EPOCH_S * 1000)],
            "movies": MOVIES,
        },
        [
            ("null_rating", 1, 7),
            ("rating_out_of_range", 2, 7),
            ("rating_off_step", 1, 7),
            ("unknown_time", 2, 7),
            ("movie_not_listed", 3, 7),
            ("repeated_row", 1, 7),
            ("repeated_pair", 2, 7),
        ],
    ),
    # In the holdout set, user 3 likes both other movies. The model predicts a like only for the first.
    "recommendation_quality": (
        {
            "ratings": make_ratings((1, 1, 5.0), (2, 2, 1.0), (3, 3, 4.5)),
            "holdout_ratings": make_ratings(
                (3, 1, 5.0), (3, 2, 5.0), (3, 3, 5.0), (1, 2, 3.5)
            ),
        },
        [("additive", 1, 1, 0.1, 0.5, 1), ("popular", 1, 2, 0.2, 1.0, 2)],
    ),
    # Mean-centered ratings are (1, -2, 1) for both core users and (1/2, -1/2) for the new user (mean 3.5).
    "compare_model_families": (
        {
            "ratings": make_ratings((9, 1, 5.0), (9, 2, 2.0), (9, 3, 5.0))
            + make_ratings((10, 1, 4.0), (10, 2, 1.0), (10, 3, 4.0))
            + make_single_rating_users(30),
            "newcomer_ratings": make_ratings((50, 1, 4.0), (50, 2, 3.0)),
            "holdout_ratings": make_ratings((50, 3, 5.0)),
        },
        [
            ("ubcf", 1, 0.5, 0.5),
            ("ibcf", 1, 1.0, 1.0),
            ("user_mean", 1, 1.5, 1.5),
            ("two_effects", 1, TWO_EFFECT_RESIDUAL, TWO_EFFECT_RESIDUAL),
        ],
    ),
    # The two movies have similarity -1, so each predicts the other's ratings exactly.
    "ibcf_full_validation": (
        {"ratings": RATINGS_2X2, "holdout_ratings": RATINGS_2X2},
        [(*row, 1, row[2]) for row in RATINGS_2X2],
    ),
    # Duplicate ratings are averaged, and a single neighbor's deviation of +/-1 is weighted by 1/2.
    "ubcf_full_validation": (
        {"ratings": RATINGS_2X2 * 4, "holdout_ratings": RATINGS_2X2},
        [
            (*row, 1, prediction)
            for row, prediction in zip(RATINGS_2X2, [4.5, 3.5, 3.5, 2.5])
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Yield a future for each example query's rows. Queries run concurrently to save time."""

    def run_query(name: str, data_dir: str) -> list:
        return named_queries()[name](spark, data_dir).collect()

    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(
                run_query, name, folders.write(tmp_path_factory.mktemp(name), tables)
            )
            for name, (tables, _) in reversed(EXAMPLES.items())
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_computed_values(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name][1])


def test_genre_with_50k_ratings_is_popular_regardless_of_share(spark, tmp_path):
    data_dir = folders.write(tmp_path, {"movies": MOVIES})
    duckdb.sql(
        """SELECT 1::BIGINT AS user_id, 4::DOUBLE AS rating, 0::BIGINT AS epoch_s,
                  (CASE WHEN i < 50000 THEN 1 WHEN i < 99999 THEN 2 ELSE 3 END)::BIGINT AS movie_id
           FROM range(10100000) AS numbers(i)"""
    ).write_parquet(f"{data_dir}/ratings.parquet")
    assert_same_rows(
        exploration.popular_genre_means(spark, data_dir), [("Comedy", 50_000, 4.0, 1)]
    )


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory) -> str:
    """Write a dataset whose dense core (100 users, 760 movies) exceeds the largest neighborhood sizes."""
    rng = random.Random(11)

    def make_random_ratings(users: range, ratings_per_user: int) -> list[tuple]:
        pairs = [
            (user, movie)
            for user in users
            for movie in rng.sample(range(760), ratings_per_user)
        ]
        return make_ratings(*((*pair, rng.randint(1, 10) / 2) for pair in pairs))

    tables = {
        "ratings": make_random_ratings(range(100), 250)
        + make_single_rating_users(8000),
        "newcomer_ratings": make_random_ratings(range(500, 504), 60),
        "holdout_ratings": make_random_ratings(range(500, 504), 30),
    }
    return folders.write(tmp_path_factory.mktemp("wide"), tables)


@pytest.mark.parametrize(
    ("neighbors", "sweep", "sizes"),
    [
        (neighborhoods.user_neighbors, neighborhoods.ubcf_sweep, range(50, 81, 5)),
        (neighborhoods.item_neighbors, neighborhoods.ibcf_sweep, range(350, 701, 25)),
    ],
)
def test_each_neighborhood_size_yields_distinct_rmse(
    spark, wide_dir, neighbors, sweep, sizes
):
    max_rank, sweep_rows, expected = run_concurrently(
        spark,
        lambda: neighbors(spark, wide_dir).groupBy().max("rank").first()[0],
        lambda: sweep(spark, wide_dir).collect(),
        lambda: run_reference_query(wide_dir, sweep.__name__),
    )
    assert max_rank == max(sizes)
    assert sorted(row["size"] for row in sweep_rows) == list(sizes)
    assert len({round(row.rmse, 9) for row in sweep_rows}) == len(sizes)
    assert_same_rows(sweep_rows, expected.itertuples(index=False))
