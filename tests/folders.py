"""Small data folders. All rows, the deliberately corrupted ones too, are made up for the tests."""

import math
import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from halfstar.sources.schemas import TABLES

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", tz="UTC"),
}

SECONDS_PER_WEEK = 604_800
START_EPOCH_S = 1_200_000_000

EDGE_CASE_SCORES = [None, math.nan, math.inf, -1.0, 5.5, 0.0, 3.7, 4.25]
EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -43_201,
    -43_200,
    START_EPOCH_S * 1000,
    9_999_999_999,
    -(2**63),
    2**63 - 1,
]
EDGE_CASE_IDS = [-(2**63), -7, 0, 2**40, 2**63 - 1]
EDGE_CASE_TITLES = [
    None,
    "",
    "Tight(1999)",
    "Twice (1984) (2001)",
    "Tab\t(2015) ",
    "Wide （1999）",
    "No-break\u00a0(1999)",
    "Digits (１９９９)",
    '"Quoted" $1 \\ 🎬 (0001)',
]
GENRES = [
    None,
    "",
    "Drama",
    "drama",
    "Drama ",
    "Comedy|Drama",
    "Féerie",
    "\uffee",
    "🎭",
]
EDGE_CASE_RATING_LINES = [
    "",
    " \t\r",
    "user::movie::score::time",
    "1::2::3",
    "1::2::3::4::5",
    "1:::2::3::4",
    "1::2::5.5::4",
    "1::2::NaN::4",
    "1::2::４::4",
    "1::2::3.::4",
    "1::2::3::",
    "1::2::3::12345678901",
    "1234567890123456789::2::3::4",
    "1::2::3::4\u2028",
    "1\r::2::3::-4\r",
    " 001 ::\t02 :: 04.50 :: 1200000000 ",
]
EDGE_CASE_MOVIE_LINES = [
    "",
    "3",
    " 4 ::Padded (1990)",
    "5::A (2000)::X::Y",
    "m6::B (2000)::X",
    "7;C;X",
]


def write(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write a dataset to ``data_dir``, creating empty tables for any not provided."""
    for name, schema in TABLES.items():
        write_rows(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def write_rows(path: Path, rows: list[tuple], schema: str) -> None:
    """Write ``rows`` to a single Parquet file."""
    fields = [
        (name, _ARROW_TYPES[sql_type])
        for name, sql_type in map(str.split, schema.split(","))
    ]
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(fields)
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with edge-case IDs and values, user and movie skew, and a heavily duplicated row."""
    rng = random.Random(7)
    user_ids = [*EDGE_CASE_IDS, *range(1, 156)]
    movie_ids = [*EDGE_CASE_IDS, *range(1, 396)]
    new_user_ids = [0, *range(1000, 1007)]

    def make_rating(rater_ids: list[int]) -> tuple:
        score = (
            rng.choice(EDGE_CASE_SCORES)
            if rng.random() < 0.05
            else rng.randint(1, 10) / 2
        )
        is_edge_case = rng.random() < 0.05
        timestamp = (
            rng.choice(EDGE_CASE_TIMESTAMPS)
            if is_edge_case
            else START_EPOCH_S + rng.randint(0, 30) * SECONDS_PER_WEEK
        )
        user_id, movie_id = (
            ids[int(len(ids) * rng.random() ** 3)] for ids in (rater_ids, movie_ids)
        )
        return user_id, movie_id, score, timestamp

    def make_event(event_id: int) -> tuple:
        received_at = datetime.fromtimestamp(START_EPOCH_S + event_id * 3600, UTC)
        return event_id, *make_rating(user_ids + new_user_ids), received_at

    def make_title(movie_id: int) -> str | None:
        return (
            rng.choice(EDGE_CASE_TITLES)
            if rng.random() < 0.2
            else f"Film ({1990 + movie_id % 17})"
        )

    events = [make_event(event_id) for event_id in range(-5, 400)]
    raw_ratings = [make_rating(user_ids[5:40]) for _ in range(1500)]
    rating_lines = [
        f"{user}::{movie % 60}::{score}::{timestamp}"
        for user, movie, score, timestamp in raw_ratings
    ]
    movie_lines = [
        f"{m % 50}::{make_title(m) or ''}::{rng.choice(GENRES) or ''}"
        for m in range(70)
    ]
    return {
        "ratings": [make_rating(user_ids) for _ in range(5000)]
        + [(1, 1, 4.0, START_EPOCH_S)] * 2500,
        "tuning_ratings": [make_rating([*user_ids, 900]) for _ in range(600)]
        + [(1, 9999, 3.0, None)],
        "holdout_ratings": [make_rating(new_user_ids + user_ids) for _ in range(600)]
        + [(1, 1, 3.0, 10**9)],
        "newcomer_ratings": [make_rating(new_user_ids) for _ in range(200)],
        "rating_feed": events + rng.sample(events, 50),
        "movies": [
            (movie, make_title(movie), rng.choice(GENRES))
            for movie in movie_ids
            if movie % 23
        ],
        "rating_lines": _assign_random_line_numbers(
            rating_lines + EDGE_CASE_RATING_LINES * 2, rng
        ),
        "movie_lines": _assign_random_line_numbers(
            movie_lines + EDGE_CASE_MOVIE_LINES, rng
        ),
    }


def _assign_random_line_numbers(lines: list[str], rng: random.Random) -> list[tuple]:
    return list(zip(rng.sample(range(10 * len(lines)), len(lines)), lines))
