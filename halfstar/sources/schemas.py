"""Explicit schemas for all inputs. Schema inference is never used."""

RATINGS = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, epoch_s BIGINT"
MOVIES = "movie_id BIGINT, title STRING, genres STRING"
FEED = f"event_id BIGINT, {RATINGS}, received_at TIMESTAMP"
LINES = "line_no BIGINT, line STRING"
MODEL_INPUT = f"{RATINGS}, title STRING, genres STRING, release_year INT, rating_period INT, week DATE"

TABLES = {
    "ratings": RATINGS,
    "tuning_ratings": RATINGS,
    "holdout_ratings": RATINGS,
    "newcomer_ratings": RATINGS,
    "rating_feed": FEED,
    "movies": MOVIES,
    "rating_lines": LINES,
    "movie_lines": LINES,
}

RATING_COLUMNS = ("user_id", "movie_id", "rating", "epoch_s")

# Maps each axis of the rating matrix to its id column.
AXES = {"user": "user_id", "movie": "movie_id"}
ID_COLUMNS = tuple(AXES.values())

# All column names used for user and movie ids across the library.
NEVER_NULL_KEYS = (*ID_COLUMNS, "id", "neighbor_id", "feature")
