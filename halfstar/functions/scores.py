"""Rating scale constants and validation predicates."""

from pyspark.sql import Column
from pyspark.sql.functions import col

# The rating scale, and the threshold above which a rating counts as a like.
MIN_SCORE = 0.0
MAX_SCORE = 5.0
SCORE_STEP = 0.5
LIKE_THRESHOLD = 3.5


def is_on_scale(rating_col: str = "rating") -> Column:
    """Return true for ratings from 0 to 5, false for other numbers and NaN, and null for null."""
    return col(rating_col).between(MIN_SCORE, MAX_SCORE)


def is_off_step(rating_col: str = "rating") -> Column:
    """Return true for ratings that are in range but not a multiple of ``SCORE_STEP``."""
    return is_on_scale(rating_col) & (col(rating_col) % SCORE_STEP != 0)
