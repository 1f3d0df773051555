"""Data quality checks to run on the input before fitting a model."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, count_if, isnull, lit, struct, when

from halfstar.functions.scores import is_off_step, is_on_scale
from halfstar.functions.times import valid_epoch_or_null
from halfstar.functions.titles import has_year
from halfstar.operators.joins import join_lookup
from halfstar.sources.schemas import ID_COLUMNS, RATING_COLUMNS
from halfstar.sources.scratch import materialize_with_totals

logger = logging.getLogger(__name__)


def check_titles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return rated movies that lack a release year, with the reason, and warn if there are any."""
    rating_counts = ratings.groupBy("movie_id").agg(F.count("*").alias("n_ratings"))
    catalogue = movies.select("movie_id", "title", lit(True).alias("listed"))
    reason = (
        when(isnull("listed"), "not_listed")
        .when(isnull("title"), "null_title")
        .otherwise("no_year")
    )
    invalid_movies, totals = materialize_with_totals(
        rating_counts.join(catalogue, "movie_id", "left")
        .filter(~has_year())
        .select("movie_id", "title", reason.alias("reason"), "n_ratings"),
        ratings=F.sum("n_ratings"),
    )
    if totals["rows"]:
        logger.warning(
            "%(rows)d movies with %(ratings)d ratings have no title of the form TITLE (YEAR).",
            totals,
        )
    return invalid_movies


def audit_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count the rows that fail each check in a single pass. A row may fail multiple checks."""
    row_count = F.count("*")
    failure_counts = {
        "null_rating": count_if(isnull("rating")),
        "rating_out_of_range": count_if(~is_on_scale()),
        "rating_off_step": count_if(is_off_step()),
        "unknown_time": count_if(valid_epoch_or_null().isNull()),
        "movie_not_listed": count_if(isnull("listed")),
        "repeated_row": row_count - count_distinct(struct(*RATING_COLUMNS)),
        "repeated_pair": row_count - count_distinct(*ID_COLUMNS),
    }
    catalogue = movies.select("movie_id", lit(True).alias("listed"))
    counts = join_lookup(ratings, catalogue, "movie_id").agg(
        row_count.alias("n_rows"),
        *(count.alias(check) for check, count in failure_counts.items())
    )
    return counts.unpivot(
        "n_rows", list(failure_counts), "check_name", "n_failed"
    ).select("check_name", "n_failed", "n_rows")
