"""Build, filter and split the sparse user-by-movie matrix, stored as one row per cell."""

import logging
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, struct, when

from halfstar.operators.joins import LookupTable, join_lookup, look_up_all
from halfstar.operators.quantiles import BINS, compute_exact_quantiles
from halfstar.operators.ranking import top_k_per_group, with_row_number
from halfstar.operators.sampling import (
    DEFAULT_SEED,
    deal,
    equal_split_boundaries,
    ticket,
)
from halfstar.operators.splits import FOLDS
from halfstar.session import map_concurrently
from halfstar.sources.schemas import AXES, ID_COLUMNS
from halfstar.sources.scratch import materialize, materialize_with_totals, release
from halfstar.sources.tables import union_all

logger = logging.getLogger(__name__)

# The activity quantile above which a user or movie belongs to the dense core, and the number of
# cells held out per test user for model evaluation.
CORE_QUANTILE = 0.9
HIDDEN_PER_USER = 25


def sum_ratings_per_pair(ratings: DataFrame) -> DataFrame:
    """Return one row per rated user-movie pair, with the sum of its ratings as ``value``."""
    return ratings.groupBy(*ID_COLUMNS).agg(F.sum("rating").alias("value"))


def average_ratings_per_pair(ratings: DataFrame) -> DataFrame:
    """Return one row per rated user-movie pair, with its mean rating as ``value``."""
    return ratings.groupBy(*ID_COLUMNS).agg(avg("rating").alias("value"))


def build_indexed_cells(ratings: DataFrame) -> DataFrame:
    """Build cells with contiguous 1-based row and column indices and a rating count."""

    def build_index(axis: str) -> LookupTable:
        ids = ratings.select(AXES[axis]).distinct()
        return LookupTable(
            materialize(with_row_number(ids, f"{axis}_index", AXES[axis])), [AXES[axis]]
        )

    cells = ratings.groupBy(*ID_COLUMNS).agg(
        F.sum("rating").alias("value"), F.count("*").alias("n")
    )
    indexed = look_up_all(
        cells, map_concurrently(ratings.sparkSession, build_index, AXES)
    )
    return indexed.select(*ID_COLUMNS, "user_index", "movie_index", "value", "n")


def sort_partitions_by_user(cells: DataFrame) -> DataFrame:
    """Sort each partition by user, then by cell value.

    Each user has few distinct ratings. Adjacent repeated values compress well, both on disk and
    in downstream shuffles by user.
    """
    return cells.sortWithinPartitions(
        "user_id", *(name for name in cells.columns if name in ("value", "z"))
    )


def count_activity(cells: DataFrame, axis: str) -> DataFrame:
    """Return the cell count ``n`` for each id on the 'user' or 'movie' axis."""
    return cells.groupBy(AXES[axis]).agg(F.count("*").alias("n"))


def activity_thresholds(cells: DataFrame, quantile: float = CORE_QUANTILE) -> DataFrame:
    """Summarize activity per axis: id count, min, max, exact quantile and number of ids above it."""
    pairs = materialize(cells.select(*ID_COLUMNS))

    def summarize_axis(axis: str) -> DataFrame:
        counts = materialize(count_activity(pairs, axis))
        threshold = lit(_activity_quantile(counts, quantile)).cast("double")
        return counts.agg(
            lit(axis).alias("axis"),
            F.count("*").alias("n_ids"),
            F.min("n").alias("min_count"),
            F.max("n").alias("max_count"),
            threshold.alias("threshold"),
            count_if(col("n") > threshold).alias("n_above"),
        )

    return union_all(map_concurrently(cells.sparkSession, summarize_axis, AXES))


def dense_core(cells: DataFrame, quantile: float = CORE_QUANTILE) -> DataFrame:
    """Keep cells whose user and movie are both strictly above the activity quantile of their axis.

    Activity is counted once, on the full matrix. The result is materialized.
    """
    cells = materialize(cells)

    def get_most_active_ids(axis: str) -> LookupTable:
        counts = materialize(count_activity(cells, axis))
        threshold = lit(_activity_quantile(counts, quantile))
        # Materialize the few filtered ids so they don't inherit the size estimate of all the counts.
        ids = materialize(counts.filter(col("n") > threshold).select(AXES[axis]))
        release(counts)
        return LookupTable(ids, [AXES[axis]])

    most_active_ids = map_concurrently(cells.sparkSession, get_most_active_ids, AXES)
    core = materialize(
        sort_partitions_by_user(look_up_all(cells, most_active_ids, "semi"))
    )
    release(cells)
    return core


def compute_k_core(
    cells: DataFrame, min_per_user: int = HIDDEN_PER_USER + 1, min_per_movie: int = 3
) -> DataFrame:
    """Return the largest subset of cells in which every user and movie meets its minimum count.

    Dropping users can disqualify movies and vice versa, so the axes are pruned alternately until
    convergence. Each step materializes only the remaining ids; the cells are written once.
    """
    cells = materialize(cells)
    min_counts = {"user": min_per_user, "movie": min_per_movie}
    remaining_ids: dict[str, LookupTable] = {}
    sizes: dict[str, int] = {}
    for step in count(1):
        axis = "user" if step % 2 else "movie"
        other_axis_ids = [
            ids for other_axis, ids in remaining_ids.items() if other_axis != axis
        ]
        counts = count_activity(look_up_all(cells, other_axis_ids, "semi"), axis)
        eligible_ids, totals = materialize_with_totals(
            counts.filter(col("n") >= min_counts[axis]).drop("n")
        )
        if axis in remaining_ids:
            release(remaining_ids[axis].table)
        remaining_ids[axis] = LookupTable(eligible_ids, [AXES[axis]])
        # The id sets can only shrink, so an unchanged size means an unchanged set.
        if sizes.get(axis) == totals["rows"]:
            break
        sizes[axis] = totals["rows"]
    logger.info("%d users and %d movies remain after %d steps.", *sizes.values(), step)
    return look_up_all(cells, list(remaining_ids.values()), "semi")


def user_means(cells: DataFrame) -> DataFrame:
    """Compute each user's mean cell value (``user_mean``) and cell count (``n_cells``)."""
    return cells.groupBy("user_id").agg(
        avg("value").alias("user_mean"), F.count("*").alias("n_cells")
    )


def center_by_user_mean(cells: DataFrame, means: DataFrame) -> DataFrame:
    """Add ``user_mean`` from the materialized :func:`user_means`, and the centered value ``z``."""
    with_mean = join_lookup(cells, means.select("user_id", "user_mean"), "user_id")
    return with_mean.withColumn("z", col("value") - col("user_mean"))


def assign_roles(
    cells: DataFrame,
    folds: int = FOLDS,
    test_fold: int = 1,
    n_holdout: int = HIDDEN_PER_USER,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split users into random folds and add each cell's ``fold`` and ``role`` for one test run.

    Cells outside ``test_fold`` are 'train'. For each test user, ``n_holdout`` cells are 'unknown'
    and the rest are 'known'. Test users who would have no known cells left are 'unused'.
    """
    if not 1 <= test_fold <= folds:
        raise ValueError(f"The test fold must be one of 1 to {folds}, not {test_fold}.")
    users, totals = materialize_with_totals(count_activity(cells, "user"))
    random_key = ticket(seed, "user fold", "user_id")
    users = deal(
        users, random_key, equal_split_boundaries(folds), "fold", totals["rows"]
    )
    # Break random key ties by movie id so that exactly ``n_holdout`` cells fall within the cutoff.
    holdout_key = struct(
        ticket(seed, "hidden", *ID_COLUMNS).alias("ticket"), "movie_id"
    )
    with_fold = join_lookup(cells, users, "user_id").withColumn("draw", holdout_key)
    is_test_user = col("fold") == test_fold
    has_enough_cells = col("n") > n_holdout
    holdout_cutoffs = (
        top_k_per_group(
            with_fold.filter(is_test_user & has_enough_cells),
            n_holdout,
            "user_id",
            "draw",
        )
        .filter(col("rank") == n_holdout)
        .select("user_id", col("draw").alias("last_hidden"))
    )
    role = (
        when(~is_test_user, "train")
        .when(~has_enough_cells, "unused")
        .when(col("draw") <= col("last_hidden"), "unknown")
        .otherwise("known")
    )
    return join_lookup(with_fold, materialize(holdout_cutoffs), "user_id").select(
        *cells.columns, "fold", role.alias("role")
    )


def _activity_quantile(counts: DataFrame, quantile: float) -> float | None:
    quantiles = compute_exact_quantiles(counts, "n", [quantile], span=(0, BINS))
    return quantiles[0].value if quantiles else None
