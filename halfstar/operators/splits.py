"""Splits and folds that are stratified by rating and hold out only rows a model can score."""

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, when

from halfstar.functions.scores import MAX_SCORE, MIN_SCORE
from halfstar.operators.joins import LookupTable, look_up_all
from halfstar.operators.quantiles import compute_exact_quantiles
from halfstar.operators.sampling import (
    DEFAULT_SEED,
    ROW_KEY,
    deal,
    equal_split_boundaries,
    share_of_n_sql,
    ticket,
    with_row_keys,
)
from halfstar.session import map_concurrently
from halfstar.sources.schemas import AXES
from halfstar.sources.scratch import materialize, materialize_with_totals, release
from halfstar.sources.tables import literal_table

# The quantiles that bound the strata, the fraction of all ratings held out for validation, the
# fraction of the remainder used for training, and the number of cross-validation folds.
STRATUM_QUANTILES = (0, 0.25, 0.5, 0.75, 1)
VALIDATION_FRACTION = 0.1
TRAIN_FRACTION = 0.75
FOLDS = 4


class Stratum(NamedTuple):
    """The rating interval ``(lower_cut, upper_cut]``; the first also includes the minimum."""

    number: int
    lower_cut: float
    upper_cut: float


def compute_rating_strata(ratings: DataFrame) -> list[Stratum]:
    """Return the non-empty intervals between the distinct rating quartiles."""
    quartiles = compute_exact_quantiles(
        ratings, "rating", STRATUM_QUANTILES, (MIN_SCORE, MAX_SCORE)
    )
    boundaries = sorted(set(quartiles))
    if len(boundaries) == 1:
        return [Stratum(1, boundaries[0].value, boundaries[0].value)]
    strata: list[Stratum] = []
    for lower, upper in zip(boundaries, boundaries[1:]):
        if not strata or upper.floor > lower.value:
            strata.append(Stratum(len(strata) + 1, lower.value, upper.value))
    return strata


def stratum_sizes(ratings: DataFrame, **sample_fractions: float) -> DataFrame:
    """Return each stratum's bounds, row count ``n``, and sample size for each named fraction."""
    strata = compute_rating_strata(ratings)
    bounds = literal_table(
        ratings.sparkSession, strata, "stratum INT, lower_cut DOUBLE, upper_cut DOUBLE"
    )
    sizes = ratings.groupBy(_stratum_index(strata).alias("stratum")).agg(
        count("*").alias("n")
    )
    for name, fraction in sample_fractions.items():
        sizes = sizes.withColumn(name, expr(share_of_n_sql(fraction)))
    return bounds.join(sizes, "stratum")


def stratified_sample(
    ratings: DataFrame, share: float = VALIDATION_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``stratum``, and flag exactly ``share`` of each stratum (rounded up) as ``picked``."""
    assigned = _Pool.of(ratings, seed).deal([share], "validation")
    return assigned.select(
        *ratings.columns, "stratum", (col("_part") == 1).alias("picked")
    )


def hold_out_validation(
    ratings: DataFrame, share: float = VALIDATION_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``split``: 'validation' for a stratified sample, 'dev' for all other rows.

    A sampled row stays in dev unless its user and its movie both occur outside the sample.
    """
    return _split_dev_validation(_Pool.of(ratings, seed), share).drop(ROW_KEY)


def three_way_split(
    ratings: DataFrame,
    validation_share: float = VALIDATION_FRACTION,
    train_share: float = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split``: hold out 'validation', then divide the rest into 'train' and 'test'.

    Strata are recomputed for the train/test split. A row outside the training sample still goes to
    'train' unless its user and its movie both occur in that sample.
    """
    pool = _Pool.of(ratings, seed)
    labelled = materialize(_split_dev_validation(pool, validation_share))
    release(pool.rows)
    dev = pool._replace(rows=labelled.filter("split = 'dev'")).deal(
        [train_share], "train"
    )
    is_test = (col("_part") == 2) & col("_seen_elsewhere")
    dev = _with_seen_in_other_splits(dev).select(
        *ratings.columns, when(is_test, "test").otherwise("train").alias("split")
    )
    return dev.unionByName(labelled.filter("split = 'validation'").drop(ROW_KEY))


def stratified_folds(
    ratings: DataFrame, num_folds: int = FOLDS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``stratum``, ``fold`` and ``is_scored``.

    A row is scored when its fold is held out only if its user and its movie both occur in other
    folds. Otherwise it always stays in training.
    """
    assigned = _with_seen_in_other_splits(
        _Pool.of(ratings, seed).deal(equal_split_boundaries(num_folds), "fold")
    )
    return assigned.select(
        *ratings.columns,
        "stratum",
        col("_part").alias("fold"),
        col("_seen_elsewhere").alias("is_scored"),
    )


def mark_unseen(holdout: DataFrame, train: DataFrame) -> DataFrame:
    """Add ``new_user`` and ``new_movie`` flags for users and movies missing from ``train``."""

    def build_seen_lookup(axis: str) -> LookupTable:
        ids = materialize(train.select(AXES[axis]).distinct())
        return LookupTable(ids.withColumn(f"_seen_{axis}", lit(True)), [AXES[axis]])

    flagged = look_up_all(
        holdout, map_concurrently(train.sparkSession, build_seen_lookup, AXES)
    )
    return flagged.select(
        *holdout.columns,
        *(isnull(f"_seen_{axis}").alias(f"new_{axis}") for axis in AXES),
    )


def get_cold_start_rows(holdout: DataFrame, train: DataFrame) -> DataFrame:
    """Return holdout rows whose user or movie is not in ``train``, with :func:`mark_unseen` flags."""
    return mark_unseen(holdout, train).filter("new_user OR new_movie")


def get_warm_start_rows(holdout: DataFrame, train: DataFrame) -> DataFrame:
    """Return holdout rows whose user and movie both occur in ``train``."""
    return (
        mark_unseen(holdout, train)
        .filter("NOT (new_user OR new_movie)")
        .select(*holdout.columns)
    )


def move_cold_start_to_train(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Return all rows with a ``split``: 'test' for warm-start holdout rows, otherwise 'train'.

    Rows are checked against the original ``train``, so all rows of an unseen user are moved.
    """
    split = when(col("new_user") | col("new_movie"), "train").otherwise("test")
    labelled_holdout = mark_unseen(holdout, train).select(
        *holdout.columns, split.alias("split")
    )
    return train.withColumn("split", lit("train")).unionByName(labelled_holdout)


def _stratum_index(strata: list[Stratum]) -> Column:
    bounds_exceeded = [
        (col("rating") > stratum.upper_cut).cast("int") for stratum in strata[:-1]
    ]
    return sum(bounds_exceeded, lit(1))


class _Pool(NamedTuple):
    """Materialized ratings with row keys, ready for sampling."""

    rows: DataFrame
    stratum_size: int
    seed: int

    @classmethod
    def of(cls, ratings: DataFrame, seed: int) -> "_Pool":
        keyed_ratings, totals = materialize_with_totals(with_row_keys(ratings))
        return cls(keyed_ratings, totals["rows"] // (len(STRATUM_QUANTILES) - 1), seed)

    def deal(self, boundaries: Sequence[float | Fraction], purpose: str) -> DataFrame:
        """Add each row's ``stratum`` and randomly assign it to a split (``_part``) within it."""
        stratified = self.rows.withColumn(
            "stratum", _stratum_index(compute_rating_strata(self.rows))
        )
        random_key = ticket(self.seed, purpose, ROW_KEY)
        return deal(
            stratified, random_key, boundaries, "_part", self.stratum_size, by="stratum"
        )


def _split_dev_validation(pool: _Pool, share: float) -> DataFrame:
    assigned = _with_seen_in_other_splits(pool.deal([share], "validation"))
    is_validation = (col("_part") == 1) & col("_seen_elsewhere")
    split = when(is_validation, "validation").otherwise("dev")
    return assigned.select(*pool.rows.columns, split.alias("split"))


def _with_seen_in_other_splits(assigned: DataFrame) -> DataFrame:
    """Flag rows whose user and movie both occur outside the row's own split.

    The lookup holds the ids that occur in only one split, because there are far fewer of those.
    """

    def build_single_split_lookup(axis: str) -> LookupTable:
        flag_col = f"_confined_{axis}"
        ids = assigned.groupBy(AXES[axis]).agg(
            (F.min("_part") == F.max("_part")).alias(flag_col)
        )
        return LookupTable(materialize(ids.filter(flag_col)), [AXES[axis]])

    flagged = look_up_all(
        assigned,
        map_concurrently(assigned.sparkSession, build_single_split_lookup, AXES),
    )
    seen_elsewhere = isnull("_confined_user") & isnull("_confined_movie")
    return flagged.select(*assigned.columns, seen_elsewhere.alias("_seen_elsewhere"))
