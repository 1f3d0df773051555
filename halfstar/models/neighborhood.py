"""User-based and item-based collaborative filtering.

Both follow Resnick et al. (1994) and Sarwar et al. (2001). Ratings are centred on the user's mean,
similarity is the cosine over co-rated cells, and a prediction is the user's mean plus the deviations
of the contributing neighbours, weighted by similarity. Predictions are not clipped.

The models are fitted on rating matrix cells, the rows returned by
:func:`halfstar.operators.matrix.sum_ratings_per_pair`.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count,
    every,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    zeroifnull,
)

from halfstar.functions.metrics import round_for_comparison
from halfstar.models.persistence import TableModel
from halfstar.operators.block_search import find_similar
from halfstar.operators.item_votes import item_vote_totals
from halfstar.operators.joins import LookupTable, join_lookup, look_up_all
from halfstar.operators.matrix import (
    sort_partitions_by_user,
    center_by_user_mean,
    user_means,
)
from halfstar.operators.measures import SharedCosine, ShrunkenCosine
from halfstar.operators.similarity import as_vectors, nearest_neighbors
from halfstar.operators.skew import repartition_for_parallelism
from halfstar.sources.schemas import ID_COLUMNS
from halfstar.sources.scratch import materialize, materialize_with_totals, tidy

# Default neighbourhood sizes.
USER_NEIGHBORS = 80
ITEM_NEIGHBORS = 700

# For sparse users: the number of co-rated movies at which shrinkage halves a similarity.
SPARSE_SHRINKAGE = 25

_BYTES_PER_RATING = 32


class Profiles(NamedTuple):
    """The mean-centred ratings (``z``) and mean rating of each user in a set."""

    cells: DataFrame
    means: DataFrame

    @classmethod
    def of(cls, cells: DataFrame) -> "Profiles":
        """Centre ``cells`` on each user's mean and materialize the result."""
        means = materialize(user_means(cells))
        return cls(
            materialize(
                sort_partitions_by_user(
                    center_by_user_mean(cells, means).select(*ID_COLUMNS, "z")
                )
            ),
            means,
        )

    def user_vectors(self) -> DataFrame:
        """Return each user's vector of centred ratings, indexed by movie."""
        return as_vectors(self.cells, "user_id", "movie_id")

    def movie_vectors(self) -> DataFrame:
        """Return each movie's vector of centred ratings, indexed by user."""
        return as_vectors(self.cells, "movie_id", "user_id")


@dataclass(frozen=True)
class Predictor(ABC):
    """A neighbourhood model prepared to score the users in ``known``."""

    known: Profiles
    neighbors: DataFrame
    k: int

    def predict_unrated(self, best: int | None = None) -> DataFrame:
        """Predict each user's unrated movies that have at least one contributing neighbour.

        If ``best`` is set, predictions that cannot rank in a user's top ``best`` may be pruned.
        """
        return self._predictions(self._unrated_totals(best)).drop("size")

    def predict(
        self, pairs: DataFrame, sizes: Sequence[int] | None = None
    ) -> DataFrame:
        """Predict distinct ``pairs`` at each neighbourhood ``size``, reusing one neighbour ranking.

        A pair that no neighbour contributes to has no row at that size.
        """
        sizes = sizes or [self.k]
        if max(sizes) > self.k:
            raise ValueError(
                f"The model has only {self.k} neighbours, not {max(sizes)}."
            )
        return self._predictions(self._totals_for(pairs.select(*ID_COLUMNS), sizes))

    @abstractmethod
    def _totals_for(self, pairs: DataFrame, sizes: Sequence[int]) -> DataFrame:
        """Aggregate neighbour contributions for each pair and ``size`` that has any.

        Returns ``n_neighbors``, ``pull`` (the similarity-weighted sum of deviations), ``weight``
        (the sum of absolute similarities) and ``user_mean``.
        """

    @abstractmethod
    def _unrated_totals(self, best: int | None) -> DataFrame:
        """Return the :meth:`_totals_for` aggregates at size ``k`` for every unrated pair."""

    def _deviation(self) -> Column:
        return col("pull") / col("weight")

    def _voters(self) -> DataFrame:
        return self.neighbors.filter("similarity != 0").drop("n_shared")

    def _predictions(self, totals: DataFrame) -> DataFrame:
        prediction = round_for_comparison(col("user_mean") + self._deviation())
        return totals.select(
            *ID_COLUMNS, "size", prediction.alias("prediction"), "n_neighbors"
        )


@dataclass(frozen=True)
class _UserBasedPredictor(Predictor):
    """Collects ratings into arrays, so a shuffle moves one row per user and neighbour."""

    training: Profiles

    def _unrated_totals(self, best: int | None) -> DataFrame:
        # A user's own ratings get a null similarity, which marks those movies as already rated.
        own_ratings = _collect_user_ratings(self.known.cells)
        all_ratings = self._with_opinions(self._voters()).unionByName(
            own_ratings, allowMissingColumns=True
        )
        contributions = repartition_for_parallelism(
            all_ratings.drop("neighbor_id", "rank"), "user_id"
        ).join(self.known.means, "user_id")
        contributions = contributions.select(
            "user_id", "user_mean", "similarity", inline("opinions")
        )
        totals = contributions.groupBy(*ID_COLUMNS, "user_mean").agg(
            count("similarity").alias("n_neighbors"),
            expr("sum(similarity * z) AS pull"),
            expr("sum(abs(similarity)) AS weight"),
            every(isnotnull("similarity")).alias("is_unrated"),
        )
        return totals.filter("is_unrated").withColumn("size", lit(self.k))

    def _totals_for(self, pairs: DataFrame, sizes: Sequence[int]) -> DataFrame:
        requested_movies = (
            repartition_for_parallelism(pairs, "user_id")
            .groupBy("user_id")
            .agg(collect_list("movie_id").alias("asked"))
        )
        neighbor_ratings = self._with_opinions(
            self._voters().join(requested_movies.hint("merge"), "user_id")
        )
        matching_ratings = F.filter(
            "opinions", lambda rating: array_contains("asked", rating["movie_id"])
        )
        contributions = repartition_for_parallelism(
            neighbor_ratings.select(
                "user_id", "rank", "similarity", inline(matching_ratings)
            ),
            "user_id",
        )
        per_size_sql = ", ".join(
            f"""named_struct(
                'size', {size},
                'n_neighbors', count_if(rank <= {size}),
                'pull', sum(if(rank <= {size}, similarity * z, 0)),
                'weight', sum(if(rank <= {size}, abs(similarity), 0)))"""
            for size in sizes
        )
        totals = contributions.groupBy(*ID_COLUMNS).agg(
            expr(f"array({per_size_sql}) AS sizes")
        )
        totals = totals.join(self.known.means, "user_id")
        return totals.select(*ID_COLUMNS, "user_mean", inline("sizes")).filter(
            "n_neighbors > 0"
        )

    def _with_opinions(self, neighbors: DataFrame) -> DataFrame:
        """Join each neighbour's ratings array (``opinions``) to rows taken from the neighbour table."""
        neighbor_ids = materialize(
            self.neighbors.selectExpr("neighbor_id AS user_id").distinct()
        )
        cells = join_lookup(self.training.cells, neighbor_ids, "user_id", how="semi")
        rating_arrays, totals = materialize_with_totals(
            _collect_user_ratings(cells), cells=F.sum(F.size("opinions"))
        )
        rating_arrays = rating_arrays.withColumnRenamed("user_id", "neighbor_id")
        lookup = LookupTable(
            rating_arrays, ["neighbor_id"], _BYTES_PER_RATING * (totals["cells"] or 0)
        )
        return look_up_all(neighbors, [lookup], "inner", origin=self.neighbors)


def _collect_user_ratings(cells: DataFrame) -> DataFrame:
    """Collect each user's ratings into one array, whose length is bounded by the catalogue size."""
    ratings_array = collect_list(struct("movie_id", "z")).alias("opinions")
    return (
        repartition_for_parallelism(cells, "user_id")
        .groupBy("user_id")
        .agg(ratings_array)
    )


class _SparseUserPredictor(_UserBasedPredictor):
    def _deviation(self) -> Column:
        # Shrink towards the user's mean with a pseudo-count of one, so a single neighbour cannot dominate.
        return super()._deviation() * col("n_neighbors") / (col("n_neighbors") + 1)


class _ItemBasedPredictor(Predictor):
    def _unrated_totals(self, best: int | None) -> DataFrame:
        return item_vote_totals(*self.known, self._voters(), [self.k], best=best)

    def _totals_for(self, pairs: DataFrame, sizes: Sequence[int]) -> DataFrame:
        return item_vote_totals(*self.known, self._voters(), sizes, pairs)


class _HasK(Params):
    k = Param(Params._dummy(), "k", "number of neighbours", TypeConverters.toInt)

    def getK(self) -> int:
        return self.getOrDefault(self.k)


class NeighborhoodModel(TableModel, _HasK):
    """A fitted model. Use ``transform`` to score training users and ``for_users`` for other users.

    ``transform`` adds ``n_neighbors`` and ``prediction``, which is null if no neighbour contributes.
    """

    @property
    def training(self) -> Profiles:
        """The mean-centred training ratings."""
        return Profiles(self.tables["cells"], self.tables["means"])

    @abstractmethod
    def for_users(self, profiles: Profiles) -> Predictor:
        """Build a predictor for the users in ``profiles``. Each user is scored independently."""

    @tidy
    def _transform(self, dataset: DataFrame) -> DataFrame:
        pairs = materialize(dataset.select(*ID_COLUMNS).distinct())
        means = materialize(
            self.training.means.join(pairs.select("user_id").distinct(), "user_id")
        )
        cells = materialize(
            join_lookup(self.training.cells, means, "user_id", how="semi")
        )
        predictions = materialize(self.for_users(Profiles(cells, means)).predict(pairs))
        return join_lookup(dataset, predictions.drop("size"), *ID_COLUMNS).select(
            *dataset.columns,
            zeroifnull("n_neighbors").alias("n_neighbors"),
            "prediction",
        )


class UserKNNModel(NeighborhoodModel):
    """Predicts from the training users who are most similar to the user."""

    def for_users(self, profiles: Profiles) -> Predictor:
        training, k = self.training, self.getK()
        neighbors = find_similar(
            profiles.user_vectors(), training.user_vectors(), SharedCosine(), k
        )
        return _UserBasedPredictor(
            profiles, neighbors.withColumnRenamed("id", "user_id"), k, training
        )


class SparseUserKNNModel(NeighborhoodModel):
    """Predicts from the nearest training users by shrunken cosine similarity; see :class:`SparseUserKNN`."""

    def for_users(self, profiles: Profiles) -> Predictor:
        training = self.training
        k = self.getK()
        measure = ShrunkenCosine(SPARSE_SHRINKAGE)
        neighbors = find_similar(
            profiles.user_vectors(), training.user_vectors(), measure, k
        )
        return _SparseUserPredictor(
            profiles, neighbors.withColumnRenamed("id", "user_id"), k, training
        )


class ItemKNNModel(NeighborhoodModel):
    """Predicts from the user's own ratings of the movies that are most similar to the target movie."""

    @property
    def neighbors(self) -> DataFrame:
        """Each movie's ranked neighbours."""
        return self.tables["neighbors"]

    def for_users(self, profiles: Profiles) -> Predictor:
        return _ItemBasedPredictor(profiles, self.neighbors, self.getK())


class NeighborhoodEstimator(
    Estimator, _HasK, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits a neighbourhood model to a table of ``user_id``, ``movie_id`` and ``value``."""

    def __init__(self, k: int) -> None:
        super().__init__()
        self._set(k=k)

    @abstractmethod
    def fit_profiles(self, training: Profiles) -> NeighborhoodModel:
        """Fit to ratings that are already centred, so that several models can share them."""

    def _fit(self, dataset: DataFrame) -> NeighborhoodModel:
        return self.fit_profiles(Profiles.of(dataset))


class UserKNN(NeighborhoodEstimator):
    """User-based collaborative filtering. The neighbour search runs at prediction time."""

    def __init__(self, k: int = USER_NEIGHBORS) -> None:
        super().__init__(k)

    def fit_profiles(self, training: Profiles) -> UserKNNModel:
        return self._copyValues(UserKNNModel(training._asdict()))


class SparseUserKNN(UserKNN):
    """User-based collaborative filtering for the full rating matrix, where most users rate few movies.

    Over co-rated cells alone, one movie in common would make a perfect neighbour. Here similarity is
    the cosine of the full vectors, shrunk when few movies are co-rated (Herlocker et al., 1999), and
    only neighbours with positive similarity are used. The search is exact.
    """

    def fit_profiles(self, training: Profiles) -> SparseUserKNNModel:
        return self._copyValues(SparseUserKNNModel(training._asdict()))


class ItemKNN(NeighborhoodEstimator):
    """Item-based collaborative filtering. Fitting finds each movie's neighbours."""

    def __init__(self, k: int = ITEM_NEIGHBORS) -> None:
        super().__init__(k)

    def fit_profiles(self, training: Profiles) -> ItemKNNModel:
        movie_vectors = training.movie_vectors()
        neighbors = nearest_neighbors(
            movie_vectors, movie_vectors, self.getK()
        ).withColumnRenamed("id", "movie_id")
        return self._copyValues(
            ItemKNNModel({**training._asdict(), "neighbors": neighbors})
        )


METHODS = {"ubcf": UserKNN, "ibcf": ItemKNN}
