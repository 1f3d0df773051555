"""Matrix factorization with user and movie biases, fitted by alternating least squares.

The model is that of Koren, Bell and Volinsky (2009). Spark ML's own ALS is not used because it is
limited to 32-bit ids and gathers all ratings of a movie in one task. Here an id's normal equations
are plain sums, which Spark partially aggregates per partition, so popular movies cause no skew.
"""

from itertools import combinations_with_replacement

from pyspark import keyword_only
from pyspark.ml import Estimator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasMaxIter, HasRegParam, HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, expr, lit

from halfstar.functions.vectors import dot
from halfstar.models.additive import fit_effects
from halfstar.models.effects import DEFAULT_PENALTY
from halfstar.models.persistence import TableModel
from halfstar.operators import kernels
from halfstar.operators.joins import LookupTable, join_lookup, look_up_all
from halfstar.operators.recommend import recommend_by_latent_factors
from halfstar.operators.sampling import DEFAULT_SEED, random_vector
from halfstar.operators.skew import repartition_with_salt
from halfstar.sources.schemas import AXES, ID_COLUMNS
from halfstar.sources.scratch import materialize, release

DEFAULT_RANK = 6
DEFAULT_VECTOR_PENALTY = 12.0
DEFAULT_ITERATIONS = 5


class _FactorizationParams(HasMaxIter, HasRegParam, HasSeed):
    rank = Param(Params._dummy(), "rank", "length of the vectors", TypeConverters.toInt)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(
            rank=DEFAULT_RANK,
            regParam=DEFAULT_VECTOR_PENALTY,
            maxIter=DEFAULT_ITERATIONS,
            seed=DEFAULT_SEED,
        )

    def getRank(self) -> int:
        return self.getOrDefault(self.rank)

    def _solve(self, ratings: DataFrame, id_col: str) -> DataFrame:
        """Solve and materialize each id's bias and latent vector, holding the other axis fixed."""
        rank = self.getRank()
        features = ["1D", *(f"vector[{i}]" for i in range(rank))]
        gram_sql = ", ".join(
            f"sum({a} * {b})" for a, b in combinations_with_replacement(features, 2)
        )
        moments_sql = ", ".join(f"sum({a} * (target - offset))" for a in features)
        normal_equations = ratings.groupBy(col(id_col).alias("id")).agg(
            expr(f"array({gram_sql}) AS gram"), expr(f"array({moments_sql}) AS moments")
        )
        solver = kernels.make_ridge_kernel(
            [DEFAULT_PENALTY] + [self.getRegParam()] * rank
        )
        return materialize(
            normal_equations.mapInArrow(
                solver, "id BIGINT, weights ARRAY<DOUBLE>"
            ).selectExpr(
                f"id AS {id_col}",
                "weights[0] AS offset",
                f"slice(weights, 2, {rank}) AS vector",
            )
        )


class MatrixFactorization(
    Estimator, _FactorizationParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Learns a bias and a latent vector for every user and movie from their ratings.

    ``regParam`` regularizes the latent vectors; the biases use the additive model's default penalty.
    """

    @keyword_only
    def __init__(
        self,
        *,
        rank: int = DEFAULT_RANK,
        regParam: float = DEFAULT_VECTOR_PENALTY,
        maxIter: int = DEFAULT_ITERATIONS,
        seed: int = DEFAULT_SEED,
    ) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "MatrixFactorizationModel":
        if min(self.getRank(), self.getMaxIter(), self.getRegParam()) <= 0:
            raise ValueError("rank, maxIter and regParam must be positive.")
        initial_model = fit_effects(dataset, ["movie_id"])
        target = (col("rating") - lit(initial_model.mean)).alias("target")
        ratings = materialize(
            repartition_with_salt(dataset.select(*ID_COLUMNS, target), "user_id")
        )
        initial_vector = random_vector(
            self.getSeed(), "taste", "movie_id", self.getRank()
        )
        tables = {
            "movie": initial_model.tables["movie_id"].select(
                "movie_id",
                col("effect").alias("offset"),
                initial_vector.alias("vector"),
            )
        }
        for _ in range(self.getMaxIter()):
            for axis, fixed_axis in (("user", "movie"), ("movie", "user")):
                updated = self._solve(
                    join_lookup(ratings, tables[fixed_axis], AXES[fixed_axis]),
                    AXES[axis],
                )
                if axis in tables:
                    release(tables[axis])
                tables[axis] = updated
        release(ratings)
        return self._copyValues(
            MatrixFactorizationModel(tables, mean=initial_model.mean)
        )


class MatrixFactorizationModel(TableModel, _FactorizationParams):
    """Holds a 'user' and a 'movie' table of id, bias (``offset``) and latent ``vector``.

    ``transform`` adds ``prediction``, which is null for an unseen user or movie.
    """

    def fold_in(self, ratings: DataFrame) -> "MatrixFactorizationModel":
        """Return a model for the users in ``ratings`` without retraining the movie factors.

        Each user's bias and latent vector are solved as in training, from that user's rows alone
        and with the movie factors fixed. Ratings of unknown movies are ignored.
        """
        target = (col("rating") - lit(self.constants["mean"])).alias("target")
        movie_factors = self.tables["movie"]
        matched_ratings = join_lookup(
            ratings.select(*ID_COLUMNS, target), movie_factors, "movie_id", how="inner"
        )
        tables = {
            "user": self._solve(matched_ratings, "user_id"),
            "movie": movie_factors,
        }
        return self._copyValues(MatrixFactorizationModel(tables, **self.constants))

    def recommend(self, ratings: DataFrame) -> DataFrame:
        """Return up to ten movies each user is predicted to like and has not rated in ``ratings``."""

        # Pair each bias with a constant 1 so that the whole prediction is one inner product.
        def augment_vectors(axis: str, *extra_terms: Column) -> DataFrame:
            vector = concat("vector", array(*extra_terms)).alias("vector")
            return self.tables[axis].select(AXES[axis], vector)

        one, bias = lit(1.0), col("offset")
        user_vectors = augment_vectors("user", bias + lit(self.constants["mean"]), one)
        return recommend_by_latent_factors(
            user_vectors, augment_vectors("movie", one, bias), ratings
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        lookups = [
            LookupTable(
                self.tables[axis].toDF(id_col, f"{axis}_offset", f"{axis}_vector"),
                [id_col],
            )
            for axis, id_col in AXES.items()
        ]
        baseline = (
            lit(self.constants["mean"]) + col("user_offset") + col("movie_offset")
        )
        prediction = baseline + dot("user_vector", "movie_vector", self.getRank())
        joined = look_up_all(dataset, lookups)
        return joined.select(*dataset.columns, prediction.alias("prediction"))
