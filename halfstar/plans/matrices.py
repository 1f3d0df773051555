"""Queries on the user-movie matrix: entries, dense submatrices and low-rank decompositions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from halfstar.functions.metrics import round_for_comparison
from halfstar.jobs.latent import factorize_and_score, run_residual_pca
from halfstar.models.decomposition import imputed_svd
from halfstar.operators import matrix
from halfstar.operators.sketches import estimate_activity_percentiles
from halfstar.plans.inputs import DataFolder
from halfstar.sources.schemas import ID_COLUMNS
from halfstar.sources.scratch import materialize, scratch_folder, tidy


@tidy
def rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating matrix in coordinate format with contiguous row and column indices."""
    return matrix.build_indexed_cells(DataFolder(spark, data_dir).ratings())


@tidy
def center_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Center each matrix entry by subtracting the user's mean."""
    cells = materialize(DataFolder(spark, data_dir).cells())
    centered = matrix.center_by_user_mean(cells, materialize(matrix.user_means(cells)))
    return centered.withColumn("centered", round_for_comparison(col("z"))).drop("z")


@tidy
def activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 90th percentile of entry counts per user and per movie."""
    thresholds = matrix.activity_thresholds(DataFolder(spark, data_dir).cells())
    return thresholds.withColumnRenamed("threshold", "p90")


@tidy
def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of entry counts per user and per movie."""
    return estimate_activity_percentiles(DataFolder(spark, data_dir).cells())


@tidy
def dense_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the submatrix of the 10% most active users and the 10% most rated movies."""
    return DataFolder(spark, data_dir).core()


@tidy
def iterated_dense_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-core: the largest submatrix with at least 26 entries per user, 3 per movie."""
    return matrix.compute_k_core(DataFolder(spark, data_dir).cells())


@tidy
def evaluation_scheme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign dense core users to four folds and hold out 25 entries per test user."""
    return matrix.assign_roles(DataFolder(spark, data_dir).core())


@tidy
def pca_explained_variance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the principal components that explain 90% of the residual variance.

    Residuals are those of the movie and user effects model on the dense core.
    """
    ratings = DataFolder(spark, data_dir).ratings()
    output_dir = output_dir or scratch_folder(spark, "components")
    return run_residual_pca(ratings, output_dir)


@tidy
def svd_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings for holdout pairs in the dense core using its rank-10 SVD."""
    data = DataFolder(spark, data_dir)
    pairs = data.ratings("holdout_ratings").select(*ID_COLUMNS).distinct()
    return imputed_svd(data.core()).predict(pairs)


@tidy
def matrix_factorization(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save user and movie latent factors, then predict the warm-start holdout ratings."""
    data = DataFolder(spark, data_dir)
    output_dir = output_dir or scratch_folder(spark, "factorization")
    return factorize_and_score(
        data.ratings(), data.ratings("holdout_ratings"), output_dir
    )
