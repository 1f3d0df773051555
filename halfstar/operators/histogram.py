"""Log-scale histograms of rating activity."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, greatest, lit, log10

from halfstar.session import map_concurrently
from halfstar.sources.schemas import AXES
from halfstar.sources.scratch import materialize_with_totals
from halfstar.sources.tables import literal_table, union_all

BINS = 30
# Log values within this tolerance of a bin edge are treated as lying on the edge.
EDGE_TOLERANCE = 1e-9


def log_histogram(counts: DataFrame, bins: int = BINS) -> DataFrame:
    """Bin the positive column ``n`` by its base-10 logarithm, keeping empty bins in the output.

    Bins are closed on the right and centred on multiples of their width. If all counts are equal,
    there is a single bin.
    """
    if bins < 2:
        raise ValueError("A histogram needs at least two bins.")
    frequencies, bounds = materialize_with_totals(
        counts.groupBy("n").agg(count("*").alias("ids")),
        low=F.min("n"),
        high=F.max("n"),
    )
    low, high = bounds["low"], bounds["high"]
    if low == high:
        edges = [] if low is None else [(1, float(low), float(high))]
        bin_index = lit(1)
    else:
        width = (math.log10(high) - math.log10(low)) / (bins - 1)
        origin = (
            math.floor((math.log10(low) + EDGE_TOLERANCE) / width - 0.5) + 0.5
        ) * width
        edges = [
            (b, 10 ** (origin + (b - 1) * width), 10 ** (origin + b * width))
            for b in range(1, bins + 1)
        ]
        bin_index = greatest(
            lit(1), ceil((log10("n") - EDGE_TOLERANCE - origin) / width)
        )
    binned = frequencies.withColumn("bin", bin_index.cast("int"))
    bin_counts = binned.groupBy("bin").agg(F.sum("ids").alias("n_ids"))
    all_bins = literal_table(
        counts.sparkSession, edges, "bin INT, lower_count DOUBLE, upper_count DOUBLE"
    )
    return all_bins.join(bin_counts, "bin", "left").fillna({"n_ids": 0})


def activity_histograms(ratings: DataFrame, bins: int = BINS) -> DataFrame:
    """Return histograms of ratings per user and ratings per movie, labelled by ``axis``."""

    def build_histogram(axis: str) -> DataFrame:
        counts = ratings.groupBy(AXES[axis]).agg(count("*").alias("n"))
        return log_histogram(counts, bins).select(lit(axis).alias("axis"), "*")

    return union_all(map_concurrently(ratings.sparkSession, build_histogram, AXES))
