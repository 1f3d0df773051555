"""Mine (anchor, positive, negative) training triplets with semi-hard negatives.

A row with a different label that scores almost as high as a positive is often mislabelled, and one
that scores far lower gives no training signal. Each anchor-positive pair therefore has a score
window derived from the positive's score, and its negatives are the top-scoring rows in that window.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    isnotnull,
    lit,
    monotonically_increasing_id,
    transform,
)

from halfstar.llm.threshold_join import MAX_SCORE, Pool, fill_windows
from halfstar.llm.vector_tiles import is_finite
from halfstar.sources.scratch import materialize, tidy

# Successive search thresholds, as fractions of the score window measured from the top. They only
# affect performance. The window for positives covers all scores, so for vectors of equal norm
# its thresholds correspond to cosine similarities of 0.4 and 0.1.
POSITIVE_DEPTHS = (0.3, 0.45)
NEGATIVE_DEPTHS = (0.125, 0.5)


@tidy
def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 10,
    percents: tuple[int, int] = (30, 90),
    scale: int = 256,
) -> DataFrame:
    """Return the top negatives for each anchor and each of its top positives.

    Positives share the anchor's label. Negatives have a different label and score between the two
    ``percents`` of the positive's score, inclusive.

    Each component x is quantized to floor(``scale`` * x), so scores (inner products) are exact
    integers. Matches are ranked by descending score, then ascending id. The result is exact.

    Args:
        embeddings: ``vec_id``, ``embedding`` and ``label``. Other columns are ignored.
        is_anchor: Predicate that selects the anchor rows.

    Returns ``anchor_id``, ``positive_id``, one-based ``rank``, ``negative_id``, ``positive_score``
    and ``negative_score``. A positive scoring below zero has an empty window and produces no rows.

    Rows are excluded if the id, label or vector is null, or if any component is null or non-finite.
    Shorter vectors, including empty ones, are treated as zero-padded. Duplicate rows are kept, but
    an anchor never matches a row with its own id. Empty input produces an empty result.
    """
    if min(n_positives, n_negatives) < 1:
        raise ValueError("At least one positive and one negative must be wanted.")
    valid_rows = embeddings.filter(
        isnotnull("vec_id") & isnotnull("label") & is_finite("embedding")
    )
    pool = Pool.of(
        valid_rows.select(
            col("vec_id").cast("long"),
            "label",
            transform("embedding", lambda x: floor(scale * x.cast("double"))).alias(
                "vector"
            ),
            is_anchor.alias("is_anchor"),
        )
    )
    anchors = pool.rows.filter("is_anchor").withColumn("window", col("row"))
    unbounded_windows = anchors.withColumns(
        {"low": lit(-MAX_SCORE), "high": lit(MAX_SCORE)}
    )
    positives = fill_windows(
        unbounded_windows, pool, n_positives, True, POSITIVE_DEPTHS
    )
    positives = positives.selectExpr(
        "window", "match AS positive_id", "score AS positive_score"
    )

    low, high = (
        col("positive_score").cast("decimal(20, 0)") * percent / 100
        for percent in percents
    )
    bounds = {"low": ceil(low).cast("long"), "high": floor(high).cast("long")}
    windows = anchors.join(positives, "window").withColumns(bounds)
    windows = materialize(windows.withColumn("window", monotonically_increasing_id()))
    negatives = fill_windows(windows, pool, n_negatives, False, NEGATIVE_DEPTHS)
    return negatives.join(windows, "window").selectExpr(
        "vec_id AS anchor_id",
        "positive_id",
        "rank",
        "match AS negative_id",
        "positive_score",
        "score AS negative_score",
    )
