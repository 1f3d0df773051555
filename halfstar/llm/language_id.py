"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Each language
is clustered into a few centroids to cover its different scripts and registers. The centroid with the
highest cosine similarity determines the language, and texts far from every centroid are rejected.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    floor,
    greatest,
    lit,
    log2,
    xxhash64,
)

from halfstar.llm.batches import Batches
from halfstar.operators.joins import join_lookup
from halfstar.operators.ranking import top_k_per_group
from halfstar.sources.scratch import materialize, get_stored_row_count, tidy

UNDETERMINED = "und"
NGRAM_SIZES = (1, 2, 3)
N_FEATURES = 1 << 16

# Each centroid takes 256 KB, so this caps the model size at 512 MB.
MAX_CENTROIDS = 2048

BINS_PER_DOUBLING = 16
CLUSTERING_STEPS = 8
MIN_CLUSTER_SHARE = 0.05
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageCentroids:
    """A fitted nearest-centroid language classifier.

    Attributes:
        idf: The inverse document frequency of each feature.
        centroids: One unit vector per column.
        languages: The language of each centroid.
        noise: For each centroid, the n-gram count above which the language signal exceeds sampling
            noise. A text with n n-grams has an expected cosine of ``sqrt(n / (n + noise))``.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    noise: np.ndarray


@tidy
def fit_languages(
    docs: DataFrame, texts_per_language: int = 1000, centroids_per_language: int = 4
) -> LanguageCentroids:
    """Fit on ``text`` and ``lang``, using at most ``texts_per_language`` distinct texts per language.

    Texts are sampled by hash and are not truncated. Rows with a null language or no letters are
    ignored; if no rows remain, the model has no languages.
    """
    labelled = docs.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    labelled = labelled.select("lang", xxhash64("text").alias("ticket"), "text")
    cutoffs = _find_sample_cutoffs(labelled.drop("text"), texts_per_language)
    if get_stored_row_count(cutoffs) * centroids_per_language > MAX_CENTROIDS:
        raise ValueError(
            f"The languages would need more than {MAX_CENTROIDS} centroids."
        )
    sample = (
        labelled.join(broadcast(cutoffs), "lang")
        .filter(col("ticket") <= col("last"))
        .dropDuplicates(["lang", "ticket"])
    )
    vectors = materialize(
        sample.mapInArrow(
            _count_ngrams,
            "lang STRING, ticket BIGINT, features ARRAY<INT>, counts ARRAY<FLOAT>",
        )
    )

    doc_counts = (
        vectors.select(explode("features").alias("feature")).groupBy("feature").count()
    )
    doc_counts = doc_counts.toArrow()
    doc_frequency = np.zeros(N_FEATURES)
    doc_frequency[doc_counts["feature"].to_numpy()] = doc_counts["count"].to_numpy()
    idf = (
        1 + np.log((1 + get_stored_row_count(vectors)) / (1 + doc_frequency))
    ).astype(np.float32)

    def fit_centroids(language_sample: pa.Table) -> pa.Table:
        return _spherical_k_means(
            language_sample.sort_by("ticket"), idf, centroids_per_language
        )

    schema = "lang STRING, number BIGINT, noise DOUBLE, centroid ARRAY<FLOAT>"
    clusters = vectors.groupBy("lang").applyInArrow(fit_centroids, schema).toArrow()
    clusters = clusters.sort_by([("lang", "ascending"), ("number", "ascending")])
    centroids = (
        clusters["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, N_FEATURES)
    )
    return LanguageCentroids(
        idf,
        centroids.T.copy(),
        clusters["lang"].to_pylist(),
        clusters["noise"].to_numpy(),
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageCentroids,
    name: str = "language",
    max_distance: float = 0.5,
) -> DataFrame:
    """Add or replace the struct column ``name`` with a language prediction based only on ``text``.

    The fields are ``lang`` (the nearest centroid's language), ``score`` (the cosine similarity to
    that centroid), ``distance`` (the relative shortfall from the cosine expected for the text's
    length) and ``rejected`` (whether the distance exceeds ``max_distance``).

    Text that is null or has no letters is labelled ``und`` and rejected. An empty model labels all
    other text ``und`` too, but does not reject it. Long texts are not truncated, ties go to the
    first language in code point order, and all rows are preserved regardless of other columns.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.idf, model.centroids)
    )
    languages, noise = model.languages, model.noise

    def classify(
        counter: _NgramCounter, text: str | None
    ) -> tuple[str, float, float, bool]:
        features, counts = counter.count(text or "")
        if not len(features) or not languages:
            return UNDETERMINED, 0.0, 1.0, not len(features)
        idf, centroids = broadcast_model.value
        cosines = _l2_normalize(counts * idf[features]) @ centroids.take(
            features, axis=0
        )
        nearest = cosines.argmax()
        score = min(float(cosines[nearest]), 1.0)
        n = float(counts.sum())
        distance = max(0.0, 1 - score / math.sqrt(n / (n + noise[nearest])))
        return languages[nearest], score, distance, distance > max_distance

    @arrow_udf("lang STRING, score DOUBLE, distance DOUBLE, rejected BOOLEAN")
    def classify_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _NgramCounter()
        fields = {
            "lang": "string",
            "score": "double",
            "distance": "double",
            "rejected": "bool",
        }
        for texts in batches:
            yield pa.array(
                [classify(counter, text.as_py()) for text in texts], pa.struct(fields)
            )

    return docs.withColumn(name, classify_batches("text"))


def _find_sample_cutoffs(hashes: DataFrame, n: int) -> DataFrame:
    """Return each language's nth smallest distinct ``ticket`` hash as ``last``.

    Languages with fewer than n hashes get their largest. Hashes are counted in logarithmic bins, so
    the bin containing the nth holds a small fraction of n at any corpus size. Only that bin is ranked.
    """
    hash_offset = greatest(col("ticket") + 2.0**63, lit(1.0))
    binned = materialize(hashes.distinct()).withColumn(
        "bin", floor(BINS_PER_DOUBLING * log2(hash_offset))
    )
    n_preceding = F.sum("count").over(Window.partitionBy("lang").orderBy("bin")) - col(
        "count"
    )
    bins = (
        binned.groupBy("lang", "bin")
        .count()
        .withColumn("before", n_preceding)
        .filter(col("before") < n)
    )
    cutoff_bins = materialize(
        bins.groupBy("lang").agg(
            F.max("bin").alias("bin"), F.max("before").alias("before")
        )
    )
    ranked = top_k_per_group(
        join_lookup(binned, cutoff_bins, "lang", "bin", how="inner"),
        n,
        "lang",
        "ticket",
    )
    sampled = ranked.filter(col("before") + col("rank") <= n)
    return materialize(sampled.groupBy("lang").agg(F.max("ticket").alias("last")))


class _NgramCounter:
    """Counts hashed character n-grams after lowercasing and collapsing non-letter runs to one space."""

    def __init__(self) -> None:
        self._letters = np.strings.isalpha(
            np.arange(0x110000, dtype=np.uint32).view("U1")
        )

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
        is_letter = self._letters.take(code_points)
        if not is_letter.any():
            return np.empty(0, np.int32), np.empty(0, np.float32)
        keep_mask = is_letter.copy()
        keep_mask[0], keep_mask[1:] = True, is_letter[1:] | is_letter[:-1]
        code_points = np.where(is_letter, code_points, np.uint32(ord(" ")))[keep_mask]

        rolling_hashes = np.zeros(len(code_points) + 1, np.uint32)
        hashes = []
        for size in range(1, max(NGRAM_SIZES) + 1):
            rolling_hashes = (
                rolling_hashes[:-1] + code_points[size - 1 :]
            ) * _HASH_MULTIPLIER
            if size in NGRAM_SIZES:
                hashes.append((rolling_hashes >> 16).astype(np.uint16))
        hashes = np.sort(np.concatenate(hashes), kind="stable")
        run_ends = np.append(np.flatnonzero(hashes[1:] != hashes[:-1]), len(hashes) - 1)
        return hashes[run_ends].astype(np.int32), np.diff(run_ends, prepend=-1).astype(
            np.float32
        )


def _l2_normalize(vector: np.ndarray) -> np.ndarray:
    return vector / np.sqrt(vector @ vector)


def _count_ngrams(batches: Batches) -> Batches:
    counter = _NgramCounter()
    for batch in batches:
        ngram_counts = [counter.count(text.as_py()) for text in batch["text"]]
        yield pa.record_batch(
            {
                "lang": batch["lang"],
                "ticket": batch["ticket"],
                "features": pa.array(
                    [features for features, _ in ngram_counts], pa.list_(pa.int32())
                ),
                "counts": pa.array(
                    [counts for _, counts in ngram_counts], pa.list_(pa.float32())
                ),
            }
        )


def _spherical_k_means(sample: pa.Table, idf: np.ndarray, k: int) -> pa.Table:
    """Run spherical k-means on one language's sample, dropping tiny clusters formed by noisy text."""
    features = [cell.values.to_numpy() for cell in sample["features"]]
    counts = [cell.values.to_numpy() for cell in sample["counts"]]
    vectors = [
        (indices, _l2_normalize(tf * idf[indices]))
        for indices, tf in zip(features, counts)
    ]

    assignments = np.arange(len(vectors)) % k
    for _ in range(CLUSTERING_STEPS):
        sums = np.zeros((k, N_FEATURES), np.float32)
        for cluster, (indices, weights) in zip(assignments, vectors):
            sums[cluster, indices] += weights
        sizes = np.bincount(assignments, minlength=k)
        meets_min_size = sizes >= min(MIN_CLUSTER_SHARE * len(vectors), sizes.max())
        centroids = np.array([_l2_normalize(total) for total in sums[meets_min_size]])
        cosines = np.array(
            [centroids[:, indices] @ weights for indices, weights in vectors]
        )
        assignments = cosines.argmax(axis=1)

    # Sampling n n-grams from a centroid's distribution p adds n * sum(p * idf^2) to the vector's
    # squared norm, on top of the n^2 * sum((p * idf)^2) component along the centroid.
    noise = (centroids @ idf) * (centroids @ (1 / idf))
    return pa.table(
        {
            "lang": [sample["lang"][0].as_py()] * len(centroids),
            "number": np.arange(len(centroids)),
            "noise": noise.astype(np.float64),
            "centroid": list(centroids),
        }
    )
