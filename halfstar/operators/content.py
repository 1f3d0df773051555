"""Content-based recommendations, which do not require the recommended movie to have ratings.

A user's profile holds the number of movies they liked per genre. Movies with the same *genre set*
are equally similar to any profile, so each user is scored against the genre sets that overlap their
profile, and only the first few movies of the top-scoring sets are considered as candidates.
"""

import math
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    split,
    struct,
    xxhash64,
)

from halfstar.functions.metrics import COMPARISON_DECIMALS
from halfstar.functions.scores import LIKE_THRESHOLD
from halfstar.operators.joins import join_lookup
from halfstar.operators.kernels import Batches, Columns, coalesce_batches
from halfstar.operators.ranking import top_k_per_group
from halfstar.operators.recommend import DEFAULT_NUM_RECOMMENDATIONS
from halfstar.operators.skew import repartition_for_parallelism
from halfstar.sources.schemas import ID_COLUMNS
from halfstar.sources.scratch import materialize, materialize_with_totals
from halfstar.sources.tables import union_all

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The catalogue is broadcast in blocks of about this size.
BLOCK_BYTES = 32_000_000


def split_genres(genres: Column | str = "genres") -> Column:
    """Split pipe-delimited genres into distinct, non-empty, verbatim names; null gives ``[]``."""
    names = array_remove(split(genres, r"\|"), "")
    return coalesce(sort_array(array_distinct(names)), array())


def build_genre_profiles(ratings: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """Count distinct liked movies as ``n`` per ``user_id`` and genre ``name`` from ``names``."""
    liked = (
        ratings.filter(col("rating") > LIKE_THRESHOLD).select(*ID_COLUMNS).distinct()
    )
    liked_with_genres = join_lookup(
        liked, movie_genres, "movie_id", how="inner", origin=ratings
    )
    user_genres = liked_with_genres.select("user_id", explode("names").alias("name"))
    return user_genres.groupBy("user_id", "name").agg(count("*").alias("n"))


def recommend_by_genres(
    ratings: DataFrame, movies: DataFrame, length: int = DEFAULT_NUM_RECOMMENDATIONS
) -> DataFrame:
    """Recommend the unrated movies with the highest positive cosine similarity to each user's profile.

    Returns ``user_id``, ``movie_id``, ``rank`` and ``similarity``. Ties go to the smaller movie id,
    and duplicate ratings do not affect the result.
    """
    movie_genres, totals = materialize_with_totals(
        movies.select("movie_id", split_genres().alias("names")).filter(
            size("names") > 0
        ),
        n_bytes=F.sum(octet_length(array_join("names", "")) + 4 * size("names") + 12),
    )
    profiles = materialize(build_genre_profiles(ratings, movie_genres))
    squared_norms = (
        repartition_for_parallelism(profiles, "user_id")
        .groupBy("user_id")
        .agg(F.sum(F.pow("n", 2)).alias("square"))
    )
    n_blocks = math.ceil((totals["n_bytes"] or 1) / BLOCK_BYTES)

    def recommend_from_block(block: int) -> DataFrame:
        """Return a block's top movies; per-user arrays are bounded by its genres and movies."""
        in_block = pmod(xxhash64("movie_id"), lit(n_blocks)) == block
        block_movies = movie_genres.filter(in_block)
        block_profiles = profiles
        if n_blocks > 1:
            block_genres = materialize(
                block_movies.select(explode("names").alias("name")).distinct()
            )
            block_profiles = join_lookup(profiles, block_genres, "name", how="semi")
        user_profiles = repartition_for_parallelism(block_profiles, "user_id").groupBy(
            "user_id"
        )
        user_profiles = user_profiles.agg(
            collect_list(struct("name", "n")).alias("profile")
        )
        rated = join_lookup(
            ratings, block_movies.select("movie_id"), "movie_id", how="semi"
        )
        rated = rated.groupBy("user_id").agg(collect_set("movie_id").alias("rated"))
        catalogue = movies.sparkSession.sparkContext.broadcast(block_movies.toArrow())
        return (
            user_profiles.join(squared_norms, "user_id")
            .join(rated, "user_id", "left")
            .mapInArrow(
                partial(_top_movies_kernel, catalogue, length),
                "user_id BIGINT, movie_id BIGINT, similarity DOUBLE",
            )
        )

    candidates = union_all(map(recommend_from_block, range(n_blocks)))
    ranked = top_k_per_group(
        candidates, length, "user_id", desc("similarity"), "movie_id"
    )
    return ranked.select(*ID_COLUMNS, "rank", "similarity")


class _GenreIndex:
    """An inverted index of one catalogue block: genre to genre sets, and genre set to movies."""

    def __init__(self, movies: pa.Table) -> None:
        movies = movies.sort_by("movie_id")
        genre_sets = pc.dictionary_encode(
            pc.binary_join(movies["names"].combine_chunks(), "|")
        )
        self._ids = movies["movie_id"].to_numpy()
        self._kind_of = genre_sets.indices.to_numpy()
        self._movies = _GroupedValues(self._kind_of, self._ids)
        genre_lists = pc.split_pattern(genre_sets.dictionary, "|")
        names = pc.dictionary_encode(genre_lists.flatten())
        self.names = names.dictionary
        self._n_names = genre_lists.value_lengths().to_numpy()
        self._kinds = _GroupedValues(
            names.indices.to_numpy(), genre_lists.value_parent_indices().to_numpy()
        )

    def best(
        self,
        names: np.ndarray,
        counts: np.ndarray,
        square: float,
        rated: np.ndarray,
        length: int,
    ) -> Columns:
        """Return the top unrated movies for a profile whose genres in this block are ``names``."""
        sizes = self._kinds.sizes[names]
        dots = np.bincount(
            self._kinds.take(names, sizes), counts.repeat(sizes), len(self._n_names)
        )
        similarity = (dots / np.sqrt(square * self._n_names)).round(COMPARISON_DECIMALS)
        n_rated = np.bincount(
            self._kind_of[self._ids.searchsorted(rated)], minlength=len(dots)
        )
        similarity[n_rated == self._movies.sizes] = 0

        # Each remaining genre set has an unrated movie, so the top ``length`` sets plus ties suffice.
        cutoff = np.partition(similarity, -length)[-length] if len(dots) > length else 0
        top_sets = np.flatnonzero((similarity >= cutoff) & (similarity > 0))
        sizes = np.minimum(self._movies.sizes[top_sets], n_rated[top_sets] + length)
        ids = self._movies.take(top_sets, sizes)
        similarity = similarity[top_sets].repeat(sizes)
        unrated = np.flatnonzero(
            rated.searchsorted(ids) == rated.searchsorted(ids, "right")
        )
        order = unrated[np.lexsort((ids[unrated], -similarity[unrated]))[:length]]
        return {"movie_id": ids[order], "similarity": similarity[order]}


class _GroupedValues:
    """Values grouped by zero-based integer key, preserving input order within each group."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self.sizes = np.bincount(keys)
        self._values = values[np.argsort(keys, kind="stable")]
        self._starts = self.sizes.cumsum() - self.sizes

    def take(self, keys: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the first ``sizes[i]`` values of each group ``keys[i]``, concatenated."""
        offsets = (self._starts[keys] - sizes.cumsum() + sizes).repeat(sizes)
        return self._values[np.arange(len(offsets)) + offsets]


def _top_movies_kernel(catalogue: Broadcast, length: int, batches: Batches) -> Batches:
    def recommend_for_users(
        index: _GenreIndex, users: pa.RecordBatch
    ) -> Iterator[Columns]:
        names, counts = users["profile"].flatten().flatten()
        offsets = users["profile"].value_lengths().to_numpy().cumsum()[:-1]
        names = np.split(pc.index_in(names, index.names).to_numpy(), offsets)
        profiles = zip(
            names, np.split(counts.to_numpy(), offsets), users["square"].to_numpy()
        )
        for user_id, profile, rated in zip(
            users["user_id"].to_numpy(), profiles, users["rated"]
        ):
            rated = (
                np.sort(rated.values.to_numpy())
                if rated.is_valid
                else np.empty(0, np.int64)
            )
            top_movies = index.best(*profile, rated, length)
            yield {
                "user_id": np.full(len(top_movies["movie_id"]), user_id),
                **top_movies,
            }

    if len(catalogue.value):
        index = _GenreIndex(catalogue.value)
        for users in batches:
            yield from coalesce_batches(recommend_for_users(index, users))
