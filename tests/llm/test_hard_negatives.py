import math

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col

from halfstar.llm import definitions, queries, vector_tiles
from halfstar.llm.hard_negatives import mine_hard_negatives
from halfstar.llm.threshold_join import PrefixIndex
from tests.llm.corpora import make_embeddings_df, make_edge_case_vectors
from tests.support import assert_same_rows, get_column_types


def brute_force_hard_negatives(rows: list[tuple], every: int) -> list[tuple]:
    quantized = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    triplets = []
    for anchor_id, anchor_vec, anchor_label in (
        row for row in quantized if row[0] % every == 0
    ):
        scored = [
            (vec_id, sum(a * b for a, b in zip(anchor_vec, vector)), label)
            for vec_id, vector, label in quantized
        ]
        scored = sorted(
            (row for row in scored if row[0] != anchor_id),
            key=lambda row: (-row[1], row[0]),
        )
        for pos_id, pos_score, _ in [row for row in scored if row[2] == anchor_label][
            :5
        ]:
            negatives = [
                row
                for row in scored
                if row[2] != anchor_label
                and 30 * pos_score <= 100 * row[1] <= 90 * pos_score
            ]
            triplets += [
                (anchor_id, pos_id, rank, row[0], pos_score, row[1])
                for rank, row in enumerate(negatives[:10], 1)
            ]
    return triplets


@pytest.mark.parametrize("density", [0.03, 0.2, 1.0])
def test_prefix_index_omits_suffixes_and_bounds_every_score(density):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-50, 50, (400, 100)) * (rng.random((400, 100)) < density)
    norm_threshold = 0.7 * np.median(np.linalg.norm(vectors, axis=1))
    index = PrefixIndex(vectors, norm_threshold)
    scores = vectors[:30] @ vectors.T
    lower_bounds, upper_bounds = index.bounds(vectors[:30])

    assert index.list_sizes.sum() < 0.7 * np.count_nonzero(vectors)
    assert (lower_bounds <= scores).all() and (scores <= upper_bounds).all()
    assert (
        np.mean(
            upper_bounds
            > norm_threshold * np.linalg.norm(vectors[:30], axis=1, keepdims=True)
        )
        < 0.1
    )


def test_negatives_match_brute_force_with_ties_and_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(vector_tiles, "BLOCK_NUMBERS", 16 * 60)
    rng = np.random.default_rng(2)
    vectors = rng.integers(-3, 4, (200, 6)) * (rng.random((200, 6)) < 0.6) / 4
    vectors[::3] = vectors[0]
    # The last labels are so rare that their positives include low and negative scores.
    labels = rng.choice(8, 200, p=[0.4, 0.3, 0.2] + [0.02] * 5)
    rows = [
        (i - 20, vector.tolist(), int(label))
        for i, (vector, label) in enumerate(zip(vectors, labels))
    ]
    rows += make_edge_case_vectors()
    actual = mine_hard_negatives(
        make_embeddings_df(spark, rows), col("vec_id") % 4 == 0
    )
    assert_same_rows(actual, brute_force_hard_negatives(rows, every=4))


def test_default_negatives_match_reference_sql(spark, large_dir):
    database = duckdb.connect()
    database.read_parquet(f"{large_dir}/embeddings.parquet").create_view("labelled")
    expected = database.sql(definitions.HARD_NEGATIVES_SQL)
    actual = queries.mine_default_negatives(queries.read_embeddings(spark, large_dir))
    assert actual.dtypes == get_column_types(expected)
    assert_same_rows(actual, expected.fetchall())


def test_empty_input_returns_no_negatives(spark):
    assert queries.mine_default_negatives(make_embeddings_df(spark, [])).isEmpty()


def test_raises_when_scores_would_overflow(spark):
    with pytest.raises(ValueError, match="64 bits"):
        queries.mine_default_negatives(
            make_embeddings_df(spark, [(0, [1e30], 1), (1, [1e30], 1)])
        )
