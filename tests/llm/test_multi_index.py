import math

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import col

from halfstar.llm import queries, vector_tiles
from halfstar.llm.multi_index import Cells, build_multi_index, search
from tests.llm.corpora import make_embeddings_df, make_edge_case_vectors
from tests.support import assert_same_rows, losing_shuffle_output


def brute_force_top_k(rows: list[tuple], k: int) -> list[tuple]:
    valid_rows = [
        (vec_id, vector)
        for vec_id, vector, _ in rows
        if vec_id is not None
        and any(vector or [])
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    neighbors = []
    for query_id, query in valid_rows:
        if query_id % 20 == 0:
            products = (
                (vec_id, [a * b for a, b in zip(query, vector)])
                for vec_id, vector in valid_rows
            )
            ranking = sorted(
                (-float(np.cumsum(terms)[-1]), vec_id)
                for vec_id, terms in products
                if vec_id != query_id
            )
            neighbors += [
                (query_id, rank, vec_id, -score)
                for rank, (score, vec_id) in enumerate(ranking[:k], 1)
            ]
    return neighbors


def test_nearest_first_yields_non_empty_cells_by_summed_distance():
    rng = np.random.default_rng(0)
    codebook_a = rng.normal(size=(7, 3))
    codebook_b = rng.normal(size=(7, 3))
    query = rng.normal(size=6)
    sizes = rng.integers(0, 3, 49)
    order = np.argsort(
        -np.add.outer(codebook_a @ query[:3], codebook_b @ query[3:]), axis=None
    )
    assert list(Cells([codebook_a, codebook_b], sizes, 10).nearest_first(query)) == [
        c for c in order if sizes[c]
    ]


def test_exhaustive_search_is_exact_with_cell_skew_and_lost_shuffle_output(
    spark, monkeypatch
):
    monkeypatch.setattr(vector_tiles, "BLOCK_NUMBERS", 16 * 40)
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(300, 7)) * rng.uniform(0.1, 3, (300, 1))).astype(
        np.float32
    )
    vectors[::3] = vectors[0]
    rows = [
        (i - 40, vector.tolist(), 0) for i, vector in enumerate(vectors)
    ] + make_edge_case_vectors()
    embeddings = make_embeddings_df(spark, rows)

    index = build_multi_index(embeddings)
    block_sizes = [n for _, n in index.entries.groupBy("block").count().collect()]
    assert sum(block_sizes) == 304 and max(block_sizes) <= 60
    with losing_shuffle_output(spark) as lost_outputs:
        actual = search(
            index, embeddings.filter(col("vec_id") % 20 == 0), 6, n_cells=10**6
        ).collect()
    assert lost_outputs
    assert_same_rows(actual, brute_force_top_k(rows, 6), tolerance=0)


def test_returns_all_candidates_when_fewer_than_k(spark):
    embeddings = make_embeddings_df(spark, make_edge_case_vectors())
    actual = search(
        build_multi_index(embeddings), embeddings.filter("vec_id % 20 = 0"), 20
    )
    assert_same_rows(actual, brute_force_top_k(make_edge_case_vectors(), 20))


def test_nearest_neighbors_reaches_90_percent_recall_with_exact_scores(
    spark, large_dir
):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{large_dir}/embeddings.parquet").to_pylist()
    ]
    expected = {
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(rows, 20)
    }
    result = queries.nearest_neighbors(spark, large_dir)
    actual = {
        (query_id, vec_id, score) for query_id, _, vec_id, score in result.collect()
    }
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )
