"""Test the named queries against their reference SQL or invariants, and on an empty corpus."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pytest

from halfstar.llm import definitions, queries
from tests.llm.corpora import corpus_database, documents, make_embeddings_df
from tests.support import (
    assert_plan_scales,
    assert_same_rows,
    create_df,
    physical_plan,
    get_column_types,
)

ALL_QUERIES = [
    queries.line_dedup,
    queries.lm_scoring,
    queries.source_mixing,
    queries.jaccard_join,
    queries.quality_rules,
    queries.conversations,
    queries.resharding,
    queries.decontamination,
    queries.language_id,
    queries.pii_sanitization,
    queries.token_alignment,
    queries.nearest_neighbors,
]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.line_dedup, definitions.KEPT_LINES_SQL),
        (queries.jaccard_join, definitions.JACCARD_COMPONENTS_SQL),
        (queries.decontamination, definitions.CONTAINED_ITEMS_SQL),
    ],
    ids=["lines", "components", "contamination"],
)
def test_query_matches_reference_sql(spark, medium_dir, query, sql):
    result = query(spark, medium_dir)
    expected = corpus_database(medium_dir).sql(sql)
    assert result.dtypes == get_column_types(expected)
    assert_same_rows(result, expected.fetchall())


def test_language_model_is_fit_on_training_fold_only(spark, small_dir):
    database = corpus_database(small_dir)
    scored = queries.lm_scoring(spark, small_dir)
    doc_ids = [
        doc_id for (doc_id,) in database.sql("SELECT doc_id FROM documents").fetchall()
    ]
    train_ids = [
        doc_id for doc_id in doc_ids if zlib.crc32(str(doc_id).encode()) % 7 != 2
    ]
    database.register("training", pd.DataFrame({"doc_id": train_ids}))
    expected = database.sql(definitions.UNIGRAM_SCORES_SQL)

    assert_same_rows(scored.select(expected.columns), expected.fetchall())
    assert_same_rows(scored.where("NOT held_out").select("doc_id"), zip(train_ids))


def test_resharding_preserves_documents_and_balances_shard_sizes(spark, medium_dir):
    assignments = queries.resharding(spark, medium_dir).toPandas()
    texts = (
        corpus_database(medium_dir)
        .sql("SELECT doc_id, encode(text) FROM documents")
        .fetchall()
    )
    expected = [(doc_id, len(raw) + 1, zlib.crc32(raw)) for doc_id, raw in texts]
    assert_same_rows(
        assignments[["doc_id", "size", "text_crc32"]].itertuples(index=False), expected
    )

    shard_sizes = assignments.groupby("shard")["size"].sum()
    assert list(shard_sizes.index) == list(range(16))
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= assignments["size"].max()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard").slot
    )


def test_pii_spans_are_counted_and_hashed(spark, tmp_path):
    # The email address and numbers are synthetic.
    text = "é kim@example.org +000000000000, 192.0.2.1"
    documents(spark, [(1, text)]).write.parquet(f"{tmp_path}/documents.parquet")
    spans = "email:2:17,phone:18:31,card:19:31,ip:33:42"
    result = queries.pii_sanitization(spark, str(tmp_path)).drop("sanitized_sha256")
    assert "Python" not in physical_plan(result) and "Arrow" not in physical_plan(
        result
    )
    assert_same_rows(
        result, [(1, 1, 1, 1, 1, hashlib.sha256(spans.encode()).hexdigest(), spans, 4)]
    )


def test_all_queries_handle_empty_corpus(spark, tmp_path):
    def count_rows(query) -> int:
        result = query(spark, str(tmp_path))
        assert_plan_scales(result)
        return len(result.collect())

    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    make_embeddings_df(spark, []).write.parquet(f"{tmp_path}/embeddings.parquet")
    messages = create_df(
        spark, "message_id STRING, sent_at BIGINT, role STRING, text STRING", []
    )
    messages.write.parquet(f"{tmp_path}/messages.parquet")
    create_df(spark, "item_id BIGINT, text STRING", []).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    with ThreadPoolExecutor(5) as pool:
        assert list(pool.map(count_rows, ALL_QUERIES)) == [0] * len(ALL_QUERIES)
