"""Test that corpus query results are unchanged when shuffle output is lost mid-query, as on executor loss."""

import pytest

from halfstar.llm import queries
from tests.support import assert_same_rows, losing_shuffle_output, settings


def hard_negatives(spark, data_dir):
    return queries.mine_default_negatives(queries.read_embeddings(spark, data_dir))


QUERIES = [
    queries.source_mixing,
    queries.resharding,
    queries.jaccard_join,
    queries.decontamination,
    queries.language_id,
    queries.quality_rules,
    queries.token_alignment,
    hard_negatives,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_results_are_unchanged_after_task_recomputation(spark, small_dir, query):
    expected = query(spark, small_dir).collect()
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, no_coalesce_conf), losing_shuffle_output(
        spark
    ) as lost_shuffle_ids:
        actual = query(spark, small_dir).collect()
    assert lost_shuffle_ids and expected
    assert_same_rows(actual, expected)
