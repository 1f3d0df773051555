import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, zeroifnull

from halfstar.llm import sparse_join
from halfstar.llm.expressions import document_key
from halfstar.llm.sparse_join import join_sparse, split_by_bloom_filter
from halfstar.sources.scratch import materialize
from tests.support import (
    NO_BROADCAST,
    assert_same_rows,
    create_df,
    physical_plan,
    settings,
)

ROWS = [
    (None, None),
    (None, "a"),
    (0, None),
    (3, "b"),
    (3, "b"),
    *((i, str(i)) for i in range(200)),
]


@pytest.fixture(scope="module")
def sides(spark):
    docs = create_df(spark, "doc_id BIGINT, text STRING", ROWS)
    left = materialize(docs.select(document_key().alias("doc"), "text"))
    matched = left.filter(zeroifnull("doc.doc_id") % 3 == 0)
    return left, materialize(matched.select("doc", length("text").alias("finding")))


@pytest.mark.parametrize("max_words", [1, 1 << 22])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_matches_regular_join_even_with_saturated_bloom_filter(
    spark, sides, monkeypatch, how, max_words
):
    monkeypatch.setattr(sparse_join, "MAX_WORDS", max_words)
    left, right = sides
    with settings(spark, NO_BROADCAST):
        actual = join_sparse(left, right, "doc", how)
        expected = left.join(right, "doc", how)
        plan = physical_plan(actual)
        assert plan.index("SortMergeJoin") < plan.index(
            "BroadcastHashJoin"
        ), "sifted too late"
        assert actual.dtypes == expected.dtypes
        assert_same_rows(actual, expected)


def test_bloom_filter_has_low_false_positive_rate(spark):
    candidates, unmatched = split_by_bloom_filter(
        spark.range(100_000), spark.range(5000), "id", n_keys=5000
    )
    assert unmatched.agg(F.min("id")).first()[0] >= 5000
    assert 100_000 - unmatched.count() == candidates.count() < 6000


def test_rejects_full_outer_join(sides):
    with pytest.raises(ValueError):
        join_sparse(*sides, "doc", "full")
