import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import desc

from halfstar.operators.histogram import log_histogram
from halfstar.operators.quantiles import (
    RankTarget,
    compute_order_statistics,
    compute_exact_quantiles,
)
from halfstar.operators.ranking import with_row_number
from tests.support import assert_same_rows, create_df, settings


def test_row_numbers_are_consecutive_across_partitions(spark):
    values = random.Random(1).sample(range(10**6), 2000)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_row_number(
            create_df(spark, "x INT", zip(values)), "place", desc("x")
        )
    assert_same_rows(
        numbered_df.select("place", "x"), enumerate(sorted(values)[::-1], start=1)
    )


def test_quantiles_are_interpolated(spark):
    counts_df = create_df(spark, "n BIGINT", zip([1, 2, 3, 4, 10]))
    assert compute_exact_quantiles(counts_df, "n", [0.9], span=(0, 100)) == [(7.6, 4)]
    assert compute_exact_quantiles(counts_df.limit(0), "n", [0.9], span=(0, 100)) == []


@examples(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.floats(-1e6, 1e6) | st.floats(3, 3 + 1e-9), min_size=1, max_size=200)
)
def test_quantiles_match_numpy_regardless_of_expected_range(spark, values):
    probabilities = [0, 0.25, 0.9, 1]
    actual = compute_exact_quantiles(
        create_df(spark, "x DOUBLE", zip(values)), "x", probabilities, span=(0.0, 5.0)
    )
    assert [value for value, _ in actual] == pytest.approx(
        np.quantile(values, probabilities), abs=1e-9
    )


def test_order_statistics_preserve_int64_precision(spark):
    values = [-(2**63), -1, 5, 2**62, 2**62 + 1, 2**62 + 1, 2**63 - 2, 2**63 - 1]
    targets = [RankTarget(str(rank), (0, 10)) for rank in range(1, len(values) + 1)]
    actual = compute_order_statistics(
        create_df(spark, "x BIGINT", zip(values)), "x", targets
    )
    assert actual == {0: (len(values), values)}


def test_log_histogram_matches_worked_example(spark):
    bins = log_histogram(
        create_df(spark, "n BIGINT", zip([1, 2, 10, 100, 1000]))
    ).collect()
    assert len(bins) == 30
    assert sorted(row.bin for row in bins if row.n_ids) == [1, 4, 11, 20, 30]


def test_log_histogram_returns_single_bin_for_equal_counts(spark):
    assert_same_rows(
        log_histogram(create_df(spark, "n BIGINT", zip([7, 7]))), [(1, 7.0, 7.0, 2)]
    )
