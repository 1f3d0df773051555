import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import col, collect_list, greatest, sort_array

from halfstar.llm import ordering
from halfstar.llm.components import connected_components
from halfstar.llm.expressions import running_sums, prefix_scan
from tests.support import assert_same_rows, create_df


def test_prefix_scans_match_accumulate_across_array_lengths(spark):
    rng = random.Random(0)
    arrays = [[rng.randint(0, 99) for _ in range(size)] for size in [*range(18), 1000]]
    df = create_df(spark, "a ARRAY<INT>", [[array] for array in arrays])
    result_df = df.select(running_sums(col("a")), prefix_scan(col("a"), greatest))
    assert_same_rows(
        result_df, [(list(accumulate(a)), list(accumulate(a, max))) for a in arrays]
    )


def test_offsets_accumulate_across_slices_of_skewed_group(spark, monkeypatch):
    monkeypatch.setattr(ordering, "SLICE_BITS", 3)
    rows = [(("hot", "hot", "cold", None)[i % 4], i, i % 7) for i in range(300)]
    df = create_df(spark, "group STRING, i INT, amount INT", rows)
    result_df = ordering.with_offset(df, "offset", col("amount"), ["group"], ["i"])
    expected_offsets = [
        sum(a for g, j, a in rows if g == group and j < i) for group, i, _ in rows
    ]
    assert_same_rows(
        result_df, [(*row, offset) for row, offset in zip(rows, expected_offsets)]
    )


@pytest.mark.parametrize("path_length", [2, 150])
def test_connected_components_on_path_star_and_self_loop(spark, path_length):
    path, star = range(path_length), range(1000, 1300)
    edges = [*pairwise(path), *((leaf, 1150) for leaf in star), (5000, 5000)]
    components_df = connected_components(create_df(spark, "a BIGINT, b BIGINT", edges))
    components = (
        components_df.groupBy("root").agg(sort_array(collect_list("node"))).collect()
    )
    assert sorted(nodes for _, nodes in components) == [list(path), list(star)]
    assert all(root in nodes for root, nodes in components)
