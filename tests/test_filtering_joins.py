"""Broadcast semi and anti joins filter rows before the shuffle join with a large table."""

import pytest

from halfstar.operators.joins import LookupTable, look_up_all
from tests.support import assert_same_rows, create_df, physical_plan


@pytest.mark.parametrize("how", ["semi", "anti"])
def test_broadcast_join_runs_before_shuffle_join(spark, how):
    pairs = [(user, movie) for user in range(4) for movie in range(4)] * 2
    user_lookup = LookupTable(
        create_df(spark, "user_id BIGINT", [(0,), (1,)]).hint("merge"),
        ["user_id"],
        size=2**40,
    )
    movie_lookup = LookupTable(
        create_df(spark, "movie_id BIGINT", [(0,), (1,)]), ["movie_id"], size=16
    )
    filtered_df = look_up_all(
        create_df(spark, "user_id BIGINT, movie_id BIGINT", pairs),
        [user_lookup, movie_lookup],
        how,
        salt=False,
    )
    plan = physical_plan(filtered_df)
    assert plan.index("SortMergeJoin") < plan.index("BroadcastHashJoin")
    assert_same_rows(
        filtered_df,
        [
            pair
            for pair in pairs
            if (max(pair) < 2 if how == "semi" else min(pair) >= 2)
        ],
    )
