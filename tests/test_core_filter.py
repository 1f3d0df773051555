"""Test that the dense core filter uses broadcast joins when the core's IDs fit the broadcast threshold."""

from halfstar.operators import matrix
from tests.support import assert_same_rows, physical_plan, settings


def test_dense_core_uses_broadcast_joins_despite_many_low_activity_users(
    spark, monkeypatch
):
    original_look_up_all = matrix.look_up_all
    plans = []

    def look_up_and_record_plan(*args):
        filtered = original_look_up_all(*args)
        plans.append(physical_plan(filtered))
        return filtered

    monkeypatch.setattr(matrix, "look_up_all", look_up_and_record_plan)
    low_activity = spark.range(10, 20_000).selectExpr(
        "id AS user_id", "0L AS movie_id", "3D AS value"
    )
    high_activity = spark.range(200).selectExpr(
        "id % 10 AS user_id", "id DIV 10 AS movie_id", "4D AS value"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        core = matrix.dense_core(low_activity.union(high_activity))
    assert_same_rows(core, [(user_id, 0, 4.0) for user_id in range(10)])
    assert [plan.count("BroadcastHashJoin") for plan in plans] == [2]
