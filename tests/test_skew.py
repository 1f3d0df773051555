import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr, lit, raise_error, spark_partition_id

from halfstar.operators.joins import join_lookup
from halfstar.operators.skew import repartition_with_salt
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import write_table
from tests.support import NO_BROADCAST, assert_same_rows, physical_plan, settings

NUM_ROWS = 12_000
LARGE_TABLE_CONF = NO_BROADCAST | {
    "spark.sql.adaptive.coalescePartitions.enabled": "false"
}


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed rows: one third with key 7, one third with a null key, the rest with unique keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    return spark.range(0, NUM_ROWS, 1, 48).selectExpr(key_expr)


@pytest.fixture(scope="module")
def table(spark):
    return materialize(
        spark.range(5000).selectExpr("int(nullif(id, 0)) AS key", "id AS value")
    )


def max_hot_key_share_per_task(df) -> float:
    partition_counts = df.groupBy("key", spark_partition_id()).count()
    return partition_counts.agg(F.max("count")).first()[0] / (NUM_ROWS / 3)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salting_preserves_join_results(spark, rows, table, how):
    lookup_df = table.withColumnRenamed("key", "other")
    expected = rows.join(lookup_df, expr("key <=> other"), how).drop("other").collect()
    assert_same_rows(join_lookup(rows, table, "key", how=how), expected)
    with settings(spark, LARGE_TABLE_CONF):
        assert_same_rows(join_lookup(rows, table, "key", how=how), expected)


def test_lookup_is_broadcast_only_within_threshold(spark, rows, table):
    assert "BroadcastHashJoin" in physical_plan(join_lookup(rows, table, "key"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert "Broadcast" not in physical_plan(join_lookup(rows, table, "key"))


@pytest.mark.parametrize("is_intermediate", [True, False])
def test_small_file_with_high_row_count_is_not_broadcast(
    spark, rows, tmp_path, is_intermediate
):
    compressible_df = spark.range(0, 50_000, 1, 1).selectExpr("id % 2 AS key")
    materialized_df = materialize(compressible_df)
    lookup_df = (
        materialized_df
        if is_intermediate
        else write_table(materialized_df, str(tmp_path), "keys")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50000"}):
        assert "Broadcast" in physical_plan(rows.join(lookup_df, "key", "left"))
        assert "Broadcast" not in physical_plan(join_lookup(rows, lookup_df, "key"))


def test_shuffle_join_spreads_hot_keys_across_partitions(spark, rows, table):
    with settings(spark, LARGE_TABLE_CONF):
        assert max_hot_key_share_per_task(join_lookup(rows, table, "key")) <= 0.5


def test_hot_key_in_single_partition_is_salted_by_other_id_column(spark, table):
    single_partition_df = spark.range(0, NUM_ROWS, 1, 1).selectExpr(
        "if(id % 3 = 0, 7, id) AS key", "id AS user_id"
    )
    with settings(spark, LARGE_TABLE_CONF):
        assert (
            max_hot_key_share_per_task(join_lookup(single_partition_df, table, "key"))
            <= 0.5
        )


def test_hot_keys_are_detected_from_origin_without_evaluating_join_input(
    spark, rows, table
):
    failing_df = rows.filter(raise_error(concat(lit("computed "), "key")).isNull())
    with settings(spark, LARGE_TABLE_CONF):
        assert "_salt" in physical_plan(
            join_lookup(failing_df, table, "key", origin=rows)
        )
        assert (
            max_hot_key_share_per_task(join_lookup(rows, table, "key", origin=rows))
            <= 0.5
        )


def test_salted_repartition_spreads_hot_keys_and_colocates_other_keys(spark, rows):
    with settings(spark, LARGE_TABLE_CONF):
        assert max_hot_key_share_per_task(repartition_with_salt(rows, "key")) <= 0.5
        repartitioned_df = repartition_with_salt(
            spark.range(0, NUM_ROWS, 1, 48).selectExpr("id % 500 AS key"), "key"
        )
        assert (
            repartitioned_df.select("key", spark_partition_id()).distinct().count()
            == 500
        )
