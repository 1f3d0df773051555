"""Preprocessing for neighborhood models keeps shuffle sizes small."""

from itertools import groupby

import numpy as np

from halfstar.models.neighborhood import Profiles
from halfstar.operators.matrix import dense_core
from tests.support import NO_BROADCAST, assert_same_rows, settings


def test_rows_with_same_user_and_value_are_contiguous(spark):
    low_activity_df = spark.range(100, 1100).selectExpr(
        "id AS user_id", "id AS movie_id", "3D AS value"
    )
    high_activity_df = spark.range(1200).selectExpr(
        "id % 20 AS user_id", "id DIV 20 AS movie_id", "1D + id % 3 AS value"
    )
    with settings(spark, NO_BROADCAST):
        core_df = dense_core(low_activity_df.union(high_activity_df))
        centered_df = Profiles.of(high_activity_df).cells
    assert_same_rows(core_df, high_activity_df)
    assert_same_rows(
        centered_df, high_activity_df.selectExpr("user_id", "movie_id", "value - 2")
    )
    for df in core_df, centered_df:
        assert len(list(groupby(df.drop("movie_id").collect()))) == 20 * 3
