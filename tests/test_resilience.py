"""Results are unchanged when shuffle output is lost mid-query, as happens on executor failure."""

import pytest

from halfstar.plans.catalog import named_queries
from tests.support import (
    NO_BROADCAST,
    assert_same_rows,
    losing_shuffle_output,
    settings,
)


@pytest.mark.parametrize(
    "name", ["stratified_folds", "rating_matrix", "reg_movie_user_effects"]
)
def test_recomputed_tasks_give_the_same_result(spark, awkward_dir, name):
    query = named_queries()[name]
    expected = query(spark, awkward_dir).collect()
    shuffle_conf = NO_BROADCAST | {
        "spark.sql.adaptive.coalescePartitions.enabled": "false"
    }
    with settings(spark, shuffle_conf), losing_shuffle_output(spark) as lost_outputs:
        actual = query(spark, awkward_dir).collect()
    assert lost_outputs
    assert_same_rows(actual, expected)
