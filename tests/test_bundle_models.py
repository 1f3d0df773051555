"""Test that aggregating over bundles does not require the model's module on the executors."""

import sys
from types import ModuleType

import numpy as np
from pyspark import cloudpickle

from halfstar.operators.bundles import bundle_by_user


def test_model_deserializes_on_executors_that_cannot_import_its_class(
    spark, monkeypatch
):
    module = ModuleType("only_in_this_process")
    module.Model = type("Model", (), {"__module__": module.__name__, "scale": 3.0})
    monkeypatch.setitem(sys.modules, module.__name__, module)
    ratings = spark.range(10).selectExpr(
        "id % 4 AS user_id", "id AS movie_id", "2D AS rating"
    )
    bundles = bundle_by_user(ratings, "user_id", ["movie_id"], 1)
    cloudpickle.register_pickle_by_value(module)
    try:
        total = bundles.total(
            lambda rows, model: np.array([model.scale * rows["rating"].sum()]),
            module.Model(),
        )
    finally:
        cloudpickle.unregister_pickle_by_value(module)
    assert total.tolist() == [60.0]
