"""Check that scoring tree models together gives the same predictions as scoring them individually."""

from __future__ import annotations

import numpy as np

from tests.support import to_pandas
from tripmart.forecast.metrics import predict_with_models
from tripmart.forecast.models import LinearModel, TreeModel
from tripmart.operators.trees import LEAF, Ensemble, TreeStructure, Tree


def make_stump(name: str, feature: str, threshold: float) -> TreeModel:
    structure = TreeStructure(
        *map(
            np.array,
            ([0, LEAF, LEAF], [threshold, 0, 0], [1, LEAF, LEAF], [2, LEAF, LEAF]),
        )
    )
    tree = Tree(structure, np.array([0.0, -2.0, 10.0]), np.ones(3), np.zeros(3))
    return TreeModel(name, (feature,), {}, 1, None, Ensemble(0.0, [tree]))


def test_models_with_same_features_share_one_udf_call(spark):
    columns = (
        "'Bus' AS transport_mode",
        "id AS row_id",
        "'val' AS split",
        "1d AS passengers",
    )
    df = spark.range(125_000, numPartitions=1).selectExpr(
        *columns, "id % 7 AS x", "id % 11 AS y"
    )
    linear_model = LinearModel("line", ("x",), {}, 1, None, -1.0, {"x": 1.0})
    predictions = predict_with_models(
        [
            make_stump("low", "x", 1),
            linear_model,
            make_stump("other", "y", 3),
            make_stump("high", "x", 5),
        ],
        df,
    )
    actual = to_pandas(predictions).pivot(
        index="row_id", columns="model_name", values="prediction"
    )
    x = np.arange(125_000) % 7
    y = np.arange(125_000) % 11
    expected = {
        "low": 10 * (x > 1),
        "line": np.maximum(x - 1, 0),
        "other": 10 * (y > 3),
        "high": 10 * (x > 5),
    }
    for name, values in expected.items():
        np.testing.assert_array_equal(actual[name], values)
    assert (
        predictions._jdf.queryExecution().optimizedPlan().toString().count("outputs(")
        == 2
    )
