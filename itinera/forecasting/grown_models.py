"""Grown trees as a model that predicts a batch of rows at a time, and as ordinary Spark ML models.

Spark ML walks one row after another through all trees, and a forest does not fit the processor's cache. A batch that
goes through one tree after another needs only that tree.

Spark ML takes finished trees only by loading them, so they pass through the shared folder in its saved form.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Transformer
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    GBTRegressionModel,
    RandomForestRegressionModel,
)
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from itinera.forecasting.growing import Tree, bin_numbers
from itinera.scale.frames import literal_frame
from itinera.session import register_pickle_by_value
from itinera.sources.storage import OwnedFolders, new_staging_path

register_pickle_by_value(__name__)

Ensemble = RandomForestRegressionModel | GBTRegressionModel

_TREE_METADATA_SCHEMA = "_1 int, _2 string, _3 double"
_NODE_DATA_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, impurityStats array<double>, "
    "rawCount bigint, gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)


class Routes(NamedTuple):
    """A tree as one entry per node. A row goes on to ``left``, or to the node after it if its bin is above ``cut``."""

    input: Sequence[int]
    cut: Sequence[int]
    left: Sequence[int]
    value: Sequence[float]
    depth: int

    @classmethod
    def of(cls, tree: Tree, weight: float = 1.0) -> Routes:
        """The routes of a weighted tree. A leaf leads to itself, so that all rows can take equally many steps."""
        steps = [(0, np.iinfo(np.int32).max, node) for node in range(len(tree.sums))]
        levels = [0]
        for split in tree.splits:
            steps[split.node] = split.input, split.cut, len(levels)
            levels += [levels[split.node] + 1] * 2
        return cls(*zip(*steps), (weight * tree.means()).tolist(), max(levels))


@dataclass(frozen=True)
class GrownModel:
    """Predicts the sum of its ``trees`` over ``divisor``, from inputs that are binned at ``cuts``."""

    cuts: Mapping[str, Sequence[float]]
    trees: Sequence[Routes]
    divisor: int
    make_stages: Callable[[], list[Transformer]]

    @classmethod
    def from_json(cls, text: str, stages: list[Transformer]) -> GrownModel:
        """The model that ``to_json`` described."""
        cuts, trees, divisor = json.loads(text)
        return cls(cuts, [Routes(*tree) for tree in trees], divisor, lambda: stages)

    def to_json(self) -> str:
        """All that predictions depend on, in one line."""
        return json.dumps([self.cuts, self.trees, self.divisor])

    @cached_property
    def stages(self) -> list[Transformer]:
        """The same model as the stages of a Spark ML pipeline, made when they are first needed."""
        return self.make_stages()

    def prediction(self) -> Column:
        """The prediction for rows that hold the inputs."""
        cuts = list(self.cuts.values())
        divisor = self.divisor
        trees = [(*map(np.array, tree[:-1]), tree.depth) for tree in self.trees]

        def predict(*inputs: pa.Array) -> pa.Array:
            numbers = (values.to_numpy(zero_copy_only=False) for values in inputs)
            bins = np.array(
                list(map(bin_numbers, numbers, cuts)),
                np.min_scalar_type(max(map(len, cuts)) + 1),
            )
            rows = np.arange(bins.shape[1])
            total = np.zeros(bins.shape[1])
            for column, cut, left, value, depth in trees:
                starts = column * len(rows)
                nodes = np.zeros(1, np.intp)
                for _ in range(depth):
                    own = bins.take(starts.take(nodes, mode="clip") + rows, mode="clip")
                    nodes = left.take(nodes, mode="clip") + (
                        own > cut.take(nodes, mode="clip")
                    )
                total += value.take(nodes, mode="clip")
            return pa.array(total / divisor)

        return arrow_udf(predict, "double")(
            *(expr(f"double(`{name}`)") for name in self.cuts)
        )


def as_model(
    spark: SparkSession,
    kind: type[Ensemble],
    estimator: Estimator,
    input_count: int,
    trees: Sequence[Tree],
    weights: Sequence[float],
) -> Ensemble:
    """A model of this kind that holds the weighted trees and has the parameters of the estimator."""

    def described(model: type, uid: str, parameters: dict, **more: int) -> str:
        origin = {
            "class": f"org.apache.spark.ml.regression.{model.__name__}",
            "sparkVersion": spark.version,
        }
        return json.dumps(
            {
                **origin,
                "timestamp": 0,
                "uid": uid,
                "paramMap": parameters,
                "defaultParamMap": {},
                **more,
            }
        )

    chosen = {key.name: value for key, value in estimator.extractParamMap().items()}
    whole = described(
        kind, estimator.uid, chosen, numFeatures=input_count, numTrees=len(trees)
    )
    members = [
        (
            number,
            described(DecisionTreeRegressionModel, f"{estimator.uid}_{number}", {}),
            weight,
        )
        for number, weight in enumerate(weights)
    ]
    nodes = [
        (number, node)
        for number, tree in enumerate(trees)
        for node in _iter_node_records(tree)
    ]
    own = OwnedFolders(spark)
    folder = own.claim(new_staging_path(spark, "trees"))
    try:
        literal_frame(spark, [[whole]], "value string").write.text(f"{folder}/metadata")
        literal_frame(spark, members, _TREE_METADATA_SCHEMA).coalesce(1).write.parquet(
            f"{folder}/treesMetadata"
        )
        literal_frame(spark, nodes, _NODE_DATA_SCHEMA).write.parquet(f"{folder}/data")
        return kind.load(folder)
    finally:
        own.remove([folder])


def _iter_node_records(tree: Tree) -> Iterator[dict]:
    """Neither predictions nor importances need the variance within a node, so it is not measured and given as NaN."""
    inner = {
        split.node: (split, 2 * number + 1) for number, split in enumerate(tree.splits)
    }
    for node, sums in enumerate(tree.sums):
        split, left = inner.get(node, (None, -1))
        yield {
            "id": node,
            "prediction": sums.imag / sums.real,
            "impurity": math.nan,
            "impurityStats": [sums.real, sums.imag, math.nan],
            "rawCount": int(sums.real),
            "gain": split.gain if split else -1.0,
            "leftChild": left,
            "rightChild": left + 1 if split else -1,
            "split": {
                "featureIndex": split.input if split else -1,
                "leftCategoriesOrThreshold": [split.cut + 0.5] if split else [],
                "numCategories": -1,
            },
        }
