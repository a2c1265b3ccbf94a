"""Fitted classifier scorers that map a scaled ``features`` vector to a per-class ``probability``.

Null features produce null probabilities. Scoring is row-wise, needs no shuffle, and supports streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, ClassVar, Protocol

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, when

from gapscope.functions.arrays import map_vectors, numpy_softmax
from gapscope.functions.vectors import affine_transform, softmax, with_column_no_inline
from gapscope.models.trees import Tree, sum_tree_outputs
from gapscope.sources.storage import Folder


class Scorer(Protocol):
    """Scoring and persistence interface required by a risk model."""

    kind: ClassVar[str]

    def with_probability(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` column."""

    def save(self, folder: Folder) -> dict[str, Any]:
        """Write any scorer-specific artifacts and return the parameters to store in the model document."""

    @classmethod
    def load(cls, folder: Folder, parameters: Mapping[str, Any]) -> Scorer:
        """Load a scorer persisted by :meth:`save`."""


@dataclass(frozen=True)
class LinearScorer:
    """Softmax of an affine transform, using native column expressions. ``weights`` has one row per class."""

    kind: ClassVar[str] = "linear"

    weights: Sequence[Sequence[float]]
    intercepts: Sequence[float]

    def with_probability(self, df: DataFrame) -> DataFrame:
        logits_df = with_column_no_inline(
            df, "_logits", affine_transform("features", self.weights, self.intercepts)
        )
        probability = when(
            isnotnull("features"), softmax("_logits", len(self.intercepts))
        )
        return with_column_no_inline(logits_df, "probability", probability).drop(
            "_logits"
        )

    def save(self, folder: Folder) -> dict[str, Any]:
        return dict(vars(self))

    @classmethod
    def load(cls, folder: Folder, parameters: Mapping[str, Any]) -> LinearScorer:
        return cls(**parameters)


@dataclass(frozen=True)
class LayerScorer:
    """A neural network in inference mode. Layers follow the schema of the ``saved_layers`` table."""

    kind: ClassVar[str] = "layers"

    layers: Sequence[Mapping[str, Any]]

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Run a forward pass on a batch of scaled vectors and return class probabilities."""
        for layer in self.layers:
            kind = layer["layer_kind"]
            if kind == "dense":
                values = values @ np.transpose(layer["weights"]) + layer["bias"]
            elif kind == "batch_norm":
                std = np.sqrt(np.add(layer["running_var"], layer["epsilon"]))
                values = (values - layer["running_mean"]) * (
                    layer["gamma"] / std
                ) + layer["bias"]
            elif kind == "relu":
                values = np.maximum(values, 0)
            elif kind != "dropout":
                raise ValueError(f"Unknown layer kind: {kind}")
        return numpy_softmax(values)

    def with_probability(self, df: DataFrame) -> DataFrame:
        return df.withColumn("probability", map_vectors(self.probabilities, "features"))

    def save(self, folder: Folder) -> dict[str, Any]:
        return dict(vars(self))

    @classmethod
    def load(cls, folder: Folder, parameters: Mapping[str, Any]) -> LayerScorer:
        return cls(**parameters)


@dataclass(frozen=True)
class TreeScorer:
    """A tree ensemble that averages leaf class probabilities (forest) or sums leaf logits (boosting)."""

    kind: ClassVar[str] = "trees"

    trees: Sequence[Tree]
    boosted: bool

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        """Return class probabilities for a batch of scaled vectors."""
        total = sum_tree_outputs(self.trees, vectors)
        return numpy_softmax(total) if self.boosted else total / len(self.trees)

    def with_probability(self, df: DataFrame) -> DataFrame:
        return df.withColumn("probability", map_vectors(self.probabilities, "features"))

    def save(self, folder: Folder) -> dict[str, Any]:
        return {
            "trees": [tree.describe() for tree in self.trees],
            "boosted": self.boosted,
        }

    @classmethod
    def load(cls, folder: Folder, parameters: Mapping[str, Any]) -> TreeScorer:
        return cls(
            [Tree.restore(tree) for tree in parameters["trees"]], parameters["boosted"]
        )


@dataclass(frozen=True)
class MllibScorer:
    """A multiclass MLlib model, or one-vs-rest binary models whose probabilities are normalised."""

    kind: ClassVar[str] = "mllib"

    pipeline: PipelineModel

    def with_probability(self, df: DataFrame) -> DataFrame:
        models = self.pipeline.stages
        filled_features = expr(
            f"coalesce(features, array_repeat(0D, {models[0].numFeatures}))"
        )
        scored_df = df.withColumn(
            models[0].getFeaturesCol(), array_to_vector(filled_features)
        )
        prob_cols = [f"_chances{i}" for i in range(len(models))]
        for model, prob_col in zip(models, prob_cols):
            param_map = {
                model.probabilityCol: prob_col,
                model.rawPredictionCol: "",
                model.predictionCol: "",
            }
            scored_df = model.transform(scored_df, param_map).withColumn(
                prob_col, vector_to_array(col(prob_col))
            )
        total_sql = " + ".join(f"{prob_col}[1]" for prob_col in prob_cols)
        normalised_sql = f"array({', '.join(f'{prob_col}[1] / ({total_sql})' for prob_col in prob_cols)})"
        probability_sql = prob_cols[0] if len(models) == 1 else normalised_sql
        return scored_df.selectExpr(
            *df.columns, f"IF(features IS NULL, NULL, {probability_sql}) AS probability"
        )

    def save(self, folder: Folder) -> dict[str, Any]:
        self.pipeline.write().overwrite().save(folder.claim("mllib"))
        return {}

    @classmethod
    def load(cls, folder: Folder, parameters: Mapping[str, Any]) -> MllibScorer:
        return cls(PipelineModel.load(folder.location("mllib")))


SCORERS = {
    scorer.kind: scorer
    for scorer in (LinearScorer, LayerScorer, TreeScorer, MllibScorer)
}
