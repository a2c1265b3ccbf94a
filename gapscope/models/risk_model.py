"""An end-to-end classifier: feature formulas, scaling, class names and fitted parameters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct

from gapscope.functions.arrays import map_vectors
from gapscope.functions.measures import FEATURE_FORMULAS, RISK_BANDS
from gapscope.functions.vectors import argmax
from gapscope.models.scorers import SCORERS, LayerScorer, Scorer, TreeScorer
from gapscope.operators.features import with_model_features
from gapscope.operators.labels import decode_label
from gapscope.operators.scaling import Scaler
from gapscope.sources.storage import Folder

PROBABILITY_COLUMNS = {band: f"p_{band.lower()}" for band in sorted(RISK_BANDS)}
PREDICTION_COLUMNS = (*PROBABILITY_COLUMNS.values(), "predicted_label")

MODEL_FILE = "model.json"


@dataclass(frozen=True)
class RiskModel:
    """A gap-risk classifier. Its scorer's probabilities are in ``class_names`` order.

    If ``only_ranks`` is set, the scores determine the predicted label but are not calibrated probabilities.
    """

    scaler: Scaler
    class_names: Sequence[str]
    scorer: Scorer
    formulas: Mapping[str, str] = field(default_factory=FEATURE_FORMULAS.copy)
    only_ranks: bool = False

    @classmethod
    def load(cls, store: Folder) -> RiskModel:
        """Load a model written by :meth:`save`."""
        metadata = store.require_document(MODEL_FILE)
        scorer = SCORERS[metadata["kind"]].load(store, metadata["parameters"])
        scaler = Scaler(**metadata["scaler"])
        return cls(
            scaler,
            metadata["class_names"],
            scorer,
            metadata["formulas"],
            metadata.get("only_ranks", False),
        )

    def save(self, store: Folder) -> None:
        """Save all artifacts needed for scoring to ``store``."""
        store.withdraw_document(MODEL_FILE)
        scorer_metadata = {
            "kind": self.scorer.kind,
            "parameters": self.scorer.save(store),
            "only_ranks": self.only_ranks,
        }
        feature_metadata = {"formulas": self.formulas, "scaler": asdict(self.scaler)}
        store.write_document(
            MODEL_FILE,
            {**feature_metadata, "class_names": self.class_names, **scorer_metadata},
        )

    def transform(self, raw_df: DataFrame) -> DataFrame:
        """Add the :meth:`predict` columns to raw input rows. Invalid rows get null predictions."""
        return self.predict(
            with_model_features(raw_df, self.formulas, self.scaler)
        ).drop("features")

    def predict(self, scaled_df: DataFrame) -> DataFrame:
        """Add ``probability`` and the ``PREDICTION_COLUMNS`` to rows whose ``features`` are already scaled.

        Ties go to the first class, and a risk band not seen during training has probability 0.
        """
        return self.scorer.with_probability(scaled_df).withColumns(
            self.prediction_columns("probability")
        )

    def prediction_columns(self, probability_col: str) -> dict[str, Column]:
        """Build the ``PREDICTION_COLUMNS`` expressions from the scorer's probability column."""
        class_exprs = {
            name: f"{probability_col}[{index}]"
            for index, name in enumerate(self.class_names)
        }
        default_expr = f"IF({probability_col} IS NULL, NULL, 0D)"
        columns = {
            column: expr(class_exprs.get(band, default_expr))
            for band, column in PROBABILITY_COLUMNS.items()
        }
        return {
            **columns,
            "predicted_label": decode_label(self.class_names, argmax(probability_col)),
        }


def score_with_models(models: Mapping[str, RiskModel], raw_df: DataFrame) -> DataFrame:
    """Score raw input with multiple models in one pass, returning one row per input row and ``model_name``.

    All scorers that run in Python share a single JVM-to-Python round trip.
    """
    scored_df = raw_df
    udf_columns = {}
    predictions = []
    for index, (name, model) in enumerate(models.items()):
        column, features_df = f"_model{index}", with_model_features(
            scored_df, model.formulas, model.scaler
        )
        if isinstance(model.scorer, (LayerScorer, TreeScorer)):
            scored_df = features_df.selectExpr(
                *scored_df.columns, f"features AS {column}"
            )
            udf_columns[column] = map_vectors(model.scorer.probabilities, column)
        else:
            scored_df = model.scorer.with_probability(features_df).selectExpr(
                *scored_df.columns, f"probability AS {column}"
            )
        prediction_fields = (
            value.alias(key) for key, value in model.prediction_columns(column).items()
        )
        predictions.append(struct(lit(name).alias("model_name"), *prediction_fields))
    return scored_df.withColumns(udf_columns).select(
        *raw_df.columns, inline(array(*predictions))
    )


def true_label_probability() -> Column:
    """Return the predicted probability of the row's true ``risk_label``."""
    when_clauses = " ".join(
        f"WHEN '{band}' THEN {column}" for band, column in PROBABILITY_COLUMNS.items()
    )
    return expr(f"CASE risk_label {when_clauses} END")


def with_null_predictions(df: DataFrame) -> DataFrame:
    """Add null ``PREDICTION_COLUMNS``, for use when no training data is available."""
    probability_exprs = (
        f"double(NULL) AS {column}" for column in PROBABILITY_COLUMNS.values()
    )
    return df.selectExpr("*", *probability_exprs, "string(NULL) AS predicted_label")
