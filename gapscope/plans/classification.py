"""Train and compare gap-risk classifiers.

Each fitted classifier is saved to a directory named after it, containing the ``model`` with its scaler and
class names, ``test_predictions``, a ``class_report``, any ``loss_curve`` or ``feature_importance``, and
``run.json`` with the settings and test accuracy. A job's ``settings`` override its trainer's hyperparameters
by name, e.g. ``{"max_depth": 8}``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gapscope.columns import FEATURE_COLUMNS, LOSS_DRIVERS, NODE_KEY, SNAPSHOT_KEY
from gapscope.execution import materialize, create_small_dataframe, union_all
from gapscope.models import boosting, network
from gapscope.models.boosting import SoftmaxBoosting
from gapscope.models.mllib import BoostedTrees, LogisticRegression, RandomForest
from gapscope.models.network import EARLY_STOP_NETWORK, STEP_DECAY_NETWORK
from gapscope.models.risk_model import (
    PREDICTION_COLUMNS,
    RiskModel,
    with_null_predictions,
)
from gapscope.models.stages import (
    AvailabilityMeasures,
    NoTrainingRowsError,
    RiskClassifier,
)
from gapscope.models.training import (
    TrainingRun,
    Trainer,
    compare_classifiers,
    configure_trainer,
    train_and_record,
)
from gapscope.operators.features import (
    find_incomplete_rows,
    has_all_features,
    with_measures,
)
from gapscope.operators.labels import count_by_class, encode_label, order_classes
from gapscope.operators.leaderboards import compute_gain_importance
from gapscope.operators.sampling import split_bernoulli
from gapscope.operators.scaling import Scaler
from gapscope.operators.snapshots import weekly_snapshots
from gapscope.operators.training_sets import (
    TrainingSet,
    augment_then_split,
    scale_without_split,
    split_then_augment,
)
from gapscope.plans.inputs import (
    HISTORY_ORDER,
    TRAINING_COLUMNS,
    load_current_nodes,
    load_labelled_history,
    load_split_history,
)
from gapscope.sources.storage import Folder
from gapscope.sources.tables import read_table

# Classifiers compared on scaled features, listed in tie-break order.
COMPARED_TRAINERS = (
    RandomForest(),
    LogisticRegression(),
    SoftmaxBoosting(),
    EARLY_STOP_NETWORK,
    STEP_DECAY_NETWORK,
)


def random_forest_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Mapping | None = None,
) -> DataFrame:
    """Train a 200-tree random forest on the weekly snapshots and predict each snapshot's gap risk."""
    dataset = load_split_history(spark, data_dir)
    return _predict(_train(RandomForest(), settings, dataset, output_dir), dataset)


def logistic_regression_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Mapping | None = None,
) -> DataFrame:
    """Train a multinomial logistic regression on the weekly snapshots and predict each snapshot's gap risk."""
    dataset = load_split_history(spark, data_dir)
    return _predict(
        _train(LogisticRegression(), settings, dataset, output_dir), dataset
    )


def driver_only_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Mapping | None = None,
) -> DataFrame:
    """Predict gap risk using only the six loss drivers as features.

    ``demand_coverage`` is a rescaling of the gap, so it leaks the target to any model that uses it.
    This model measures the predictive power of the loss drivers alone.
    """
    dataset = load_split_history(spark, data_dir).restricted_to(LOSS_DRIVERS)
    return _predict(
        _train(
            LogisticRegression(name="loss_driver_regression"),
            settings,
            dataset,
            output_dir,
        ),
        dataset,
    )


def softmax_boosting_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Mapping | None = None,
) -> DataFrame:
    """Train multiclass boosted trees on the weekly snapshots and predict each snapshot's gap risk."""
    dataset = load_split_history(spark, data_dir)
    return _predict(_train(SoftmaxBoosting(), settings, dataset, output_dir), dataset)


def boosting_loss_curve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Mapping | None = None,
) -> DataFrame:
    """Train the boosted model and return its training and test log loss over the boosting rounds."""
    run = _train(
        SoftmaxBoosting(), settings, load_split_history(spark, data_dir), output_dir
    )
    return (
        run.tables["loss_curve"]
        if run.model
        else create_small_dataframe(spark, [], boosting.CURVE_SCHEMA)
    )


def boosting_gap_drivers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Mapping | None = None,
) -> DataFrame:
    """Rank features by mean split gain in a boosted model trained on the history."""
    run = _train(
        SoftmaxBoosting(), settings, load_split_history(spark, data_dir), output_dir
    )
    if run.model:
        return run.tables["feature_importance"]
    return compute_gain_importance(
        create_small_dataframe(spark, [], boosting.SPLITS_SCHEMA), FEATURE_COLUMNS
    )


def network_early_stop_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Mapping | None = None,
) -> DataFrame:
    """Train a neural network with early stopping on validation loss and predict with the best epoch's weights."""
    dataset = load_split_history(spark, data_dir)
    run = _train(EARLY_STOP_NETWORK, settings, dataset, output_dir)
    epoch_columns = {
        name: lit(run.record.get(name)).cast("int")
        for name in ("best_epoch", "epochs_run")
    }
    return _predict(run, dataset).withColumns(epoch_columns)


def network_step_decay_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Mapping | None = None,
) -> DataFrame:
    """Train a neural network with weight decay and stepwise learning rate halving; predict with the final weights."""
    dataset = load_split_history(spark, data_dir)
    return _predict(_train(STEP_DECAY_NETWORK, settings, dataset, output_dir), dataset)


def network_training_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pause_after: int = 50,
) -> DataFrame:
    """Train the step-decay network, pausing once and resuming from a checkpoint, and return the full loss curve.

    The split is saved to ``training_set``. Weights, optimiser state and losses are checkpointed to
    ``training_state.json`` during training. Both phases start from those files alone, as does a rerun after
    a crash. The final ``model`` and its ``loss_curve`` are written to the same directory.
    """
    output = Folder.for_output(spark, output_dir)
    for stop_after in (pause_after, None):
        dataset = _load_or_create_split(spark, data_dir, output)
        if not dataset.n_train:
            return create_small_dataframe(spark, [], network.CURVE_SCHEMA).drop(
                "val_loss"
            )
        fit_result = STEP_DECAY_NETWORK.fit(dataset, output, stop_after)
    fit_result.model(dataset).save(output.child("model"))
    return output.write_table(
        "loss_curve", fit_result.tables["loss_curve"].drop("val_loss")
    )


def logistic_regression_weights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a logistic regression on the full labelled history and return its weights per class and feature.

    Saves the fitted model to the ``model`` directory.
    """
    dataset = scale_without_split(load_labelled_history(spark, data_dir), HISTORY_ORDER)
    trainer, rows = LogisticRegression(), []
    if len(dataset.trained_classes) > 1:
        scorer = trainer.fit(dataset).scorer
        RiskModel(dataset.scaler, dataset.trained_classes, scorer).save(
            Folder.for_output(spark, output_dir).child("model")
        )
        objective = trainer.objective(scorer, dataset)
        rows = [
            (label, term, weight, dataset.n_train, objective)
            for label, weights, intercept in zip(
                dataset.trained_classes, scorer.weights, scorer.intercepts
            )
            for term, weight in zip(
                [*FEATURE_COLUMNS, "intercept"], [*weights, intercept]
            )
        ]
    return create_small_dataframe(
        spark,
        rows,
        "risk_label string, term string, weight double, n_rows bigint, objective double",
    )


def model_save_reload_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a logistic regression on the history, save and reload it, and score this week's raw nodes.

    Writes the Spark ML pipeline ``model`` and the ``scored_nodes`` table. Raises ``RuntimeError`` if the
    reloaded model's predictions differ from the original's.
    """
    output = Folder.for_output(spark, output_dir)
    nodes = read_table(spark, data_dir, "fulfilment_nodes")
    pipeline = Pipeline(
        stages=[
            AvailabilityMeasures(),
            RiskClassifier(LogisticRegression(), HISTORY_ORDER),
        ]
    )
    try:
        original_model = pipeline.fit(
            weekly_snapshots(read_table(spark, data_dir, "node_reports"))
        )
    except NoTrainingRowsError:
        scored_nodes = with_null_predictions(with_measures(nodes))
    else:
        original_model.write().overwrite().save(output.claim("model"))
        expected = original_model.transform(nodes).select(
            *nodes.columns, col("probability").alias("expected")
        )
        scored_nodes = PipelineModel.load(output.location("model")).transform(expected)
        if not scored_nodes.filter("NOT probability <=> expected").isEmpty():
            raise RuntimeError(
                f"The model in {output.location('model')} differs from the one that was saved."
            )
    report = scored_nodes.select(
        "node", has_all_features().alias("is_scored"), "risk_label", *PREDICTION_COLUMNS
    )
    return output.write_table("scored_nodes", report)


def boosted_trees_node_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Mapping | None = None,
) -> DataFrame:
    """Fit gradient-boosted trees on about 80% of this week's nodes and predict on both splits.

    No scaling or augmentation is applied. Labels are encoded by descending frequency. Nodes with missing
    features or no label are excluded and written to ``set_aside``.
    """
    current_nodes = load_current_nodes(spark, data_dir)
    output = Folder.for_output(spark, output_dir)
    output.write_table(
        "set_aside", find_incomplete_rows(current_nodes, NODE_KEY, TRAINING_COLUMNS)
    )
    identity_scaler = Scaler.identity()
    nodes = current_nodes.filter(has_all_features(TRAINING_COLUMNS)).select(
        *NODE_KEY, "risk_label", identity_scaler.vector().alias("features")
    )
    nodes = split_bernoulli(materialize(nodes), NODE_KEY)
    splits = [
        nodes.filter(f"in_{split}").withColumn("split_name", lit(split))
        for split in ("train", "test")
    ]
    dataset = TrainingSet.of(union_all(splits), NODE_KEY, identity_scaler)
    classes = order_classes(count_by_class(nodes), "frequency")
    dataset = replace(
        dataset,
        class_names=classes,
        trained_classes=[c for c in classes if c in dataset.trained_classes],
    )
    run = _train(BoostedTrees(), settings, dataset, output.path)
    predictions = run.predict(nodes).withColumn("label_code", encode_label(classes))
    return predictions.select(
        *NODE_KEY, "risk_label", "label_code", "in_train", "in_test", "predicted_label"
    )


def augmented_classifier_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Augment this week's nodes, train five classifiers on the same samples, and rank them by test accuracy."""
    dataset = augment_then_split(
        load_current_nodes(spark, data_dir).filter(has_all_features()), NODE_KEY
    )
    return compare_classifiers(
        COMPARED_TRAINERS, dataset, Folder.for_output(spark, output_dir)
    )


def leak_free_classifier_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the five classifiers on real nodes held out from both scaler fitting and augmentation.

    The augmented comparison leaks data by testing on noisy copies of its training nodes. These accuracies
    instead measure generalisation to unseen nodes.
    """
    dataset = split_then_augment(
        load_current_nodes(spark, data_dir).filter(has_all_features(TRAINING_COLUMNS)),
        NODE_KEY,
    )
    return compare_classifiers(
        COMPARED_TRAINERS, dataset, Folder.for_output(spark, output_dir)
    )


def history_classifier_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train all six classifiers on the weekly snapshots and rank them on the same held-out rows.

    A rerun with the same ``output_dir`` reuses the split and completed models, and fits only the remaining ones.
    """
    output = Folder.for_output(spark, output_dir)
    dataset = _load_or_create_split(spark, data_dir, output)
    return compare_classifiers(
        [*COMPARED_TRAINERS, BoostedTrees()], dataset, output, keep_finished=True
    )


def _train(
    trainer: Trainer,
    settings: Mapping | None,
    dataset: TrainingSet,
    output_dir: str | None,
) -> TrainingRun:
    output = Folder.for_output(dataset.rows.sparkSession, output_dir)
    return train_and_record(
        configure_trainer(trainer, settings), dataset, output.child(trainer.name)
    )


def _predict(run: TrainingRun, dataset: TrainingSet) -> DataFrame:
    return run.predict(dataset.rows).select(
        *SNAPSHOT_KEY, "risk_label", "split_name", *PREDICTION_COLUMNS
    )


def _load_or_create_split(
    spark: SparkSession, data_dir: str, output: Folder
) -> TrainingSet:
    """Load the history's train/test split from ``output``, creating and saving it if it does not exist."""
    split_store = output.child("training_set")
    dataset = TrainingSet.load(split_store)
    if dataset is None:
        dataset = load_split_history(spark, data_dir)
        dataset.save(split_store)
    return dataset
