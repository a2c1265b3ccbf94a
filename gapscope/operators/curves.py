"""Loss curves and run summaries from logged mini-batch losses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least

from gapscope.execution import materialize
from gapscope.functions.measures import finite_or_null
from gapscope.operators.joins import join_lookup

EARLY_STOPPING_PATIENCE = 10

# Validation losses within this tolerance of the minimum are treated as ties.
_LOSS_TOLERANCE = 1e-12

# The running minimum is computed within buckets of this many epochs, then across buckets.
_EPOCHS_PER_BUCKET = 65_536


def aggregate_epoch_losses(batch_losses_df: DataFrame) -> DataFrame:
    """Aggregate batch losses into ``run_id, epoch_no, n_batches, train_loss, val_loss``.

    Batches are deduplicated by keeping the latest log entry. Training loss is an unweighted mean, while
    validation loss is weighted by batch size. Any non-finite batch loss makes that phase's epoch loss null.
    """
    entries_df = batch_losses_df.filter("phase IN ('train', 'val')").withColumn(
        "loss", finite_or_null("loss")
    )
    batches_df = entries_df.groupBy("run_id", "epoch_no", "phase", "batch_no").agg(
        expr("max_by(loss, logged_at) AS loss"),
        expr("double(max_by(n_rows, logged_at)) AS size"),
    )
    train_filter = "FILTER (WHERE phase = 'train')"
    val_filter = "FILTER (WHERE phase = 'val')"
    weighted_loss_sql = (
        f"try_divide(sum(loss * size) {val_filter}, sum(size) {val_filter})"
    )
    return batches_df.groupBy("run_id", "epoch_no").agg(
        expr(f"count(*) {train_filter} AS n_batches"),
        expr(
            f"IF(bool_and(loss IS NOT NULL) {train_filter}, avg(loss) {train_filter}, NULL) AS train_loss"
        ),
        expr(
            f"IF(bool_and(loss IS NOT NULL) {val_filter}, {weighted_loss_sql}, NULL) AS val_loss"
        ),
    )


def with_best_loss(
    epochs_df: DataFrame, epochs_per_bucket: int = _EPOCHS_PER_BUCKET
) -> DataFrame:
    """Add ``best_loss``, each run's running minimum training loss, without sorting a whole run in one task."""
    epochs_df = materialize(epochs_df).withColumn(
        "stretch", expr(f"epoch_no div {epochs_per_bucket}")
    )
    bucket_min_df = epochs_df.groupBy("run_id", "stretch").agg(
        F.min("train_loss").alias("low")
    )
    prior_window = (
        Window.partitionBy("run_id")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_min_df = bucket_min_df.select(
        "run_id", "stretch", F.min("low").over(prior_window).alias("carried")
    )
    running_min = F.min("train_loss").over(
        Window.partitionBy("run_id", "stretch").orderBy("epoch_no")
    )
    result_df = epochs_df.join(prior_min_df, ["run_id", "stretch"]).withColumn(
        "best_loss", least("carried", running_min)
    )
    return result_df.drop("stretch", "carried")


def summarise_runs(
    epochs_df: DataFrame, patience: int = EARLY_STOPPING_PATIENCE
) -> DataFrame:
    """Return each run's minimum and final losses, best validation epoch, and whether ``patience`` was exhausted."""
    epochs_df = materialize(epochs_df)
    min_loss_df = epochs_df.groupBy("run_id").agg(F.min("val_loss").alias("lowest"))
    tied_df = join_lookup(epochs_df, min_loss_df, ["run_id"]).filter(
        f"val_loss - lowest <= {_LOSS_TOLERANCE}"
    )
    best_epoch_df = tied_df.groupBy("run_id").agg(F.min("epoch_no").alias("best_epoch"))
    return (
        join_lookup(epochs_df, best_epoch_df, ["run_id"], "left")
        .groupBy("run_id")
        .agg(
            expr("count(*) AS epochs_run"),
            expr("min(train_loss) AS best_train_loss"),
            expr("max_by(train_loss, epoch_no) AS last_train_loss"),
            expr("min(val_loss) AS best_val_loss"),
            expr("min(best_epoch) AS best_epoch"),
            expr(f"count_if(epoch_no > best_epoch) >= {patience} AS patience_spent"),
        )
    )
