"""DuckDB SQL queries for the jobs in ``run_logs``."""

from gapscope.columns import CLASSIFIER_NAMES

SCORED_SAMPLES = """(
    SELECT * FROM (SELECT DISTINCT * FROM prediction_log) JOIN model_runs USING (run_id)
    WHERE true_code BETWEEN 0 AND len(class_names) - 1)"""

RUN_ACCURACY = f"""
SELECT run_id, count(sample_id) AS n_samples, count(*) FILTER (predicted_code = true_code) AS n_correct,
       n_correct / nullif(n_samples, 0) AS accuracy, max(class_size) / n_samples AS majority_share
FROM model_runs LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY run_id, true_code) AS class_size FROM {SCORED_SAMPLES}) USING (run_id)
GROUP BY run_id
"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT run_id, row_name, count(*) FILTER (true_code = code) AS n,
           count(*) FILTER (true_code = code AND predicted_code = code) AS hits,
           coalesce(hits / nullif(count(*) FILTER (predicted_code = code), 0), 0) AS p,
           coalesce(hits / nullif(n, 0), 0) AS r, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM (SELECT *, unnest(class_names) AS row_name, generate_subscripts(class_names, 1) - 1 AS code
          FROM {SCORED_SAMPLES})
    GROUP BY run_id, row_name)
SELECT run_id, row_name, p AS precision_score, r AS recall_score, f AS f1_score, n AS support FROM classes
UNION ALL SELECT run_id, 'accuracy', NULL, NULL, sum(hits) / sum(n), sum(n)::BIGINT FROM classes GROUP BY run_id
UNION ALL SELECT run_id, 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n), sum(n)::BIGINT
FROM classes GROUP BY run_id
"""

RUN_LOG_LOSS = f"""
SELECT run_id, count(loss) AS n_samples, avg(loss) AS log_loss
FROM model_runs LEFT JOIN (
    SELECT run_id, -ln(greatest(probability[true_code::BIGINT + 1], 1e-15)) AS loss
    FROM {SCORED_SAMPLES} WHERE probability[true_code::BIGINT + 1] BETWEEN 0 AND 1) USING (run_id)
GROUP BY run_id
"""

TRAINING_CURVES = """
WITH batches AS (
    SELECT *, coalesce(isfinite(loss), false) AS sound FROM batch_losses WHERE phase IN ('train', 'val')
    QUALIFY row_number() OVER (PARTITION BY run_id, epoch_no, phase, batch_no ORDER BY logged_at DESC) = 1),
train AS (
    SELECT run_id, epoch_no, count(*) AS n, IF(bool_and(sound), avg(loss), NULL) AS train_loss
    FROM batches WHERE phase = 'train' GROUP BY ALL),
val AS (
    SELECT run_id, epoch_no, IF(bool_and(sound), sum(loss * n_rows) / nullif(sum(n_rows), 0), NULL) AS val_loss
    FROM batches WHERE phase = 'val' GROUP BY ALL)
SELECT run_id, epoch_no, coalesce(n, 0) AS n_batches, train_loss, val_loss,
       min(train_loss) OVER (PARTITION BY run_id ORDER BY epoch_no) AS best_loss
FROM train FULL JOIN val USING (run_id, epoch_no)
"""

TRAINING_RUN_SUMMARY = f"""
WITH lowest AS (SELECT *, min(val_loss) OVER (PARTITION BY run_id) AS best_val_loss FROM ({TRAINING_CURVES})),
best AS (
    SELECT *, min(epoch_no) FILTER (val_loss - best_val_loss <= 1e-12) OVER (PARTITION BY run_id) AS best_epoch
    FROM lowest)
SELECT run_id, count(*) AS epochs_run, min(train_loss) AS best_train_loss,
       last(train_loss ORDER BY epoch_no) AS last_train_loss, best_val_loss, best_epoch,
       count(*) FILTER (epoch_no > best_epoch) >= 10 AS patience_spent
FROM best GROUP BY ALL
"""

MODEL_LEADERBOARD = f"""
SELECT *, (rank() OVER (PARTITION BY experiment ORDER BY accuracy DESC))::INT AS model_rank,
       model_rank = 1 AS is_top
FROM (SELECT experiment, model_name, run_id, n_samples, accuracy
      FROM model_runs JOIN ({RUN_ACCURACY}) USING (run_id) WHERE run_status = 'finished' AND n_samples > 0
      QUALIFY row_number() OVER (PARTITION BY experiment, model_name ORDER BY started_at DESC, run_id DESC) = 1)
"""

BEST_MODEL = f"""
SELECT experiment, model_name, run_id, accuracy, (count(*) OVER (PARTITION BY experiment))::INT AS n_tied
FROM ({MODEL_LEADERBOARD}) JOIN (SELECT run_id, started_at FROM model_runs) USING (run_id) WHERE is_top
QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY started_at, run_id) = 1
"""

_ACCURACIES = ", ".join(
    f"max(accuracy) FILTER (model_name = '{name}') AS {name}_accuracy"
    for name in CLASSIFIER_NAMES
)

EXPERIMENT_RESULTS_REPORT = f"""
SELECT experiment, count(model_name)::INT AS n_models, {_ACCURACIES}, best_model
FROM (SELECT DISTINCT experiment FROM model_runs)
LEFT JOIN ({MODEL_LEADERBOARD}) USING (experiment)
LEFT JOIN (SELECT experiment, model_name AS best_model FROM ({BEST_MODEL})) USING (experiment)
GROUP BY experiment, best_model
"""
