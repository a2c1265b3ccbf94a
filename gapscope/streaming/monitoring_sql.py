"""DuckDB queries equivalent to the output of the ``monitoring`` jobs once all input is processed."""

from gapscope.plans.ingestion_sql import UPLOAD_ROWS
from gapscope.plans.inputs_sql import (
    REPORTS,
    SNAPSHOTS,
    with_measures_sql,
    scale_for_model_sql,
)
from gapscope.plans.run_logs_sql import SCORED_SAMPLES
from gapscope.plans.scoring_sql import (
    CENTRE_DISTANCES,
    PREDICTION,
    layer_probabilities_sql,
)

_MEASURES = "avail_rate, demand_coverage, no_demand_ratio, total_loss_pct"

STREAM_UPLOAD_INGEST = f"""
SELECT upload_id, row_no, week_start, node, gap_pct, {_MEASURES}, risk_label
FROM {with_measures_sql(UPLOAD_ROWS)} WHERE accepted
"""

STREAM_RISK_ALERTS = f"""
SELECT report_id, node, week_start, gap_pct, IF(gap_pct > 78, 'red', 'orange') AS alert_level, risk_label,
       {_MEASURES}
FROM {REPORTS} WHERE node IS NOT NULL AND gap_pct > 70
"""

STREAM_MODEL_SCORING = f"""
SELECT report_id, node, week_start, p_high, p_low, p_medium, predicted_label,
       list_position(gaps, list_min(gaps)) - 1 AS cluster_no
FROM node_reports
LEFT JOIN (
    SELECT report_id, {PREDICTION} FROM {layer_probabilities_sql(REPORTS, "network_step_decay")}) USING (report_id)
LEFT JOIN (SELECT report_id, {CENTRE_DISTANCES} AS gaps FROM {scale_for_model_sql(REPORTS, "kmeans")}) USING (report_id)
"""

STREAM_LATEST_NODE_STATE = f"""
SELECT node, week_start, report_id, gap_pct, {_MEASURES}, risk_label FROM {SNAPSHOTS}
QUALIFY week_start = max(week_start) OVER (PARTITION BY node)
"""

STREAM_WEEKLY_RISK_COUNTS = f"""
SELECT week_start, coalesce(band, 'NONE') AS risk_label, count(*) AS n_nodes,
       IF(band IS NULL, NULL, avg(gap_pct)) AS mean_gap_pct
FROM (SELECT week_start, risk_label AS band, gap_pct FROM {SNAPSHOTS}) GROUP BY week_start, band
"""

STREAM_RUN_ACCURACY = f"""
SELECT run_id, logged_at::DATE AS log_date, model_name, count(*) AS n_samples,
       count(*) FILTER (predicted_code = true_code) AS n_correct, n_correct / n_samples AS accuracy
FROM {SCORED_SAMPLES} GROUP BY 1, 2, 3
"""
