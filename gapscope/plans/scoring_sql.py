"""DuckDB SQL queries for the jobs in ``scoring``."""

from gapscope.columns import FEATURE_COLUMNS
from gapscope.plans.inputs_sql import SNAPSHOTS, scale_for_model_sql

PREDICTION = """p[1] AS p_high, p[2] AS p_low, p[3] AS p_medium,
    ['HIGH', 'LOW', 'MEDIUM'][list_position(p, list_max(p))] AS predicted_label"""

CENTRE_DISTANCES = "[list_distance(x, centre) FOR centre IN centres]"


def leaf_assignments_sql(model_name: str) -> str:
    """Build a subquery returning each valid snapshot's leaf ``vertex`` and ``depth`` in every tree of a model."""
    return f"""(
        WITH RECURSIVE vertices AS MATERIALIZED (
            SELECT tree_no, generate_subscripts(vertices, 1) - 1 AS vertex_no, unnest(vertices) AS vertex
            FROM saved_trees WHERE model_name = '{model_name}'),
        inputs AS MATERIALIZED (
            SELECT node, week_start, x, row_number() OVER () AS row_no FROM {scale_for_model_sql(SNAPSHOTS, model_name)}),
        walk(row_no, tree_no, vertex_no, depth) AS (
            SELECT row_no, tree_no, vertex_no, 0 FROM inputs JOIN vertices ON vertex_no = 0
            UNION ALL
            SELECT row_no, tree_no,
                   IF(x[vertex.feature_no + 1] <= vertex.threshold, vertex.left_no, vertex.right_no), depth + 1
            FROM walk JOIN vertices USING (tree_no, vertex_no) JOIN inputs USING (row_no)
            WHERE vertex.feature_no != -1)
        SELECT node, week_start, tree_no, vertex, depth
        FROM walk JOIN vertices USING (tree_no, vertex_no) JOIN inputs USING (row_no)
        WHERE vertex.feature_no = -1)"""


def layer_probabilities_sql(source: str, model_name: str) -> str:
    """Build a forward-pass subquery that adds class probabilities ``p`` to the valid rows of ``source``."""
    return _softmax_sql(f"""(
        WITH RECURSIVE layers AS MATERIALIZED (SELECT * FROM saved_layers WHERE model_name = '{model_name}'),
        inputs AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM {scale_for_model_sql(source, model_name)}),
        forward(row_no, layer_no, v) AS (
            SELECT row_no, 0, x FROM inputs
            UNION ALL
            SELECT row_no, layer_no + 1, CASE layer_kind
                WHEN 'dense' THEN list_transform(weights, lambda w, j: bias[j] + list_dot_product(w, v))
                WHEN 'relu' THEN list_transform(v, lambda value: greatest(value, 0))
                WHEN 'batch_norm' THEN list_transform(v, lambda value, j:
                    gamma[j] * (value - running_mean[j]) / sqrt(running_var[j] + epsilon) + bias[j])
                ELSE v END
            FROM forward JOIN layers USING (layer_no))
        SELECT inputs.*, v AS logits FROM forward JOIN inputs USING (row_no)
        WHERE layer_no = (SELECT count(*) FROM layers))""")


def _softmax_sql(source: str) -> str:
    return f"""(
        SELECT *, [term / list_sum(terms) FOR term IN terms] AS p
        FROM (SELECT *, [exp(logit - list_max(logits)) FOR logit IN logits] AS terms FROM {source}))"""


def _aggregate_trees_sql(model_name: str, agg_func: str, alias: str) -> str:
    class_aggs = ", ".join(
        f"{agg_func}(vertex.leaf_values[{index}])" for index in (1, 2, 3)
    )
    return f"(SELECT node, week_start, [{class_aggs}] AS {alias} FROM {leaf_assignments_sql(model_name)} GROUP BY ALL)"


SAVED_LINEAR_SCORING = f"""
SELECT node, week_start, {PREDICTION} FROM {layer_probabilities_sql(SNAPSHOTS, "logistic_regression")}
"""

SAVED_NETWORK_SCORING = f"""
SELECT model_name, node, week_start, {PREDICTION} FROM {layer_probabilities_sql(SNAPSHOTS, "network_early_stop")}
UNION ALL
SELECT model_name, node, week_start, {PREDICTION} FROM {layer_probabilities_sql(SNAPSHOTS, "network_step_decay")}
"""

SAVED_FOREST_SCORING = f"""
SELECT node, week_start, {PREDICTION} FROM {_aggregate_trees_sql("random_forest", "avg", "p")}
"""

SAVED_BOOSTING_SCORING = f"""
SELECT node, week_start, {PREDICTION} FROM {_softmax_sql(_aggregate_trees_sql("softmax_boosting", "sum", "logits"))}
"""

SAVED_CENTRE_ASSIGNMENT = f"""
SELECT node, week_start, list_position(gaps, list_min(gaps)) - 1 AS cluster_no, list_min(gaps) AS centre_distance
FROM (SELECT *, {CENTRE_DISTANCES} AS gaps FROM {scale_for_model_sql(SNAPSHOTS, "kmeans")})
"""

SAVED_MODEL_BACKTEST = f"""
WITH scored AS (
    FROM ({SAVED_NETWORK_SCORING})
    UNION ALL SELECT 'logistic_regression', * FROM ({SAVED_LINEAR_SCORING})
    UNION ALL SELECT 'random_forest', * FROM ({SAVED_FOREST_SCORING})
    UNION ALL SELECT 'softmax_boosting', * FROM ({SAVED_BOOSTING_SCORING}))
SELECT week_start, model_name, count(*) AS n_rows,
       count(*) FILTER (predicted_label = risk_label) / count(*) AS accuracy,
       avg(-ln(greatest(1e-15, CASE risk_label WHEN 'HIGH' THEN p_high WHEN 'LOW' THEN p_low ELSE p_medium END)))
           AS log_loss,
       (rank() OVER (PARTITION BY week_start ORDER BY accuracy DESC))::INT AS model_rank
FROM scored JOIN {SNAPSHOTS} USING (node, week_start) WHERE risk_label IS NOT NULL
GROUP BY week_start, model_name
"""

SPLIT_GAIN_IMPORTANCE = f"""
WITH gains AS (
    SELECT feature_name, feature_no, count(gain) AS n_splits, coalesce(avg(gain), 0) AS mean_gain
    FROM (SELECT unnest({list(FEATURE_COLUMNS)}) AS feature_name, unnest(range({len(FEATURE_COLUMNS)})) AS feature_no)
    LEFT JOIN (
        SELECT unnest(vertices, max_depth := 2) FROM saved_trees WHERE model_name = 'softmax_boosting'
    ) USING (feature_no)
    GROUP BY ALL)
SELECT feature_name, n_splits, mean_gain,
       coalesce(mean_gain / nullif(sum(mean_gain) OVER (), 0), 0) AS importance,
       (row_number() OVER (ORDER BY mean_gain DESC, feature_no))::INT AS importance_rank
FROM gains
"""
