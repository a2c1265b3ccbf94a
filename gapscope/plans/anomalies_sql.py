"""DuckDB SQL for the only job in ``anomalies`` that uses a saved model instead of training one."""

from gapscope.plans.scoring_sql import leaf_assignments_sql


def _average_path_length_sql(n_rows: str) -> str:
    return f"CASE WHEN {n_rows} <= 2 THEN {n_rows} - 1 ELSE 2 * (ln({n_rows} - 1) + 0.5772156649) - 2 * ({n_rows} - 1) / {n_rows} END"


SAVED_ISOLATION_ANOMALIES = f"""
WITH scores AS (
    SELECT node, week_start,
           pow(2, -avg(depth + {_average_path_length_sql("vertex.n_rows")} ORDER BY tree_no) / {_average_path_length_sql("256")})
               AS anomaly_score
    FROM {leaf_assignments_sql("isolation_forest")} GROUP BY node, week_start)
SELECT *, count(*) OVER (PARTITION BY week_start) AS n_anomalies
FROM (FROM scores QUALIFY anomaly_score > quantile_cont(anomaly_score, 0.9) OVER (PARTITION BY week_start))
"""
