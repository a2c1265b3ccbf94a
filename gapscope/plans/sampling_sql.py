"""DuckDB SQL query for the only job in ``sampling`` that uses no randomness."""

from gapscope.plans.inputs_sql import SNAPSHOTS, HAS_ALL_FEATURES

VALIDATION_HOLDOUT = f"""
SELECT node, week_start, row_number() OVER (ORDER BY week_start, node) AS row_no,
       row_no > 85 * count(*) OVER () // 100 AS is_validation
FROM {SNAPSHOTS} WHERE {HAS_ALL_FEATURES} AND risk_label IS NOT NULL
"""
