"""DuckDB SQL equivalents of the jobs in ``availability``."""

from gapscope.columns import LOSS_DRIVERS
from gapscope.plans.inputs_sql import NODES, REPORTS, SNAPSHOTS, HAS_ALL_FEATURES

NODE_RISK_REPORT = f"""
SELECT node, gap_pct, avail_rate, demand_coverage, no_demand_ratio, total_loss_pct, risk_label FROM {NODES}
"""

GAP_ALERT_LEVELS = f"""
SELECT node, gap_pct,
       CASE WHEN gap_pct <= 70 THEN 'green' WHEN gap_pct <= 78 THEN 'orange' WHEN gap_pct > 78 THEN 'red' END
           AS alert_level
FROM {NODES}
"""

AVAILABILITY_MEASURES = f"""
SELECT report_id, node, week_start, avail_rate, demand_coverage, no_demand_ratio, total_loss_pct
FROM {REPORTS}
"""

RISK_LABELS = f"""
SELECT node, week_start, gap_pct, risk_label, IF(gap_pct = 0, 'LOW', risk_label) AS risk_label_with_zero
FROM {SNAPSHOTS}
"""

WEEKLY_TOP_GAP_NODES = f"""
SELECT week_start, (row_number() OVER (PARTITION BY week_start ORDER BY gap_pct DESC, node))::INT AS gap_rank,
       node, gap_pct, risk_label,
       IF(list_max(losses) IS NULL, NULL, {list(LOSS_DRIVERS)}[list_position(losses, list_max(losses))])
           AS main_driver
FROM (SELECT *, [{", ".join(LOSS_DRIVERS)}] AS losses FROM {SNAPSHOTS} WHERE risk_label IS NOT NULL)
QUALIFY gap_rank <= 10
"""

LABEL_DISTRIBUTION = f"""
SELECT week_start, coalesce(risk_label, 'NONE') AS risk_label, count(*) AS n_nodes,
       count(*) FILTER ({HAS_ALL_FEATURES}) AS n_usable,
       count(*) / sum(count(*)) OVER (PARTITION BY week_start) AS label_share
FROM {SNAPSHOTS} GROUP BY 1, 2
"""
