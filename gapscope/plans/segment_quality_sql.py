"""Brute-force DuckDB SQL queries for the exact jobs in ``segment_quality``, intended for small tables."""

from gapscope.columns import FEATURE_COLUMNS
from gapscope.plans.inputs_sql import NODES, POINTS, SEGMENTS

_MEMBERS = f"""
members AS MATERIALIZED (
    SELECT scheme, node, segment_no, x FROM {SEGMENTS} JOIN {POINTS} USING (node) WHERE segment_no != -1),
schemes AS (
    SELECT scheme, count(*) AS n_members, count(DISTINCT segment_no) AS n_segments,
           n_segments BETWEEN 2 AND n_members - 1 AS scorable
    FROM members GROUP BY scheme)
"""

_CENTRE = ", ".join(f"avg(x[{index + 1}])" for index in range(len(FEATURE_COLUMNS)))

CLUSTER_COUNTS = f"""
SELECT scheme, count(*) AS n_nodes, count(DISTINCT nullif(segment_no, -1)) AS n_clusters,
       count(*) FILTER (segment_no = -1) AS n_noise, count(*) FILTER (segment_no IS NULL) AS n_unassigned
FROM {SEGMENTS} GROUP BY scheme
"""

NODE_SILHOUETTES = f"""
WITH {_MEMBERS},
means AS (
    SELECT a.scheme, a.node, a.segment_no, b.segment_no AS other, avg(list_distance(a.x, b.x)) AS distance
    FROM members AS a JOIN members AS b ON a.scheme = b.scheme AND a.node != b.node GROUP BY ALL),
sides AS (
    SELECT scheme, node, min(distance) FILTER (other = segment_no) AS a,
           min(distance) FILTER (other != segment_no) AS b
    FROM means GROUP BY ALL)
SELECT scheme, node, segment_no,
       IF(scorable, coalesce((b - a) / nullif(greatest(a, b), 0), 0), NULL) AS silhouette
FROM members JOIN schemes USING (scheme) LEFT JOIN sides USING (scheme, node)
"""

SILHOUETTE_SCORES = f"""
SELECT scheme, count(*) AS n_members, count(DISTINCT segment_no) AS n_segments, avg(silhouette) AS silhouette
FROM ({NODE_SILHOUETTES}) GROUP BY scheme
"""

DAVIES_BOULDIN_SCORES = f"""
WITH {_MEMBERS},
centres AS (SELECT scheme, segment_no, [{_CENTRE}] AS centre FROM members GROUP BY ALL),
spreads AS (
    SELECT scheme, segment_no, centre, avg(list_distance(x, centre)) AS spread
    FROM members JOIN centres USING (scheme, segment_no) GROUP BY ALL),
worst AS (
    SELECT a.scheme, max(coalesce((a.spread + b.spread) / nullif(list_distance(a.centre, b.centre), 0), 0)) AS ratio
    FROM spreads AS a JOIN spreads AS b ON a.scheme = b.scheme AND a.segment_no != b.segment_no
    GROUP BY a.scheme, a.segment_no)
SELECT scheme, n_members, n_segments, avg(ratio) FILTER (scorable) AS davies_bouldin
FROM schemes LEFT JOIN worst USING (scheme) GROUP BY ALL
"""

SEGMENT_PROFILES = f"""
SELECT scheme, segment_no, count(*) AS n_nodes, count(*) FILTER (risk_label = 'HIGH') AS n_high,
       count(*) FILTER (risk_label = 'MEDIUM') AS n_medium, count(*) FILTER (risk_label = 'LOW') AS n_low,
       avg(gap_pct) AS mean_gap_pct, avg(avail_rate) AS mean_avail_rate,
       avg(demand_coverage) AS mean_demand_coverage, avg(no_demand_ratio) AS mean_no_demand_ratio,
       avg(total_loss_pct) AS mean_total_loss_pct
FROM {SEGMENTS} JOIN {NODES} USING (node) WHERE segment_no IS NOT NULL GROUP BY scheme, segment_no
"""
