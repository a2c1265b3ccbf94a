"""Brute-force DuckDB SQL equivalents of the neighbourhood jobs in ``clustering``, intended for small tables."""

from gapscope.plans.inputs_sql import POINTS

_DISTANCES = """
SELECT a.node, b.node AS other, list_distance(a.x, b.x) AS distance
FROM points AS a JOIN points AS b ON a.node != b.node
"""

NODE_NEIGHBOURHOODS = f"""
WITH points AS {POINTS}
SELECT node, first(other ORDER BY distance, other) AS nearest_node, min(distance) AS nearest_distance,
       count(*) FILTER (distance <= 1.5) AS n_neighbours
FROM points LEFT JOIN ({_DISTANCES}) USING (node) GROUP BY node
"""

DBSCAN_CLUSTERS = f"""
WITH RECURSIVE points AS MATERIALIZED {POINTS},
links AS MATERIALIZED (SELECT node, other FROM ({_DISTANCES}) WHERE distance <= 1.5),
reached(node, origin) AS (
    SELECT node, node FROM links GROUP BY node HAVING node < min(other)
    UNION SELECT other, origin FROM reached JOIN links USING (node)),
clusters AS (SELECT node, dense_rank() OVER (ORDER BY min(origin)) - 1 AS number FROM reached GROUP BY node)
SELECT node, coalesce(number, -1) AS cluster_no, number IS NOT NULL AS is_core
FROM points LEFT JOIN clusters USING (node)
"""
