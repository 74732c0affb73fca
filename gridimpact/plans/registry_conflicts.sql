-- Registry node ids listed more than once and their distinct versions.
SELECT node_id, count(*) AS n_rows, count(DISTINCT (us_state, latitude, longitude)) AS n_versions
FROM node_registry GROUP BY node_id HAVING count(*) >= 2
