-- Registry nodes never seen among priced locations.
SELECT node_id, count(*) AS n_registry_rows FROM node_registry
WHERE node_id NOT IN (SELECT location FROM price_intervals WHERE location IS NOT NULL)
GROUP BY node_id
