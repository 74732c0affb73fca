-- Priced nodes unknown to the registry and the places table.
SELECT location, count(*) AS n_rows FROM price_intervals
WHERE location IS NOT NULL
  AND location NOT IN (SELECT node_id FROM node_registry WHERE node_id IS NOT NULL)
  AND location NOT IN (SELECT location FROM node_places WHERE location IS NOT NULL)
GROUP BY location
