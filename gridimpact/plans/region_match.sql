-- Combined-table load rows assigned to the California and Texas map regions.
WITH rows AS (SELECT entity_id AS market_region, delta_value AS load_delta_mw FROM impact_metrics WHERE category = 'Load')
SELECT market_region, load_delta_mw, 'California' AS region FROM rows
WHERE contains(lower(market_region), 'caiso') OR contains(lower(market_region), 'california')
UNION ALL
SELECT market_region, load_delta_mw, 'Texas' FROM rows
WHERE contains(lower(market_region), 'ercot') OR contains(lower(market_region), 'spp') OR contains(lower(market_region), 'texas')
