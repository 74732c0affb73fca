-- Load rows of the combined long metrics table under the load summary's names.
SELECT entity_id AS market_region, delta_value AS load_delta_mw, pct_change AS load_pct_change
FROM impact_metrics WHERE category = 'Load'
