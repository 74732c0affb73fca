-- Market and market zone of every source file in the interval tables.
SELECT source_file, CASE WHEN contains(lower(source_file), 'ercot') OR contains(lower(source_file), 'texas') THEN 'ERCOT' ELSE 'CAISO' END AS market_region, CASE WHEN contains(lower(source_file), 'ercot') OR contains(lower(source_file), 'texas') THEN 'US/Central' ELSE 'US/Pacific' END AS market_tz, count(*) AS n_rows
FROM (SELECT source_file FROM price_intervals UNION ALL SELECT source_file FROM load_intervals)
GROUP BY source_file
