-- Per source file, the intervals it covers and its arrival lag in hours.
WITH readings AS (
    SELECT reading_id, source_file, location, received_at,
           CASE WHEN regexp_full_match(interval_start_local, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})?') THEN timezone('UTC', try_strptime(substr(interval_start_local, 1, 10) || ' ' || substr(interval_start_local, 12, 8) || CASE WHEN length(interval_start_local) <= 20 THEN '+00:00' ELSE substr(interval_start_local, 20, 6) END, '%Y-%m-%d %H:%M:%S%z')) END AS ts,
           CASE WHEN contains(lower(source_file), 'ercot') OR contains(lower(source_file), 'texas') THEN 'ERCOT' ELSE 'CAISO' END AS market_region,
           CASE WHEN contains(lower(source_file), 'ercot') OR contains(lower(source_file), 'texas') THEN 'US/Central' ELSE 'US/Pacific' END AS market_tz,
           coalesce(CASE WHEN isnan(spp) THEN NULL ELSE spp END, CASE WHEN isnan(lmp) THEN NULL ELSE lmp END) AS price,
           CASE WHEN CASE WHEN isnan(spp) THEN NULL ELSE spp END IS NULL THEN CASE WHEN isnan(congestion) THEN NULL ELSE congestion END END AS congestion,
           CASE WHEN CASE WHEN isnan(spp) THEN NULL ELSE spp END IS NULL THEN CASE WHEN isnan(loss) THEN NULL ELSE loss END END AS loss
    FROM price_intervals
)
SELECT source_file, count(*) AS n_rows, min(ts) AS first_interval, max(ts) AS last_interval,
       timezone('UTC', max(received_at)) AS received_at,
       (epoch_us(timezone('UTC', max(received_at))) - epoch_us(max(ts))) / 3600000000.0 AS lag_hours
FROM readings GROUP BY source_file
