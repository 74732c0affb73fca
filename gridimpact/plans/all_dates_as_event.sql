-- Every node and date as the event date against all its other dates pooled.
WITH readings AS (
    SELECT reading_id, source_file, location, received_at,
           CASE WHEN regexp_full_match(interval_start_local, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})?') THEN timezone('UTC', try_strptime(substr(interval_start_local, 1, 10) || ' ' || substr(interval_start_local, 12, 8) || CASE WHEN length(interval_start_local) <= 20 THEN '+00:00' ELSE substr(interval_start_local, 20, 6) END, '%Y-%m-%d %H:%M:%S%z')) END AS ts,
           CASE WHEN contains(lower(source_file), 'ercot') OR contains(lower(source_file), 'texas') THEN 'ERCOT' ELSE 'CAISO' END AS market_region,
           CASE WHEN contains(lower(source_file), 'ercot') OR contains(lower(source_file), 'texas') THEN 'US/Central' ELSE 'US/Pacific' END AS market_tz,
           coalesce(CASE WHEN isnan(spp) THEN NULL ELSE spp END, CASE WHEN isnan(lmp) THEN NULL ELSE lmp END) AS price,
           CASE WHEN CASE WHEN isnan(spp) THEN NULL ELSE spp END IS NULL THEN CASE WHEN isnan(congestion) THEN NULL ELSE congestion END END AS congestion,
           CASE WHEN CASE WHEN isnan(spp) THEN NULL ELSE spp END IS NULL THEN CASE WHEN isnan(loss) THEN NULL ELSE loss END END AS loss
    FROM price_intervals
),
windowed AS (
    SELECT *, CAST(ts AS DATE) = DATE '2025-10-26' AS g
    FROM readings
    WHERE location IS NOT NULL AND ts IS NOT NULL AND CAST(ts AS TIME) BETWEEN TIME '10:00:00' AND TIME '13:00:00'
),
daily AS (
    SELECT location, CAST(ts AS DATE) AS utc_date, sum(price) AS price_sum, count(price) AS n_prices,
           sum(price) / NULLIF(count(price), 0) AS mean_price
    FROM windowed GROUP BY location, CAST(ts AS DATE)
),
pairs AS (
    SELECT a.location, a.utc_date AS event_date, any_value(a.mean_price) AS game_price,
           sum(b.price_sum) / NULLIF(sum(b.n_prices), 0) AS baseline_price
    FROM daily a LEFT JOIN daily b ON b.location = a.location AND b.utc_date <> a.utc_date
    GROUP BY a.location, a.utc_date
)
SELECT location, event_date, game_price, baseline_price, game_price - baseline_price AS price_delta,
       (game_price - baseline_price) / NULLIF(abs(baseline_price), 0) * 100 AS price_pct_change
FROM pairs
