-- Mean shift of load and price by quarter hour around the start of a game, over all games.
WITH readings AS (
    SELECT *, coalesce(spp_, lmp_) AS price, CASE WHEN spp_ IS NULL THEN congestion_ END AS congestion, CASE WHEN spp_ IS NULL THEN loss_ END AS loss
    FROM (
        SELECT location, CASE WHEN regexp_full_match(interval_start_local, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})?') THEN timezone('UTC', try_strptime(substr(interval_start_local, 1, 10) || ' ' || substr(interval_start_local, 12, 8) || CASE WHEN length(interval_start_local) <= 20 THEN '+00:00' ELSE substr(interval_start_local, 20, 6) END, '%Y-%m-%d %H:%M:%S%z')) END AS ts,
               CASE WHEN contains(lower(source_file), 'ercot') OR contains(lower(source_file), 'texas') THEN 'ERCOT' ELSE 'CAISO' END AS market_region,
               CASE WHEN NOT isnan(spp) THEN spp END AS spp_, CASE WHEN NOT isnan(lmp) THEN lmp END AS lmp_, CASE WHEN NOT isnan(congestion) THEN congestion END AS congestion_, CASE WHEN NOT isnan(loss) THEN loss END AS loss_
        FROM season_prices
    )
),
loads AS (
    SELECT CASE WHEN regexp_full_match(interval_start_local, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})?') THEN timezone('UTC', try_strptime(substr(interval_start_local, 1, 10) || ' ' || substr(interval_start_local, 12, 8) || CASE WHEN length(interval_start_local) <= 20 THEN '+00:00' ELSE substr(interval_start_local, 20, 6) END, '%Y-%m-%d %H:%M:%S%z')) END AS ts, CASE WHEN contains(lower(source_file), 'ercot') OR contains(lower(source_file), 'texas') THEN 'ERCOT' ELSE 'CAISO' END AS market_region, zone, CASE WHEN NOT isnan(load) THEN load END AS load_mw
    FROM season_loads
),
events AS (
    SELECT event_id, epoch_us(starts_at) AS s, epoch_us(ends_at) AS e FROM study_events
    WHERE ends_at >= starts_at AND epoch_us(ends_at) - epoch_us(starts_at) < 86400000000
),
load_shifts AS (
    SELECT event_id, market_region, ((epoch_us(ts) - s + 21600000000) % 86400000000 + 86400000000) % 86400000000 // 900000000 * 15 - 360 AS offset_min,
           avg(load_mw) FILTER (WHERE floor((epoch_us(ts) - s + 21600000000) / 86400000000) = 0) - avg(load_mw) FILTER (WHERE floor((epoch_us(ts) - s + 21600000000) / 86400000000) <> 0) AS shift
    FROM loads, events WHERE zone IS NULL AND ts IS NOT NULL GROUP BY ALL
),
price_shifts AS (
    SELECT event_id, market_region, ((epoch_us(ts) - s + 21600000000) % 86400000000 + 86400000000) % 86400000000 // 900000000 * 15 - 360 AS offset_min,
           avg(price) FILTER (WHERE floor((epoch_us(ts) - s + 21600000000) / 86400000000) = 0) - avg(price) FILTER (WHERE floor((epoch_us(ts) - s + 21600000000) / 86400000000) <> 0) AS shift
    FROM readings, events WHERE ts IS NOT NULL GROUP BY ALL
),
both_shifts AS (
    SELECT market_region, offset_min, shift AS load, NULL AS price FROM load_shifts
    UNION ALL SELECT market_region, offset_min, NULL, shift FROM price_shifts
)
SELECT market_region, CAST(offset_min AS INTEGER) AS offset_min, count(load) AS n_load_events, avg(load) AS mean_load_shift, count(price) AS n_price_events, avg(price) AS mean_price_shift
FROM both_shifts WHERE offset_min <= 480 GROUP BY ALL HAVING count(load) + count(price) > 0
