-- Regression of daily price shifts on daily load shifts per market, and the event's shift split by it.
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
daily_loads AS (
    SELECT market_region, CAST(ts AS DATE) AS day, avg(load_mw) AS load_mw FROM loads
    WHERE zone IS NULL AND CAST(ts AS TIME) BETWEEN TIME '10:00:00' AND TIME '13:00:00' GROUP BY ALL
),
daily_prices AS (
    SELECT market_region, CAST(ts AS DATE) AS day, avg(price) AS price FROM readings
    WHERE CAST(ts AS TIME) BETWEEN TIME '10:00:00' AND TIME '13:00:00' GROUP BY ALL
),
dates AS (
    SELECT *, day <> DATE '2025-10-26' AS base FROM daily_loads JOIN daily_prices USING (market_region, day)
    WHERE load_mw IS NOT NULL AND price IS NOT NULL
),
fits AS (
    SELECT market_region, count(*) FILTER (WHERE base) AS baseline_dates,
           CASE WHEN min(load_mw) FILTER (WHERE base) < max(load_mw) FILTER (WHERE base) THEN regr_slope(price, load_mw) FILTER (WHERE base) END AS slope,
           CASE WHEN min(load_mw) FILTER (WHERE base) < max(load_mw) FILTER (WHERE base) AND min(price) FILTER (WHERE base) < max(price) FILTER (WHERE base)
                THEN regr_r2(price, load_mw) FILTER (WHERE base) END AS r_squared,
           max(load_mw) FILTER (WHERE NOT base) - avg(load_mw) FILTER (WHERE base) AS load_shift,
           max(price) FILTER (WHERE NOT base) - avg(price) FILTER (WHERE base) AS price_shift
    FROM dates GROUP BY market_region
)
SELECT *, slope * load_shift AS demand_part, price_shift - slope * load_shift AS other_part FROM fits
