-- Price shift per node for every pair of a window start and end around the event.
WITH readings AS (
    SELECT *, coalesce(spp_, lmp_) AS price, CASE WHEN spp_ IS NULL THEN congestion_ END AS congestion, CASE WHEN spp_ IS NULL THEN loss_ END AS loss
    FROM (
        SELECT location, CASE WHEN regexp_full_match(interval_start_local, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})?') THEN timezone('UTC', try_strptime(substr(interval_start_local, 1, 10) || ' ' || substr(interval_start_local, 12, 8) || CASE WHEN length(interval_start_local) <= 20 THEN '+00:00' ELSE substr(interval_start_local, 20, 6) END, '%Y-%m-%d %H:%M:%S%z')) END AS ts,
               CASE WHEN contains(lower(source_file), 'ercot') OR contains(lower(source_file), 'texas') THEN 'ERCOT' ELSE 'CAISO' END AS market_region,
               CASE WHEN NOT isnan(spp) THEN spp END AS spp_, CASE WHEN NOT isnan(lmp) THEN lmp END AS lmp_, CASE WHEN NOT isnan(congestion) THEN congestion END AS congestion_, CASE WHEN NOT isnan(loss) THEN loss END AS loss_
        FROM price_intervals
    )
),
windows AS (
    SELECT window_start, window_end
    FROM (SELECT unnest(['09:00', '09:30', '10:00', '10:30', '11:00']) AS window_start), (SELECT unnest(['12:00', '12:30', '13:00', '13:30', '14:00']) AS window_end)
),
means AS (
    SELECT location, window_start, window_end,
           avg(price) FILTER (WHERE CAST(ts AS DATE) = DATE '2025-10-26') AS game_price,
           avg(price) FILTER (WHERE CAST(ts AS DATE) <> DATE '2025-10-26') AS baseline_price
    FROM readings JOIN windows ON CAST(ts AS TIME) BETWEEN CAST(window_start || ':00' AS TIME) AND CAST(window_end || ':00' AS TIME)
    WHERE location IS NOT NULL GROUP BY ALL
)
SELECT *, game_price - baseline_price AS price_delta, (game_price - baseline_price) / nullif(abs(baseline_price), 0) * 100 AS price_pct_change
FROM means
