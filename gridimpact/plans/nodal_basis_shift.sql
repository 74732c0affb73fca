-- How each game moved a node's price against the median price of its market.
WITH readings AS (
    SELECT *, coalesce(spp_, lmp_) AS price, CASE WHEN spp_ IS NULL THEN congestion_ END AS congestion, CASE WHEN spp_ IS NULL THEN loss_ END AS loss
    FROM (
        SELECT location, CASE WHEN regexp_full_match(interval_start_local, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})?') THEN timezone('UTC', try_strptime(substr(interval_start_local, 1, 10) || ' ' || substr(interval_start_local, 12, 8) || CASE WHEN length(interval_start_local) <= 20 THEN '+00:00' ELSE substr(interval_start_local, 20, 6) END, '%Y-%m-%d %H:%M:%S%z')) END AS ts,
               CASE WHEN contains(lower(source_file), 'ercot') OR contains(lower(source_file), 'texas') THEN 'ERCOT' ELSE 'CAISO' END AS market_region,
               CASE WHEN NOT isnan(spp) THEN spp END AS spp_, CASE WHEN NOT isnan(lmp) THEN lmp END AS lmp_, CASE WHEN NOT isnan(congestion) THEN congestion END AS congestion_, CASE WHEN NOT isnan(loss) THEN loss END AS loss_
        FROM season_prices
    )
),
events AS (
    SELECT event_id, epoch_us(starts_at) AS s, epoch_us(ends_at) AS e FROM study_events
    WHERE ends_at >= starts_at AND epoch_us(ends_at) - epoch_us(starts_at) < 86400000000
),
nodes AS (SELECT market_region, location, ts, avg(price) AS price FROM readings WHERE location IS NOT NULL AND ts IS NOT NULL AND price IS NOT NULL GROUP BY ALL),
levels AS (SELECT market_region, ts, median(price) AS level FROM nodes GROUP BY ALL),
basis AS (
    SELECT event_id, market_region, location, price - level AS basis, epoch_us(ts) BETWEEN s AND e AS game
    FROM nodes JOIN levels USING (market_region, ts) JOIN events ON ((epoch_us(ts) - s) % 86400000000 + 86400000000) % 86400000000 <= e - s
)
SELECT event_id, market_region, location, avg(basis) FILTER (WHERE game) AS game_basis, avg(basis) FILTER (WHERE NOT game) AS baseline_basis,
       avg(basis) FILTER (WHERE game) - avg(basis) FILTER (WHERE NOT game) AS basis_delta
FROM basis GROUP BY ALL
