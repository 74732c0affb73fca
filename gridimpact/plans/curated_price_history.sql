-- One price per market, node and instant: that of the latest delivery with a price.
WITH readings AS (
    SELECT *, coalesce(spp_, lmp_) AS price, CASE WHEN spp_ IS NULL THEN congestion_ END AS congestion, CASE WHEN spp_ IS NULL THEN loss_ END AS loss
    FROM (
        SELECT reading_id, received_at, source_file, rank, location, CASE WHEN regexp_full_match(interval_start_local, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})?') THEN timezone('UTC', try_strptime(substr(interval_start_local, 1, 10) || ' ' || substr(interval_start_local, 12, 8) || CASE WHEN length(interval_start_local) <= 20 THEN '+00:00' ELSE substr(interval_start_local, 20, 6) END, '%Y-%m-%d %H:%M:%S%z')) END AS ts,
               CASE WHEN contains(lower(source_file), 'ercot') OR contains(lower(source_file), 'texas') THEN 'ERCOT' ELSE 'CAISO' END AS market_region,
               CASE WHEN NOT isnan(spp) THEN spp END AS spp_, CASE WHEN NOT isnan(lmp) THEN lmp END AS lmp_, CASE WHEN NOT isnan(congestion) THEN congestion END AS congestion_, CASE WHEN NOT isnan(loss) THEN loss END AS loss_
        FROM (SELECT *, 1 AS rank FROM season_prices UNION ALL BY NAME SELECT *, 0 AS rank FROM price_intervals)
    )
),
clean AS (
    SELECT DISTINCT market_region, translate(trim(location, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS location, ts AS ts_utc, price, congestion, loss, received_at, source_file, reading_id, rank
    FROM readings WHERE ts IS NOT NULL AND trim(location, ' ') <> ''
)
SELECT market_region, location, ts_utc, price, congestion, loss, received_at, source_file, count(*) OVER (PARTITION BY market_region, location, ts_utc) AS n_readings
FROM clean
QUALIFY row_number() OVER (PARTITION BY market_region, location, ts_utc ORDER BY price IS NOT NULL DESC, received_at DESC, reading_id DESC, rank DESC) = 1
