-- Mean price shift of the nodes in every 100 km band around each event's venue.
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
matched AS (
    SELECT r.*, event_id, epoch_us(ts) BETWEEN s AND e AS game
    FROM readings r JOIN events ON ((epoch_us(ts) - s) % 86400000000 + 86400000000) % 86400000000 <= e - s
),
means AS (
    SELECT event_id, location,
           avg(price) FILTER (WHERE game) AS game_price, avg(price) FILTER (WHERE NOT game) AS baseline_price,
           avg(congestion) FILTER (WHERE game) AS game_congestion, avg(congestion) FILTER (WHERE NOT game) AS baseline_congestion,
           avg(loss) FILTER (WHERE game) AS game_loss, avg(loss) FILTER (WHERE NOT game) AS baseline_loss
    FROM matched WHERE location IS NOT NULL GROUP BY event_id, location
),
pairs AS (
    SELECT node_id AS location, coalesce(r.latitude, p.latitude) AS lat, coalesce(r.longitude, p.longitude) AS lon
    FROM node_registry r LEFT JOIN node_places p ON p.location = r.node_id
    UNION ALL
    SELECT location, latitude, longitude FROM node_places WHERE location NOT IN (SELECT node_id FROM node_registry)
),
points AS (
    SELECT location, min({'lat': lat, 'lon': lon}) AS point FROM pairs
    WHERE lat <> 0 AND lon <> 0 AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 GROUP BY location
),
away AS (
    SELECT m.event_id, game_price - baseline_price AS price_delta,
           2 * 6371 * asin(sqrt(pow(sin(radians(point.lat - venue_latitude) / 2), 2)
               + cos(radians(venue_latitude)) * cos(radians(point.lat)) * pow(sin(radians(point.lon - venue_longitude) / 2), 2))) AS km
    FROM means m JOIN points USING (location) JOIN study_events v ON v.event_id = m.event_id
    WHERE venue_latitude BETWEEN -90 AND 90 AND venue_longitude BETWEEN -180 AND 180 AND game_price - baseline_price IS NOT NULL
)
SELECT event_id, CAST(floor(km / 100) * 100 AS INTEGER) AS band_km, count(*) AS n_nodes, avg(price_delta) AS mean_price_delta
FROM away GROUP BY ALL
