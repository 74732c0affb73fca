-- Headline figures of the congestion view: overall mean shift and the extremes.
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
stats AS (
    SELECT location,
           sum(price) FILTER (WHERE g) / NULLIF(count(price) FILTER (WHERE g), 0) AS game_price,
           sum(congestion) FILTER (WHERE g) / NULLIF(count(congestion) FILTER (WHERE g), 0) AS game_congestion,
           sum(loss) FILTER (WHERE g) / NULLIF(count(loss) FILTER (WHERE g), 0) AS game_loss,
           sum(price) FILTER (WHERE NOT g) / NULLIF(count(price) FILTER (WHERE NOT g), 0) AS baseline_price,
           sum(congestion) FILTER (WHERE NOT g) / NULLIF(count(congestion) FILTER (WHERE NOT g), 0) AS baseline_congestion,
           sum(loss) FILTER (WHERE NOT g) / NULLIF(count(loss) FILTER (WHERE NOT g), 0) AS baseline_loss
    FROM windowed
    GROUP BY location
),
impact AS (
    SELECT location, game_price, game_congestion, game_loss, baseline_price, baseline_congestion, baseline_loss,
       game_price - baseline_price AS price_delta,
       (game_price - baseline_price) / NULLIF(abs(baseline_price), 0) * 100 AS price_pct_change,
       game_congestion - baseline_congestion AS congestion_delta,
       (game_congestion - baseline_congestion) / NULLIF(abs(baseline_congestion), 0) * 100 AS congestion_pct_change,
       game_loss - baseline_loss AS loss_delta,
       (game_loss - baseline_loss) / NULLIF(abs(baseline_loss), 0) * 100 AS loss_pct_change
    FROM stats
),
geo AS (
    SELECT i.*,
           coalesce(r.us_state, p.us_state) AS us_state,
           coalesce(r.latitude, p.latitude) AS latitude,
           coalesce(r.longitude, p.longitude) AS longitude,
           coalesce(p.city, CASE WHEN i.location IS NULL OR i.location = '' THEN 'Unknown City' ELSE array_to_string(list_transform(regexp_extract_all(regexp_replace(replace(regexp_replace(i.location, '_\d+_[A-Z0-9]+$', ''), '_', ' '), '^\s+|\s+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') END) AS city
    FROM impact i
    LEFT JOIN node_registry r ON r.node_id = i.location
    LEFT JOIN node_places p ON p.location = i.location
),
valid AS (
    SELECT *,
           CASE WHEN us_state = 'CA' THEN 'California' WHEN us_state = 'TX' THEN 'Texas' ELSE us_state END AS std_state,
           coalesce(city, CASE WHEN location IS NULL OR location = '' THEN 'Unknown Location' ELSE array_to_string(list_transform(regexp_extract_all(regexp_replace(replace(regexp_replace(location, '_\d+_[A-Z0-9]+$', ''), '_', ' '), '^\s+|\s+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') END) AS display_city
    FROM geo
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
      AND latitude <> 0 AND longitude <> 0
),
view AS (
    SELECT location, display_city, std_state AS us_state, latitude, longitude,
           coalesce(CASE WHEN isnan(congestion_delta) THEN NULL ELSE congestion_delta END, 0.0) AS metric_val, coalesce(CASE WHEN isnan(game_price) THEN NULL ELSE game_price END, 0.0) AS game_val, coalesce(CASE WHEN isnan(baseline_price) THEN NULL ELSE baseline_price END, 0.0) AS base_val
    FROM valid WHERE std_state IN ('California')
),
shaped AS (
    SELECT *, printf('%.2f', game_val) AS game_price_fmt, printf('%.2f', base_val) AS base_price_fmt,
           printf('%.2f', metric_val) AS metric_fmt, abs(metric_val) * 20000 AS bar_height,
           CASE WHEN metric_val >= 0 THEN [46, 204, 113, 220] ELSE [0, 150, 136, 220] END::INTEGER[] AS bar_color
    FROM view
),
ext AS (
    SELECT arg_min(display_city, (-metric_val, location)) AS max_city, arg_min(metric_val, (-metric_val, location)) AS max_value,
           arg_min(display_city, (metric_val, location)) AS min_city, arg_min(metric_val, (metric_val, location)) AS min_value
    FROM shaped
),
m AS (SELECT avg(metric_val) AS avg_value FROM shaped)
SELECT avg_value, '$' || printf('%.2f', avg_value) || ' /MWh' AS avg_label, max_city, max_value, min_city, min_value
FROM m, ext
