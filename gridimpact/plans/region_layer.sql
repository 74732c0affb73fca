-- Region features with the load change of their region, elevation and fill colour.
WITH readings AS (
    SELECT reading_id, source_file, received_at,
           CASE WHEN regexp_full_match(interval_start_local, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})?') THEN timezone('UTC', try_strptime(substr(interval_start_local, 1, 10) || ' ' || substr(interval_start_local, 12, 8) || CASE WHEN length(interval_start_local) <= 20 THEN '+00:00' ELSE substr(interval_start_local, 20, 6) END, '%Y-%m-%d %H:%M:%S%z')) END AS ts,
           CASE WHEN contains(lower(source_file), 'ercot') OR contains(lower(source_file), 'texas') THEN 'ERCOT' ELSE 'CAISO' END AS market_region,
           CASE WHEN contains(lower(source_file), 'ercot') OR contains(lower(source_file), 'texas') THEN 'US/Central' ELSE 'US/Pacific' END AS market_tz,
           coalesce(zone, CASE WHEN contains(lower(source_file), 'ercot') OR contains(lower(source_file), 'texas') THEN 'ERCOT' ELSE 'CAISO' END || '_SYSTEM_TOTAL') AS entity_id,
           CASE WHEN isnan("load") THEN NULL ELSE "load" END AS load_mw
    FROM load_intervals
),
windowed AS (
    SELECT *, CAST(ts AS DATE) = DATE '2025-10-26' AS g
    FROM readings
    WHERE entity_id IS NOT NULL AND market_region IS NOT NULL AND ts IS NOT NULL AND CAST(ts AS TIME) BETWEEN TIME '10:00:00' AND TIME '13:00:00'
),
stats AS (
    SELECT entity_id, market_region,
           sum(load_mw) FILTER (WHERE g) / NULLIF(count(load_mw) FILTER (WHERE g), 0) AS game_load_mw,
           sum(load_mw) FILTER (WHERE NOT g) / NULLIF(count(load_mw) FILTER (WHERE NOT g), 0) AS baseline_load_mw
    FROM windowed
    GROUP BY entity_id, market_region
),
impact AS (
    SELECT entity_id, market_region, game_load_mw, baseline_load_mw,
       game_load_mw - baseline_load_mw AS load_delta_mw,
       (game_load_mw - baseline_load_mw) / NULLIF(abs(baseline_load_mw), 0) * 100 AS load_pct_change
    FROM stats
),
regions AS (
    SELECT 'California System Load' AS display_city, 'California' AS us_state, 36.7783::DOUBLE AS latitude,
           -119.4179::DOUBLE AS longitude, (SELECT arg_min({'d': load_delta_mw, 'g': game_load_mw, 'b': baseline_load_mw}, (entity_id, market_region)) FROM impact WHERE contains(lower(market_region), 'caiso') OR contains(lower(market_region), 'california')) AS s
    UNION ALL
    SELECT 'Texas System Load', 'Texas', 31.9686::DOUBLE, -99.9018::DOUBLE, (SELECT arg_min({'d': load_delta_mw, 'g': game_load_mw, 'b': baseline_load_mw}, (entity_id, market_region)) FROM impact WHERE contains(lower(market_region), 'ercot') OR contains(lower(market_region), 'spp') OR contains(lower(market_region), 'texas'))
),
comparison AS (
    SELECT display_city, us_state, latitude, longitude, s.d AS load_delta,
           CASE WHEN s.d IS NOT NULL THEN format('{:,.0f}', s.d) END AS load_delta_fmt, CASE WHEN s.g IS NOT NULL THEN format('{:,.0f}', s.g) END AS game_load_fmt, CASE WHEN s.b IS NOT NULL THEN format('{:,.0f}', s.b) END AS base_load_fmt,
           s.g * 10 AS game_height, (s.g + abs(s.b - s.g)) * 10 AS total_stacked_height
    FROM regions
),
docs AS (
    SELECT name, document, CASE WHEN json_valid(document) THEN json_extract_string(document, '$.type') END AS t
    FROM region_shapes
),
feats AS (
    SELECT name, 0 AS feature_no, document AS f FROM docs WHERE t = 'Feature'
    UNION ALL
    SELECT name, i AS feature_no, json_extract(document, '$.features[' || i || ']')::VARCHAR AS f
    FROM (SELECT name, document, unnest(range(CAST(coalesce(json_array_length(document, '$.features'), 0) AS BIGINT))) AS i
          FROM docs WHERE t = 'FeatureCollection')
),
features AS (
    SELECT name, CAST(feature_no AS INTEGER) AS feature_no,
           json_extract_string(f, '$.geometry.type') AS geometry_type,
           CAST(CASE WHEN coalesce(json_type(f, '$.geometry'), 'NULL') = 'NULL' THEN 0
                ELSE len(regexp_extract_all(coalesce(json_extract(f, '$.geometry.coordinates')::VARCHAR, '') || ' ' ||
                         coalesce(json_extract(f, '$.geometry.geometries[*].coordinates')::VARCHAR, ''), '\[\s*[-+]?(\d|\.\d)')) END AS BIGINT) AS n_positions,
           list_sort(list_distinct(list_concat(json_keys(f, '$.properties'), ['name']))) AS property_keys
    FROM feats
    WHERE json_type(f, '$.properties') = 'OBJECT'
)
SELECT f.name, f.feature_no, f.geometry_type, c.load_delta AS load_diff_mw, abs(c.load_delta) * 35 AS elevation,
       CASE f.name WHEN 'California' THEN [235, 64, 52, 180] WHEN 'Texas' THEN [52, 137, 235, 180] END::INTEGER[] AS fill_color
FROM features f LEFT JOIN comparison c ON c.us_state = f.name
