-- Load event-versus-baseline summary for every event with its own date and window.
WITH loads AS (
    SELECT CASE WHEN regexp_full_match(interval_start_local, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})?') THEN timezone('UTC', try_strptime(substr(interval_start_local, 1, 10) || ' ' || substr(interval_start_local, 12, 8) || CASE WHEN length(interval_start_local) <= 20 THEN '+00:00' ELSE substr(interval_start_local, 20, 6) END, '%Y-%m-%d %H:%M:%S%z')) END AS ts, CASE WHEN contains(lower(source_file), 'ercot') OR contains(lower(source_file), 'texas') THEN 'ERCOT' ELSE 'CAISO' END AS market_region, zone, CASE WHEN NOT isnan(load) THEN load END AS load_mw
    FROM season_loads
),
events AS (
    SELECT event_id, epoch_us(starts_at) AS s, epoch_us(ends_at) AS e FROM study_events
    WHERE ends_at >= starts_at AND epoch_us(ends_at) - epoch_us(starts_at) < 86400000000
),
matched AS (
    SELECT r.*, event_id, epoch_us(ts) BETWEEN s AND e AS game
    FROM loads r JOIN events ON ((epoch_us(ts) - s) % 86400000000 + 86400000000) % 86400000000 <= e - s
),
means AS (
    SELECT event_id, coalesce(zone, market_region || '_SYSTEM_TOTAL') AS entity_id, market_region,
           avg(load_mw) FILTER (WHERE game) AS game_load_mw, avg(load_mw) FILTER (WHERE NOT game) AS baseline_load_mw
    FROM matched GROUP BY ALL
)
SELECT *, game_load_mw - baseline_load_mw AS load_delta_mw, (game_load_mw - baseline_load_mw) / nullif(abs(baseline_load_mw), 0) * 100 AS load_pct_change
FROM means
