-- Nodal event-versus-baseline summary for every event with its own date and window.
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
)
SELECT event_id, location, game_price, game_congestion, game_loss, baseline_price, baseline_congestion, baseline_loss,
       game_price - baseline_price AS price_delta, (game_price - baseline_price) / nullif(abs(baseline_price), 0) * 100 AS price_pct_change,
       game_congestion - baseline_congestion AS congestion_delta, (game_congestion - baseline_congestion) / nullif(abs(baseline_congestion), 0) * 100 AS congestion_pct_change,
       game_loss - baseline_loss AS loss_delta, (game_loss - baseline_loss) / nullif(abs(baseline_loss), 0) * 100 AS loss_pct_change
FROM means
