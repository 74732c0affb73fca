-- How often other days differ as much as the game day, per event and node, corrected for many nodes.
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
days AS (
    SELECT event_id, location, floor((epoch_us(ts) - s) / 86400000000) AS day, avg(price) AS mean
    FROM readings JOIN events ON ((epoch_us(ts) - s) % 86400000000 + 86400000000) % 86400000000 <= e - s
    WHERE location IS NOT NULL GROUP BY ALL HAVING avg(price) IS NOT NULL
),
nodes AS (
    SELECT event_id, location, count(*) AS n_days, any_value(mean) FILTER (WHERE day = 0) AS game, avg(mean) FILTER (WHERE day <> 0) AS others, avg(mean) AS level, list(mean) AS means
    FROM days GROUP BY event_id, location
),
tested AS (
    SELECT event_id, location, n_days, game - others AS shift, len(list_filter(means, lambda m: abs(m - level) >= abs(game - level) - 1e-9)) / n_days AS p_value
    FROM nodes WHERE game IS NOT NULL
),
bounds AS (
    SELECT t.event_id, t.p_value, count(*) * t.p_value / count(*) FILTER (WHERE u.p_value <= t.p_value) AS bound
    FROM (SELECT DISTINCT event_id, p_value FROM tested) t JOIN tested u ON u.event_id = t.event_id GROUP BY t.event_id, t.p_value
)
SELECT *, (SELECT min(bound) FROM bounds b WHERE b.event_id = t.event_id AND b.p_value >= t.p_value) AS q_value FROM tested t
