-- Per node, cohort means of LMP and its components, their deltas and each component's share of the LMP delta.
WITH readings AS (
    SELECT location, CASE WHEN regexp_full_match(interval_start_local, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})?') THEN timezone('UTC', try_strptime(substr(interval_start_local, 1, 10) || ' ' || substr(interval_start_local, 12, 8) || CASE WHEN length(interval_start_local) <= 20 THEN '+00:00' ELSE substr(interval_start_local, 20, 6) END, '%Y-%m-%d %H:%M:%S%z')) END AS ts,
           CASE WHEN isnan(lmp) THEN NULL ELSE lmp END AS lmp, CASE WHEN isnan(energy) THEN NULL ELSE energy END AS energy, CASE WHEN isnan(congestion) THEN NULL ELSE congestion END AS congestion, CASE WHEN isnan(loss) THEN NULL ELSE loss END AS loss
    FROM price_intervals
),
complete AS (SELECT * FROM readings WHERE lmp IS NOT NULL AND energy IS NOT NULL AND congestion IS NOT NULL AND loss IS NOT NULL),
windowed AS (
    SELECT *, CAST(ts AS DATE) = DATE '2025-10-26' AS g
    FROM complete
    WHERE location IS NOT NULL AND ts IS NOT NULL AND CAST(ts AS TIME) BETWEEN TIME '10:00:00' AND TIME '13:00:00'
),
stats AS (
    SELECT location,
           sum(lmp) FILTER (WHERE g) / NULLIF(count(lmp) FILTER (WHERE g), 0) AS game_lmp,
           sum(energy) FILTER (WHERE g) / NULLIF(count(energy) FILTER (WHERE g), 0) AS game_energy,
           sum(congestion) FILTER (WHERE g) / NULLIF(count(congestion) FILTER (WHERE g), 0) AS game_congestion,
           sum(loss) FILTER (WHERE g) / NULLIF(count(loss) FILTER (WHERE g), 0) AS game_loss,
           sum(lmp) FILTER (WHERE NOT g) / NULLIF(count(lmp) FILTER (WHERE NOT g), 0) AS baseline_lmp,
           sum(energy) FILTER (WHERE NOT g) / NULLIF(count(energy) FILTER (WHERE NOT g), 0) AS baseline_energy,
           sum(congestion) FILTER (WHERE NOT g) / NULLIF(count(congestion) FILTER (WHERE NOT g), 0) AS baseline_congestion,
           sum(loss) FILTER (WHERE NOT g) / NULLIF(count(loss) FILTER (WHERE NOT g), 0) AS baseline_loss
    FROM windowed
    GROUP BY location
)
SELECT location, game_lmp, game_energy, game_congestion, game_loss, baseline_lmp, baseline_energy, baseline_congestion, baseline_loss,
       game_lmp - baseline_lmp AS lmp_delta, game_energy - baseline_energy AS energy_delta, game_congestion - baseline_congestion AS congestion_delta, game_loss - baseline_loss AS loss_delta,
       (game_energy - baseline_energy) / NULLIF(game_lmp - baseline_lmp, 0) AS energy_share, (game_congestion - baseline_congestion) / NULLIF(game_lmp - baseline_lmp, 0) AS congestion_share, (game_loss - baseline_loss) / NULLIF(game_lmp - baseline_lmp, 0) AS loss_share
FROM stats
