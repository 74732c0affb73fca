-- Runs of successive prices of 200 $/MWh or more per node, each at most 15 minutes after the one before.
WITH readings AS (
    SELECT *, coalesce(spp_, lmp_) AS price, CASE WHEN spp_ IS NULL THEN congestion_ END AS congestion, CASE WHEN spp_ IS NULL THEN loss_ END AS loss
    FROM (
        SELECT location, CASE WHEN regexp_full_match(interval_start_local, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})?') THEN timezone('UTC', try_strptime(substr(interval_start_local, 1, 10) || ' ' || substr(interval_start_local, 12, 8) || CASE WHEN length(interval_start_local) <= 20 THEN '+00:00' ELSE substr(interval_start_local, 20, 6) END, '%Y-%m-%d %H:%M:%S%z')) END AS ts,
               CASE WHEN contains(lower(source_file), 'ercot') OR contains(lower(source_file), 'texas') THEN 'ERCOT' ELSE 'CAISO' END AS market_region,
               CASE WHEN NOT isnan(spp) THEN spp END AS spp_, CASE WHEN NOT isnan(lmp) THEN lmp END AS lmp_, CASE WHEN NOT isnan(congestion) THEN congestion END AS congestion_, CASE WHEN NOT isnan(loss) THEN loss END AS loss_
        FROM season_prices
    )
),
instants AS (
    SELECT location, ts, max(price) AS price FROM readings
    WHERE location IS NOT NULL AND ts IS NOT NULL AND price IS NOT NULL GROUP BY location, ts
),
marked AS (
    SELECT *, coalesce(lag(price) OVER w >= 200 AND ts - lag(ts) OVER w <= INTERVAL 15 MINUTE, false) AS follows
    FROM instants WINDOW w AS (PARTITION BY location ORDER BY ts)
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE NOT follows) OVER (PARTITION BY location ORDER BY ts) AS run,
           EXISTS (SELECT 1 FROM study_events WHERE epoch_us(ts) BETWEEN epoch_us(starts_at) AND epoch_us(ends_at)) AS in_event
    FROM marked WHERE price >= 200
)
SELECT location, min(ts) AS started_at, max(ts) AS last_at, count(*) AS n_intervals, max(price) AS peak_price, bool_or(in_event) AS during_event
FROM numbered GROUP BY location, run
