-- Extra dollars for energy during each game and market, split into load and price.
WITH readings AS (
    SELECT *, coalesce(spp_, lmp_) AS price, CASE WHEN spp_ IS NULL THEN congestion_ END AS congestion, CASE WHEN spp_ IS NULL THEN loss_ END AS loss
    FROM (
        SELECT location, CASE WHEN regexp_full_match(interval_start_local, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})?') THEN timezone('UTC', try_strptime(substr(interval_start_local, 1, 10) || ' ' || substr(interval_start_local, 12, 8) || CASE WHEN length(interval_start_local) <= 20 THEN '+00:00' ELSE substr(interval_start_local, 20, 6) END, '%Y-%m-%d %H:%M:%S%z')) END AS ts,
               CASE WHEN contains(lower(source_file), 'ercot') OR contains(lower(source_file), 'texas') THEN 'ERCOT' ELSE 'CAISO' END AS market_region,
               CASE WHEN NOT isnan(spp) THEN spp END AS spp_, CASE WHEN NOT isnan(lmp) THEN lmp END AS lmp_, CASE WHEN NOT isnan(congestion) THEN congestion END AS congestion_, CASE WHEN NOT isnan(loss) THEN loss END AS loss_
        FROM season_prices
    )
),
loads AS (
    SELECT CASE WHEN regexp_full_match(interval_start_local, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})?') THEN timezone('UTC', try_strptime(substr(interval_start_local, 1, 10) || ' ' || substr(interval_start_local, 12, 8) || CASE WHEN length(interval_start_local) <= 20 THEN '+00:00' ELSE substr(interval_start_local, 20, 6) END, '%Y-%m-%d %H:%M:%S%z')) END AS ts, CASE WHEN contains(lower(source_file), 'ercot') OR contains(lower(source_file), 'texas') THEN 'ERCOT' ELSE 'CAISO' END AS market_region, zone, CASE WHEN NOT isnan(load) THEN load END AS load_mw
    FROM season_loads
),
events AS (
    SELECT event_id, epoch_us(starts_at) AS s, epoch_us(ends_at) AS e FROM study_events
    WHERE ends_at >= starts_at AND epoch_us(ends_at) - epoch_us(starts_at) < 86400000000
),
instants AS (
    SELECT market_region, ts, load_mw, price, load_mw * price AS cost
    FROM (SELECT market_region, ts, avg(load_mw) AS load_mw FROM loads WHERE zone IS NULL GROUP BY ALL)
    JOIN (SELECT market_region, ts, avg(price) AS price FROM readings GROUP BY ALL) USING (market_region, ts)
    WHERE load_mw * price IS NOT NULL
),
means AS (
    SELECT event_id, market_region, any_value(e - s) / 3.6e9 AS hours,
           avg(cost) FILTER (WHERE game) AS game_cost_rate, avg(cost) FILTER (WHERE NOT game) AS baseline_cost_rate,
           avg(load_mw) FILTER (WHERE game) - avg(load_mw) FILTER (WHERE NOT game) AS load_shift, avg(price) FILTER (WHERE NOT game) AS usual_price
    FROM (SELECT *, epoch_us(ts) BETWEEN s AND e AS game FROM instants JOIN events ON ((epoch_us(ts) - s) % 86400000000 + 86400000000) % 86400000000 <= e - s) GROUP BY event_id, market_region
)
SELECT event_id, market_region, game_cost_rate, baseline_cost_rate, (game_cost_rate - baseline_cost_rate) * hours AS extra_cost, load_shift * usual_price * hours AS load_part,
       (game_cost_rate - baseline_cost_rate) * hours - load_shift * usual_price * hours AS price_part
FROM means
