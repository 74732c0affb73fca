-- Load summary computed from the raw load files.
WITH lines AS (
    SELECT folder, file_name, line_no, line,
           list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                          lambda f: CASE WHEN regexp_full_match(f, '".*"') THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM feed_lines
    WHERE folder IN ('load_csvs', 'lmp_csvs')
),
headers AS (SELECT folder, file_name, line AS header, fields AS cols FROM lines WHERE line_no = 1),
widths AS (
    SELECT folder, file_name, len(fields) AS width, min(line_no) AS first_line, count(*) AS n
    FROM lines WHERE line_no > 1 GROUP BY folder, file_name, len(fields)
),
per_file AS (
    SELECT w.folder, w.file_name, sum(w.n) AS n_rows,
           min(CASE WHEN w.width > len(h.cols) THEN w.first_line END) AS first_bad_line
    FROM widths w LEFT JOIN headers h ON h.folder = w.folder AND h.file_name = w.file_name
    GROUP BY w.folder, w.file_name
),
files AS (
    SELECT coalesce(h.folder, p.folder) AS folder, coalesce(h.file_name, p.file_name) AS file_name, h.header,
           coalesce(h.cols, []::VARCHAR[]) AS cols, coalesce(p.n_rows, 0) AS n_rows, p.first_bad_line
    FROM headers h FULL JOIN per_file p ON h.folder = p.folder AND h.file_name = p.file_name
),
roles AS (
    SELECT *,
           CASE WHEN list_contains(cols, 'interval_start_local') THEN 'interval_start_local' WHEN list_contains(cols, 'datetime_local') THEN 'datetime_local' WHEN list_contains(cols, 'time') THEN 'time' WHEN list_contains(cols, 'interval_start_utc') THEN 'interval_start_utc' WHEN list_contains(cols, 'datetime') THEN 'datetime' END AS time_column,
           CASE WHEN folder = 'load_csvs' THEN CASE WHEN list_contains(cols, 'load') THEN 'load' WHEN list_contains(cols, 'load_mw') THEN 'load_mw' WHEN list_contains(cols, 'demand') THEN 'demand' WHEN list_contains(cols, 'mw') THEN 'mw' END
                ELSE CASE WHEN list_contains(cols, 'spp') THEN 'spp' WHEN list_contains(cols, 'lmp') THEN 'lmp' WHEN list_contains(cols, 'price') THEN 'price' END END AS value_column,
           CASE WHEN folder = 'load_csvs' THEN CASE WHEN list_contains(cols, 'region') THEN 'region' WHEN list_contains(cols, 'zone') THEN 'zone' END
                ELSE CASE WHEN list_contains(cols, 'location') THEN 'location' WHEN list_contains(cols, 'settlement_point') THEN 'settlement_point' WHEN list_contains(cols, 'pnode_id') THEN 'pnode_id' WHEN list_contains(cols, 'node') THEN 'node' END END AS key_column,
           CASE WHEN list_contains(cols, 'congestion') THEN 'congestion' WHEN list_contains(cols, 'mcc') THEN 'mcc' END AS congestion_column,
           CASE WHEN list_contains(cols, 'loss') THEN 'loss' WHEN list_contains(cols, 'mlc') THEN 'mlc' END AS loss_column
    FROM files
),
layouts AS (
    SELECT *,
           CASE WHEN first_bad_line IS NOT NULL THEN 'extra_fields' WHEN time_column IS NULL THEN 'no_time_column'
                WHEN value_column IS NULL THEN 'no_value_column' ELSE 'ok' END AS status
    FROM roles
),
bound AS (
    SELECT l.file_name, l.line_no, l.fields, y.*
    FROM lines l JOIN layouts y ON y.folder = l.folder AND y.file_name = l.file_name
    WHERE l.folder = 'load_csvs' AND l.line_no > 1 AND y.status = 'ok'
),
normalized AS (
    SELECT file_name, CAST(line_no AS INTEGER) AS line_no, CASE WHEN contains(lower(file_name), 'ercot') OR contains(lower(file_name), 'texas') THEN 'ERCOT' ELSE 'CAISO' END AS market_region,
           CASE WHEN key_column IS NULL THEN CASE WHEN contains(lower(file_name), 'ercot') OR contains(lower(file_name), 'texas') THEN 'ERCOT' ELSE 'CAISO' END || '_SYSTEM_TOTAL' ELSE CASE WHEN coalesce(list_position(cols, key_column), 0) > 0 AND list_position(cols, key_column) <= len(fields) AND fields[list_position(cols, key_column)] NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN fields[list_position(cols, key_column)] END END AS entity_id,
           CASE WHEN regexp_full_match(CASE WHEN coalesce(list_position(cols, time_column), 0) > 0 AND list_position(cols, time_column) <= len(fields) AND fields[list_position(cols, time_column)] NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN fields[list_position(cols, time_column)] END, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})?') THEN timezone('UTC', try_strptime(substr(CASE WHEN coalesce(list_position(cols, time_column), 0) > 0 AND list_position(cols, time_column) <= len(fields) AND fields[list_position(cols, time_column)] NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN fields[list_position(cols, time_column)] END, 1, 10) || ' ' || substr(CASE WHEN coalesce(list_position(cols, time_column), 0) > 0 AND list_position(cols, time_column) <= len(fields) AND fields[list_position(cols, time_column)] NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN fields[list_position(cols, time_column)] END, 12, 8) || CASE WHEN length(CASE WHEN coalesce(list_position(cols, time_column), 0) > 0 AND list_position(cols, time_column) <= len(fields) AND fields[list_position(cols, time_column)] NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN fields[list_position(cols, time_column)] END) <= 20 THEN '+00:00' ELSE substr(CASE WHEN coalesce(list_position(cols, time_column), 0) > 0 AND list_position(cols, time_column) <= len(fields) AND fields[list_position(cols, time_column)] NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN fields[list_position(cols, time_column)] END, 20, 6) END, '%Y-%m-%d %H:%M:%S%z')) END AS ts_utc,
           CASE WHEN isnan(TRY_CAST(CASE WHEN coalesce(list_position(cols, value_column), 0) > 0 AND list_position(cols, value_column) <= len(fields) AND fields[list_position(cols, value_column)] NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN fields[list_position(cols, value_column)] END AS DOUBLE)) THEN NULL ELSE TRY_CAST(CASE WHEN coalesce(list_position(cols, value_column), 0) > 0 AND list_position(cols, value_column) <= len(fields) AND fields[list_position(cols, value_column)] NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN fields[list_position(cols, value_column)] END AS DOUBLE) END AS load_mw
    FROM bound
),
readings AS (SELECT entity_id, market_region, ts_utc AS ts, load_mw FROM normalized WHERE ts_utc IS NOT NULL),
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
)
SELECT * FROM impact
