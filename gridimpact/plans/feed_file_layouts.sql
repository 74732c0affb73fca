-- Every raw feed file: header, bound role columns, status and data-line count.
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
)
SELECT folder, file_name, header, time_column, value_column, key_column, status, CAST(n_rows AS BIGINT) AS n_rows FROM layouts
