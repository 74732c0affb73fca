-- State, coordinates and city of every priced node.
WITH impact AS (SELECT DISTINCT location FROM price_intervals WHERE location IS NOT NULL),
geo AS (
    SELECT i.*,
           coalesce(r.us_state, p.us_state) AS us_state,
           coalesce(r.latitude, p.latitude) AS latitude,
           coalesce(r.longitude, p.longitude) AS longitude,
           coalesce(p.city, CASE WHEN i.location IS NULL OR i.location = '' THEN 'Unknown City' ELSE array_to_string(list_transform(regexp_extract_all(regexp_replace(replace(regexp_replace(i.location, '_\d+_[A-Z0-9]+$', ''), '_', ' '), '^\s+|\s+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') END) AS city
    FROM impact i
    LEFT JOIN node_registry r ON r.node_id = i.location
    LEFT JOIN node_places p ON p.location = i.location
)
SELECT * FROM geo
