-- Readable place name for every priced node id.
SELECT location, CASE WHEN location IS NULL OR location = '' THEN 'Unknown City' ELSE array_to_string(list_transform(regexp_extract_all(regexp_replace(replace(regexp_replace(location, '_\d+_[A-Z0-9]+$', ''), '_', ' '), '^\s+|\s+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') END AS clean_name
FROM (SELECT DISTINCT location FROM price_intervals WHERE location IS NOT NULL)
