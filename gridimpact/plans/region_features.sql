-- Region outline documents flattened into one row per GeoJSON feature.
WITH docs AS (
    SELECT name, document, CASE WHEN json_valid(document) THEN json_extract_string(document, '$.type') END AS t
    FROM region_shapes
),
feats AS (
    SELECT name, 0 AS feature_no, document AS f FROM docs WHERE t = 'Feature'
    UNION ALL
    SELECT name, i AS feature_no, json_extract(document, '$.features[' || i || ']')::VARCHAR AS f
    FROM (SELECT name, document, unnest(range(CAST(coalesce(json_array_length(document, '$.features'), 0) AS BIGINT))) AS i
          FROM docs WHERE t = 'FeatureCollection')
),
features AS (
    SELECT name, CAST(feature_no AS INTEGER) AS feature_no,
           json_extract_string(f, '$.geometry.type') AS geometry_type,
           CAST(CASE WHEN coalesce(json_type(f, '$.geometry'), 'NULL') = 'NULL' THEN 0
                ELSE len(regexp_extract_all(coalesce(json_extract(f, '$.geometry.coordinates')::VARCHAR, '') || ' ' ||
                         coalesce(json_extract(f, '$.geometry.geometries[*].coordinates')::VARCHAR, ''), '\[\s*[-+]?(\d|\.\d)')) END AS BIGINT) AS n_positions,
           list_sort(list_distinct(list_concat(json_keys(f, '$.properties'), ['name']))) AS property_keys
    FROM feats
    WHERE json_type(f, '$.properties') = 'OBJECT'
)
SELECT * FROM features
