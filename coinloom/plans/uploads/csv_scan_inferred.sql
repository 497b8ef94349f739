WITH split AS (
    SELECT
        *,
        (length(line_text) - length(replace(line_text, '"', ''))) % 2 = 1 AS is_open,
        list_transform(
            regexp_extract_all(line_text || if(is_open, '",', ','), '((?:"[^"]*"|[^,"])*),', 1),
            lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        ) AS fields,
        line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header
    FROM landing_lines
),
headers AS (
    SELECT file_id, line_text AS header_text, fields AS names, is_open AS header_open
    FROM split
    WHERE is_header
),
body AS (
    SELECT *, line_text != '' AND NOT is_open AND len(fields) = len(names) AS is_sound
    FROM split
    JOIN headers USING (file_id)
    WHERE NOT is_header
),
cells AS (
    SELECT file_id, unnest(fields) AS text, generate_subscripts(fields, 1) AS position
    FROM body
    WHERE is_sound
),
judged AS (
    SELECT
        *,
        regexp_full_match(text, '[+-]?[0-9]+') AND TRY_CAST(text AS INT) IS NOT NULL AS is_int,
        regexp_full_match(text, '[+-]?[0-9]+') AND TRY_CAST(text AS BIGINT) IS NOT NULL AS is_bigint,
        regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS is_double,
        regexp_full_match(text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            AND text NOT LIKE '0000%' AND TRY_CAST(text AS TIMESTAMP) IS NOT NULL AS is_timestamp,
        lower(text) IN ('true', 'false') AS is_boolean
    FROM cells
    WHERE text != ''
),
layouts AS (
    SELECT file_id, unnest(names) AS column_name, generate_subscripts(names, 1) AS position
    FROM headers
    WHERE header_text != '' AND NOT header_open
)
SELECT
    file_id, position::INT AS position, column_name,
    count(text) AS filled,
    CASE
        WHEN bool_and(is_int) THEN 'int'
        WHEN bool_and(is_bigint) THEN 'bigint'
        WHEN bool_and(is_double) THEN 'double'
        WHEN bool_and(is_timestamp) THEN 'timestamp'
        WHEN bool_and(is_boolean) THEN 'boolean'
        ELSE 'string'
    END AS inferred_type
FROM layouts
LEFT JOIN judged USING (file_id, position)
GROUP BY ALL
