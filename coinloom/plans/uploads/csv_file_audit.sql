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
known AS (
    SELECT list(column_name) AS known_names FROM (DESCRIBE market_records)
),
contents AS (
    SELECT file_id, list(line_text ORDER BY line_no) AS content FROM landing_lines GROUP BY file_id
),
counts AS (
    SELECT
        file_id,
        count(line_text) AS data_lines,
        count(*) FILTER (line_text = '') AS empty_lines,
        count(*) FILTER (line_text != '' AND NOT is_sound) AS misshapen_lines
    FROM contents
    LEFT JOIN body USING (file_id)
    GROUP BY file_id
)
SELECT
    counts.*,
    len(list_filter(known_names, lambda name: name NOT IN names))::INT AS missing_columns,
    len(list_filter(names, lambda name: name NOT IN known_names))::INT AS unknown_columns,
    nullif(min(file_id) OVER (PARTITION BY content), file_id) AS copy_of
FROM counts
JOIN headers USING (file_id)
JOIN contents USING (file_id), known
