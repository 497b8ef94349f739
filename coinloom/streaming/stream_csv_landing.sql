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
named AS (
    SELECT
        nullif(fields[list_position(names, 'crypto_type')], '') AS crypto_type,
        fields[list_position(names, 'price_usd')] AS price
    FROM body
    WHERE is_sound AND NOT header_open AND line_text != header_text
),
means AS (
    SELECT crypto_type, count(*) AS priced_lines, avg(TRY_CAST(price AS DOUBLE)) AS mean
    FROM named
    WHERE regexp_full_match(price, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    GROUP BY crypto_type
)
-- Going through text rounds the shortest decimal that denotes a double, not its binary value.
SELECT
    crypto_type,
    priced_lines,
    coalesce(round(TRY_CAST(mean::VARCHAR AS DECIMAL(38, 18)), 2)::DOUBLE, mean) AS avg_price_usd
FROM means
