WITH uploaded AS (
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
        SELECT file_id, line_no, column_name, column_type,
            nullif(fields[list_position(names, column_name)], '') AS text
        FROM body, (DESCRIBE market_records)
        WHERE is_sound AND NOT header_open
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
        WHERE text IS NOT NULL
    )
    SELECT
        TRY_CAST(max(text) FILTER (column_name = 'record_id') AS BIGINT) AS record_id,
        TRY_CAST(max(text) FILTER (column_name = 'timestamp') AS TIMESTAMP) AS timestamp,
        max(text) FILTER (column_name = 'crypto_type') AS crypto_type,
        max(text) FILTER (column_name = 'exchange') AS exchange,
        max(text) FILTER (column_name = 'region') AS region,
        TRY_CAST(max(text) FILTER (column_name = 'price_usd') AS DOUBLE) AS price_usd,
        TRY_CAST(max(text) FILTER (column_name = 'volume_usd') AS DOUBLE) AS volume_usd,
        TRY_CAST(max(text) FILTER (column_name = 'hash_rate_ths') AS DOUBLE) AS hash_rate_ths,
        TRY_CAST(max(text) FILTER (column_name = 'blockchain_fees_usd') AS DOUBLE) AS blockchain_fees_usd,
        TRY_CAST(max(text) FILTER (column_name = 'is_anomaly') AS BOOLEAN) AS is_anomaly,
        TRY_CAST(max(text) FILTER (column_name = 'energy_consumption_kw') AS DOUBLE) AS energy_consumption_kw,
        TRY_CAST(max(text) FILTER (column_name = 'founded_year') AS INT) AS founded_year,
        max(text) FILTER (column_name = 'hq') AS hq,
        TRY_CAST(max(text) FILTER (column_name = 'regulated') AS BOOLEAN) AS regulated,
        file_id, line_no
    FROM judged
    GROUP BY file_id, line_no
    HAVING record_id IS NOT NULL AND bool_and(
        CASE column_type
            WHEN 'INTEGER' THEN is_int
            WHEN 'BIGINT' THEN is_bigint
            WHEN 'DOUBLE' THEN is_double
            WHEN 'TIMESTAMP' THEN is_timestamp
            WHEN 'BOOLEAN' THEN is_boolean
            ELSE true
        END
    )
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY file_id DESC, line_no DESC) = 1
),
offers AS (
    SELECT * EXCLUDE (change_id, changed_at), 'change' AS source, 1 AS precedence
    FROM record_changes
    WHERE op IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY changed_at DESC, change_id DESC) = 1
    UNION ALL BY NAME
    SELECT DISTINCT *, 'table' AS source, 2 AS precedence FROM market_records
    UNION ALL BY NAME
    SELECT * EXCLUDE (delivery_id, received_at), 'feed' AS source, 3 AS precedence
    FROM market_feed
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY received_at, delivery_id) = 1
    UNION ALL BY NAME
    SELECT * EXCLUDE (file_id, line_no), 'upload' AS source, 4 AS precedence FROM uploaded
)
SELECT * EXCLUDE (op, precedence), (count(*) OVER (PARTITION BY record_id))::INT AS source_count
FROM offers
QUALIFY precedence = min(precedence) OVER (PARTITION BY record_id) AND op IS DISTINCT FROM 'delete'
