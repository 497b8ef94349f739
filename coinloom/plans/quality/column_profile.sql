WITH cells AS (
    SELECT column_name, text, TRY_CAST(text AS DOUBLE) AS number
    FROM (SELECT COLUMNS(*)::VARCHAR FROM market_records)
    UNPIVOT (text FOR column_name IN (COLUMNS(*)))
)
SELECT
    column_name,
    (SELECT count(*) FROM market_records) - count(text) AS null_count,
    count(*) FILTER (column_type = 'DOUBLE' AND NOT isfinite(number)) AS non_finite,
    if(column_type = 'DOUBLE', count(DISTINCT number), count(DISTINCT text)) AS distinct_values,
    min(number) FILTER (column_type IN ('DOUBLE', 'INTEGER') AND isfinite(number)) AS min_value,
    max(number) FILTER (column_type IN ('DOUBLE', 'INTEGER') AND isfinite(number)) AS max_value,
    (max(length(text)) FILTER (column_type = 'VARCHAR'))::INT AS max_length
FROM (DESCRIBE market_records)
LEFT JOIN cells USING (column_name)
GROUP BY column_name, column_type
