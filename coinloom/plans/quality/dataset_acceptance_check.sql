WITH kinds AS (
    SELECT if(column_type = 'BIGINT', 'INTEGER', column_type) AS kind FROM (DESCRIBE market_records)
),
observations (criterion, observed, at_least) AS (
    SELECT 'rows', count(*), 100000 FROM market_records
    UNION ALL
    SELECT 'columns', count(*), 6 FROM kinds
    UNION ALL
    SELECT 'types', count(DISTINCT kind), 3 FROM kinds
    UNION ALL
    SELECT 'categorical', count(*), 1 FROM kinds WHERE kind = 'VARCHAR'
    UNION ALL
    SELECT 'unique_ids', count(*) - count(DISTINCT record_id), NULL FROM market_records
    UNION ALL
    SELECT 'period', count(*), NULL FROM market_records WHERE year(timestamp) IS DISTINCT FROM 2025
    UNION ALL
    SELECT 'complete', (SELECT count(*) FROM market_records) - count(*), NULL
    FROM market_records
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT criterion, observed, coalesce(observed >= at_least, observed = 0) AS passed
FROM observations
