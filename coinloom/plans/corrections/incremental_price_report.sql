WITH versions AS (
    SELECT record_id, crypto_type, price_usd, op, changed_at, change_id
    FROM record_changes
    WHERE op IN ('upsert', 'delete')
    UNION ALL
    SELECT record_id, crypto_type, price_usd, 'upsert', NULL, NULL FROM market_records
),
batches AS (
    SELECT DISTINCT date_trunc('month', changed_at)::DATE AS batch_month
    FROM versions
    WHERE changed_at IS NOT NULL
),
states AS (
    SELECT *
    FROM batches
    JOIN versions ON changed_at IS NULL OR changed_at < batch_month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (
        PARTITION BY batch_month, record_id ORDER BY changed_at DESC NULLS LAST, change_id DESC
    ) = 1
)
SELECT batch_month, crypto_type, count(*) AS priced_records, avg(price_usd) AS avg_price_usd
FROM states
WHERE op = 'upsert' AND isfinite(price_usd)
GROUP BY ALL
