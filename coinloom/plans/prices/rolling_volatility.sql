WITH closes AS (
    SELECT
        crypto_type,
        timestamp::DATE AS day,
        last(price_usd ORDER BY timestamp, record_id) AS close_usd
    FROM market_records
    WHERE crypto_type IS NOT NULL AND timestamp IS NOT NULL AND is_anomaly IS NOT TRUE
        AND isfinite(price_usd) AND price_usd > 0
    GROUP BY ALL
),
returns AS (
    SELECT today.crypto_type, today.day, ln(today.close_usd / yesterday.close_usd) AS log_return
    FROM closes AS today
    JOIN closes AS yesterday
        ON yesterday.crypto_type = today.crypto_type AND yesterday.day = today.day - 1
)
SELECT
    *,
    (count(*) OVER recent)::INT AS return_count,
    stddev_samp(log_return) OVER recent * sqrt(365) AS volatility
FROM returns
WINDOW recent AS (PARTITION BY crypto_type ORDER BY day RANGE INTERVAL 29 DAY PRECEDING)
