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
    a.crypto_type AS coin_a,
    b.crypto_type AS coin_b,
    count(*)::INT AS shared_days,
    CASE
        WHEN shared_days >= 3
            AND min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
        THEN corr(a.log_return, b.log_return)
    END AS correlation
FROM returns AS a
JOIN returns AS b ON a.day = b.day AND a.crypto_type < b.crypto_type
GROUP BY coin_a, coin_b
