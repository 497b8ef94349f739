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
calendar AS (
    SELECT crypto_type, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM closes
    GROUP BY crypto_type
),
series AS (
    SELECT calendar.*, close_usd, closes.day != calendar.day AS carried
    FROM calendar
    ASOF JOIN closes ON closes.crypto_type = calendar.crypto_type AND closes.day <= calendar.day
)
SELECT
    *,
    if(row_number() OVER coin >= 7, avg(close_usd) OVER (coin ROWS 6 PRECEDING), NULL) AS sma_7,
    if(row_number() OVER coin >= 30, avg(close_usd) OVER (coin ROWS 29 PRECEDING), NULL) AS sma_30,
    list_reduce(list(close_usd) OVER coin, lambda ema, price: 2 / 21 * price + 19 / 21 * ema) AS ema_20
FROM series
WINDOW coin AS (PARTITION BY crypto_type ORDER BY day)
