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
peaks AS (
    SELECT *, max(close_usd) OVER (PARTITION BY crypto_type ORDER BY day) AS peak_usd FROM closes
),
troughs AS (
    SELECT crypto_type, peak_usd, day AS trough_day, close_usd AS trough_usd
    FROM peaks
    QUALIFY row_number() OVER (PARTITION BY crypto_type ORDER BY close_usd / peak_usd, day) = 1
)
SELECT
    crypto_type,
    min(day) FILTER (close_usd = peak_usd) AS peak_day,
    peak_usd, trough_day, trough_usd,
    1 - trough_usd / peak_usd AS drawdown,
    min(day) FILTER (day > trough_day AND close_usd >= peak_usd) AS recovery_day
FROM troughs
JOIN closes USING (crypto_type)
GROUP BY ALL
