WITH points AS (
    SELECT DISTINCT
        record_id, crypto_type,
        hash_rate_ths AS x,
        energy_consumption_kw AS y,
        timestamp < TIMESTAMP '2025-10-01' AS trains
    FROM market_records
    WHERE crypto_type IS NOT NULL AND timestamp IS NOT NULL AND is_anomaly IS NOT TRUE
        AND isfinite(x) AND x > 0 AND isfinite(y) AND y > 0
),
lines AS (
    SELECT
        crypto_type,
        count(*) AS train_records,
        regr_intercept(y, x) AS intercept_kw,
        regr_slope(y, x) AS kw_per_ths
    FROM points
    WHERE trains
    GROUP BY crypto_type
    HAVING train_records >= 10 AND count(DISTINCT x) >= 2
)
SELECT
    crypto_type, train_records,
    count(*) FILTER (NOT trains) AS test_records,
    intercept_kw, kw_per_ths,
    sqrt(avg((y - intercept_kw - kw_per_ths * x) ** 2) FILTER (NOT trains)) AS test_rmse
FROM lines
JOIN points USING (crypto_type)
GROUP BY ALL
