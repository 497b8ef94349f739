WITH readings AS (
    SELECT crypto_type, timestamp, avg(energy_consumption_kw) AS power_kw,
        lead(timestamp) OVER (PARTITION BY crypto_type ORDER BY timestamp) AS next_at
    FROM (SELECT DISTINCT * FROM market_records)
    WHERE crypto_type IS NOT NULL AND timestamp IS NOT NULL AND is_anomaly IS NOT TRUE
        AND isfinite(energy_consumption_kw) AND energy_consumption_kw > 0
    GROUP BY crypto_type, timestamp
),
parts AS (
    SELECT crypto_type, power_kw, timestamp::DATE + shift AS day,
        (
            epoch_us(least(next_at, timestamp + INTERVAL 24 HOURS, (day + 1)::TIMESTAMP))
            - epoch_us(greatest(timestamp, day::TIMESTAMP))
        ) / 3600e6 AS hours
    FROM readings, (VALUES (0), (1)) AS shifts(shift)
    WHERE next_at IS NOT NULL
)
SELECT crypto_type, day, sum(hours) AS covered_hours, sum(hours * power_kw) AS energy_kwh,
    energy_kwh / covered_hours AS avg_power_kw
FROM parts
WHERE hours > 0
GROUP BY crypto_type, day
