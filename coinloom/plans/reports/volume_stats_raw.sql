SELECT
    avg(volume_usd) AS avg_volume,
    min(volume_usd) AS min_volume,
    max(volume_usd) AS max_volume
FROM market_records
