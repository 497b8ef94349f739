WITH figures AS (
    SELECT 'rows' AS analysis, NULL::VARCHAR AS item, 'row_count' AS metric, count(*)::DOUBLE AS value
    FROM market_records
    UNION ALL
    SELECT 'flags', NULL, 'anomalies', count(*) FILTER (is_anomaly) FROM market_records
    UNION ALL
    SELECT 'flags', NULL, 'normal', count(*) FILTER (NOT is_anomaly) FROM market_records
    UNION ALL
    SELECT 'cost', NULL, 'avg_energy_kw', avg(energy_consumption_kw) FROM market_records
    UNION ALL
    SELECT 'cost', NULL, 'avg_fees_usd', avg(blockchain_fees_usd) FROM market_records
    UNION ALL
    SELECT 'cost', NULL, 'total_fees_usd', sum(blockchain_fees_usd) FROM market_records
    UNION ALL
    SELECT 'volume', NULL, 'avg_volume', avg(volume_usd) FROM market_records
    UNION ALL
    SELECT 'volume', NULL, 'min_volume', min(volume_usd) FROM market_records
    UNION ALL
    SELECT 'volume', NULL, 'max_volume', max(volume_usd) FROM market_records
    UNION ALL
    SELECT 'price', nullif(crypto_type, ''), 'avg_price_usd', avg(price_usd)
    FROM market_records WHERE price_usd IS NOT NULL GROUP BY 2
    UNION ALL
    SELECT 'region', nullif(region, ''), 'record_count', count(*) FROM market_records GROUP BY 2
),
rounded AS (
    -- Going through text rounds the shortest decimal that denotes a double, not its binary value.
    SELECT
        analysis, item, metric,
        coalesce(round(TRY_CAST(value::VARCHAR AS DECIMAL(38, 18)), 2)::DOUBLE, value) AS value
    FROM figures
)
SELECT
    *,
    CASE WHEN analysis IN ('price', 'region') THEN
        row_number() OVER (PARTITION BY analysis ORDER BY value DESC, item NULLS LAST)
    END::INT AS position
FROM rounded
