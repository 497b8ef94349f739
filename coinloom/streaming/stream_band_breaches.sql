WITH bands AS (
    SELECT
        crypto_type,
        round(base_price_usd + offset_low_usd, 2) AS low,
        round(base_price_usd + offset_high_usd, 2) AS high
    FROM price_bands
)
SELECT
    delivery_id, record_id, crypto_type, price_usd,
    if(price_usd < low, 'below', 'above') AS side,
    if(price_usd < low, low, high) AS bound_usd,
    exchanges.regulated
FROM market_feed
JOIN bands USING (crypto_type)
LEFT JOIN exchanges USING (exchange)
WHERE isfinite(price_usd) AND price_usd NOT BETWEEN low AND high
