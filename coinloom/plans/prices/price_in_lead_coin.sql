WITH priced AS (
    SELECT DISTINCT record_id, crypto_type, timestamp, price_usd
    FROM market_records
    WHERE crypto_type IS NOT NULL AND timestamp IS NOT NULL
        AND isfinite(price_usd) AND price_usd > 0
),
leader AS (
    SELECT crypto_type AS lead_coin FROM priced GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
),
ticks AS (
    SELECT timestamp, max(record_id) AS record_id, arg_max(price_usd, record_id) AS price_usd
    FROM priced
    JOIN leader ON crypto_type = lead_coin
    GROUP BY timestamp
),
matched AS (
    SELECT own.*, if(own.timestamp <= tick.timestamp + INTERVAL 24 HOUR, tick, NULL) AS latest
    FROM (FROM priced JOIN leader ON crypto_type != lead_coin) AS own
    ASOF LEFT JOIN ticks AS tick ON own.timestamp >= tick.timestamp
)
SELECT
    record_id, crypto_type, lead_coin,
    latest.record_id AS lead_record_id,
    price_usd / latest.price_usd AS price_in_lead
FROM matched
