WITH candles AS (
    SELECT crypto_type, timestamp::DATE AS day,
        last(price_usd ORDER BY timestamp, record_id) AS close_usd,
        sum(volume_usd / price_usd) FILTER (isfinite(volume_usd) AND volume_usd > 0) AS traded
    FROM (SELECT DISTINCT * FROM market_records)
    WHERE isfinite(price_usd) AND price_usd > 0 AND is_anomaly IS NOT TRUE
        AND crypto_type IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM candles
),
holdings AS (
    SELECT crypto_type, calendar.day,
        arg_max(close_usd, earlier.day) AS start_usd,
        coalesce(
            median(traded) FILTER (earlier.day < date_trunc('month', calendar.day)),
            arg_min(traded, earlier.day)
        ) AS quantity
    FROM calendar
    JOIN candles AS earlier ON earlier.day < calendar.day
    GROUP BY crypto_type, calendar.day
    HAVING quantity IS NOT NULL AND max(earlier.day) >= calendar.day - 30
),
market AS (
    SELECT day, count(*) AS coins,
        ln(sum(quantity * coalesce(close_usd, start_usd)) / sum(quantity * start_usd))
            AS market_return
    FROM holdings
    LEFT JOIN candles USING (crypto_type, day)
    GROUP BY day
),
returns AS (
    SELECT today.crypto_type, today.day, ln(today.close_usd / yesterday.close_usd) AS log_return
    FROM candles AS today
    JOIN candles AS yesterday
        ON yesterday.crypto_type = today.crypto_type AND yesterday.day = today.day - 1
)
SELECT crypto_type, count(market_return) AS return_count,
    if(var_pop(market_return) > 0, regr_slope(log_return, market_return), NULL) AS beta,
    if(var_pop(market_return) > 0, regr_intercept(log_return, market_return), NULL) AS alpha
FROM returns LEFT JOIN market USING (day)
GROUP BY crypto_type
