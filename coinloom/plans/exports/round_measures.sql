-- Going through text rounds the shortest decimal that denotes a double, not its binary value.
SELECT
    record_id,
    coalesce(
        round(TRY_CAST(COLUMNS('_usd$')::VARCHAR AS DECIMAL(38, 20)), 2)::VARCHAR::DOUBLE,
        COLUMNS('_usd$')
    ),
    coalesce(
        round(TRY_CAST(COLUMNS('_(ths|kw)$')::VARCHAR AS DECIMAL(38, 20)), 1)::VARCHAR::DOUBLE,
        COLUMNS('_(ths|kw)$')
    )
FROM market_records
