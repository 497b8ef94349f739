WITH markets AS (
    SELECT
        exchange, crypto_type,
        count(*) AS judged,
        count(*) FILTER (is_anomaly) AS anomalies,
        anomalies / judged AS anomaly_rate,
        CASE WHEN anomalies = 0 THEN 0 ELSE
            (anomalies + 1.96 ** 2 / 2 - 1.96 * sqrt(anomalies * (1 - anomaly_rate) + 1.96 ** 2 / 4))
            / (judged + 1.96 ** 2)
        END AS lower_bound
    FROM market_records
    WHERE is_anomaly IS NOT NULL
    GROUP BY exchange, crypto_type
)
SELECT *, rank() OVER (ORDER BY lower_bound DESC) AS risk_rank
FROM markets
