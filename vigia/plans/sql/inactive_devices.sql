WITH a AS (SELECT * REPLACE (timezone('UTC', data_hora) AS data_hora, timezone('UTC', ingested_at) AS ingested_at) FROM activations),
d AS (SELECT mac_hardware, max(data_hora) AS last_seen, count(*) AS activations FROM a WHERE mac_hardware IS NOT NULL GROUP BY 1)
SELECT mac_hardware, last_seen,
       CAST(floor((epoch_us(TIMESTAMP '2024-10-01 00:00:00') - epoch_us(last_seen)) / 86400000000) AS INTEGER) AS days_silent, activations
FROM d WHERE last_seen < TIMESTAMP '2024-10-01 00:00:00' - INTERVAL 30 DAY
