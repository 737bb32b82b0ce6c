WITH a AS (SELECT * REPLACE (timezone('UTC', data_hora) AS data_hora, timezone('UTC', ingested_at) AS ingested_at) FROM activations),
p AS (SELECT * FROM a WHERE mac_hardware IS NOT NULL AND data_hora IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY mac_hardware ORDER BY data_hora DESC, ingested_at DESC, latitude ASC, longitude ASC, cliente_fone DESC NULLS LAST) AS rk,
             count(*) OVER (PARTITION BY mac_hardware) AS positioned_rows FROM p)
SELECT mac_hardware, data_hora, latitude, longitude, cliente_fone, positioned_rows FROM k WHERE rk = 1
