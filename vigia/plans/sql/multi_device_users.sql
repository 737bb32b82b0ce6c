WITH a AS (SELECT * REPLACE (timezone('UTC', data_hora) AS data_hora, timezone('UTC', ingested_at) AS ingested_at) FROM activations),
p AS (SELECT cliente_fone, mac_hardware, count(*) AS n FROM a WHERE mac_hardware IS NOT NULL AND cliente_fone IS NOT NULL GROUP BY 1, 2)
SELECT cliente_fone, list_sort(list(mac_hardware)) AS devices, count(*) AS n_devices, CAST(sum(n) AS BIGINT) AS activations
FROM p GROUP BY 1 HAVING count(*) >= 2
