WITH a AS (SELECT * REPLACE (timezone('UTC', data_hora) AS data_hora, timezone('UTC', ingested_at) AS ingested_at) FROM activations),
c AS (SELECT cliente_fone, count(*) AS activations, count(DISTINCT mac_hardware) AS distinct_devices FROM a WHERE cliente_fone IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY activations DESC, cliente_fone ASC) AS INTEGER) AS rank, cliente_fone, activations, distinct_devices
FROM c ORDER BY activations DESC, cliente_fone ASC LIMIT 20
