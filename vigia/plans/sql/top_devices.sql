WITH a AS (SELECT * REPLACE (timezone('UTC', data_hora) AS data_hora, timezone('UTC', ingested_at) AS ingested_at) FROM activations),
c AS (SELECT mac_hardware, count(*) AS activations FROM a WHERE mac_hardware IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY activations DESC, mac_hardware ASC) AS INTEGER) AS rank, mac_hardware, activations,
       activations / (SELECT count(*) FROM a) AS share
FROM c ORDER BY activations DESC, mac_hardware ASC LIMIT 20
