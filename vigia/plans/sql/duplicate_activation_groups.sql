WITH a AS (SELECT * REPLACE (timezone('UTC', data_hora) AS data_hora, timezone('UTC', ingested_at) AS ingested_at) FROM activations)
SELECT data_hora, cliente_nome, cliente_fone, mac_hardware, mac_status, status_cam, latitude, longitude, imagem_url, count(*) AS copies, count(DISTINCT ingested_at) AS distinct_ingests,
       min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
FROM a GROUP BY ALL HAVING count(*) >= 2
