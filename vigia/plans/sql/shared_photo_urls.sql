WITH a AS (SELECT * REPLACE (timezone('UTC', data_hora) AS data_hora, timezone('UTC', ingested_at) AS ingested_at) FROM activations),
c AS (SELECT data_hora, cliente_nome, cliente_fone, mac_hardware, mac_status, status_cam, latitude, longitude, imagem_url, count(*) AS n FROM a WHERE imagem_url IS NOT NULL GROUP BY ALL)
SELECT imagem_url, count(*) AS contents, CAST(sum(n) AS BIGINT) AS rows, count(DISTINCT cliente_fone) AS distinct_phones
FROM c GROUP BY 1 HAVING count(*) >= 2
