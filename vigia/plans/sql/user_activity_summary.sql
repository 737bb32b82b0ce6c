WITH a AS (SELECT * REPLACE (timezone('UTC', data_hora) AS data_hora, timezone('UTC', ingested_at) AS ingested_at) FROM activations)
SELECT cliente_fone, count(*) AS activations, min(data_hora) AS first_seen, max(data_hora) AS last_seen,
       count(DISTINCT mac_hardware) AS distinct_devices, count(imagem_url) AS with_photo,
       count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS with_gps,
       count(DISTINCT cliente_nome) AS distinct_names
FROM a WHERE cliente_fone IS NOT NULL GROUP BY 1
