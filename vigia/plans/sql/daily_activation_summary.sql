WITH a AS (SELECT * REPLACE (timezone('UTC', data_hora) AS data_hora, timezone('UTC', ingested_at) AS ingested_at) FROM activations)
SELECT CAST(data_hora AS DATE) AS data_only, count(*) AS activations,
       count(DISTINCT cliente_fone) AS distinct_phones, count(DISTINCT mac_hardware) AS distinct_devices,
       count(imagem_url) AS with_photo,
       count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS with_gps,
       count(*) FILTER (WHERE status_cam = 'ON') AS camera_on
FROM a GROUP BY 1
