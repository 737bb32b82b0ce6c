WITH a AS (SELECT * REPLACE (timezone('UTC', data_hora) AS data_hora, timezone('UTC', ingested_at) AS ingested_at) FROM activations)
SELECT mac_hardware, count(*) AS activations, min(data_hora) AS first_seen, max(data_hora) AS last_seen,
       count(DISTINCT cliente_fone) AS distinct_phones, count(*) FILTER (WHERE mac_status = 'ativo') AS active_rows,
       count(*) FILTER (WHERE status_cam = 'ON') AS camera_on,
       count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS with_gps
FROM a WHERE mac_hardware IS NOT NULL GROUP BY 1
