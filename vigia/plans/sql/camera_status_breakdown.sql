WITH a AS (SELECT * REPLACE (timezone('UTC', data_hora) AS data_hora, timezone('UTC', ingested_at) AS ingested_at) FROM activations)
SELECT status_cam, CASE WHEN status_cam = 'ON' THEN 'Câmera ativa' ELSE 'Câmera desligada' END AS status_cam_descricao,
       count(*) AS activations, count(DISTINCT mac_hardware) AS distinct_devices
FROM a GROUP BY 1, 2
