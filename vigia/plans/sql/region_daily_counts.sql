WITH a AS (SELECT * REPLACE (timezone('UTC', data_hora) AS data_hora, timezone('UTC', ingested_at) AS ingested_at) FROM activations)
SELECT CAST(data_hora AS DATE) AS data_only,
       CASE WHEN latitude BETWEEN -23.525 AND -23.510 AND longitude BETWEEN -46.205 AND -46.185 THEN 'Cotia - Centro'
            WHEN latitude IS NULL OR longitude IS NULL THEN 'Sem sinal GPS' ELSE 'Região não mapeada' END AS regiao,
       count(*) AS activations, count(DISTINCT mac_hardware) AS distinct_devices, count(imagem_url) AS with_photo
FROM a GROUP BY 1, 2
