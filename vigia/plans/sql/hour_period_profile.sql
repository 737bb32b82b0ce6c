WITH a AS (SELECT * REPLACE (timezone('UTC', data_hora) AS data_hora, timezone('UTC', ingested_at) AS ingested_at) FROM activations)
SELECT CAST(hour(data_hora) AS INTEGER) AS hora,
       CASE WHEN hour(data_hora) BETWEEN 6 AND 11 THEN 'Manhã' WHEN hour(data_hora) BETWEEN 12 AND 17 THEN 'Tarde'
            WHEN hour(data_hora) BETWEEN 18 AND 23 THEN 'Noite' ELSE 'Madrugada' END AS periodo_dia,
       count(*) AS activations, count(*) / (SELECT count(*) FROM a) AS share
FROM a GROUP BY 1, 2
