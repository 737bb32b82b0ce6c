WITH a AS (SELECT * REPLACE (timezone('UTC', data_hora) AS data_hora, timezone('UTC', ingested_at) AS ingested_at) FROM activations)
SELECT CAST(dayofweek(data_hora) + 1 AS INTEGER) AS dia_num,
       ['Domingo','Segunda-feira','Terça-feira','Quarta-feira','Quinta-feira','Sexta-feira','Sábado'][dayofweek(data_hora) + 1] AS dia_semana,
       CAST(hour(data_hora) AS INTEGER) AS hora, count(*) AS activations, count(DISTINCT mac_hardware) AS distinct_devices
FROM a WHERE data_hora IS NOT NULL GROUP BY 1, 2, 3
