WITH a AS (SELECT * REPLACE (timezone('UTC', data_hora) AS data_hora, timezone('UTC', ingested_at) AS ingested_at) FROM activations)
SELECT *, CAST(floor((epoch_us(data_hora) - epoch_us(ingested_at)) / 60000000) AS BIGINT) AS minutes_ahead
FROM a WHERE data_hora > ingested_at
