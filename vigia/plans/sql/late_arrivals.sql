WITH a AS (SELECT * REPLACE (timezone('UTC', data_hora) AS data_hora, timezone('UTC', ingested_at) AS ingested_at) FROM activations)
SELECT *, CAST(floor((epoch_us(ingested_at) - epoch_us(data_hora)) / 60000000) AS BIGINT) AS delay_minutes
FROM a WHERE data_hora IS NOT NULL AND epoch_us(ingested_at) - epoch_us(data_hora) > 86400000000
