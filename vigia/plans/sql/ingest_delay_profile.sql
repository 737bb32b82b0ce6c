WITH a AS (SELECT * REPLACE (timezone('UTC', data_hora) AS data_hora, timezone('UTC', ingested_at) AS ingested_at) FROM activations),
d AS (SELECT CAST(ingested_at AS DATE) AS ingest_date, epoch_us(ingested_at) - epoch_us(data_hora) AS us FROM a WHERE data_hora IS NOT NULL)
SELECT ingest_date, count(*) AS rows, CAST(floor(min(us) / 1000000) AS BIGINT) AS min_delay_s,
       CAST(floor(max(us) / 1000000) AS BIGINT) AS max_delay_s, avg(us) / 1000000.0 AS mean_delay_s,
       count(*) FILTER (WHERE us > 3600000000) AS over_1h
FROM d GROUP BY 1
