WITH a AS (SELECT * REPLACE (timezone('UTC', data_hora) AS data_hora, timezone('UTC', ingested_at) AS ingested_at) FROM activations),
f AS (SELECT cliente_fone, CAST(min(data_hora) AS DATE) AS d FROM a WHERE cliente_fone IS NOT NULL AND data_hora IS NOT NULL GROUP BY 1),
c AS (SELECT d AS data_only, count(*) AS new_users FROM f GROUP BY 1)
SELECT data_only, new_users, CAST(sum(new_users) OVER (ORDER BY data_only) AS BIGINT) AS cumulative_users FROM c
