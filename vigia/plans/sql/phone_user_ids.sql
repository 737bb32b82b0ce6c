WITH a AS (SELECT * REPLACE (timezone('UTC', data_hora) AS data_hora, timezone('UTC', ingested_at) AS ingested_at) FROM activations)
SELECT cliente_fone, CAST(row_number() OVER (ORDER BY cliente_fone NULLS FIRST) AS INTEGER) AS id_usuario, n_rows
FROM (SELECT cliente_fone, count(*) AS n_rows FROM a GROUP BY 1)
