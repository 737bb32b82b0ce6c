WITH a AS (SELECT * REPLACE (timezone('UTC', data_hora) AS data_hora, timezone('UTC', ingested_at) AS ingested_at) FROM activations)
SELECT cliente_nome, regexp_replace(regexp_extract(cliente_nome, '\([0-9]+\)\s+[0-9][0-9-]+'), '\s', '', 'g') AS recovered_phone, count(*) AS n_rows
FROM a WHERE cliente_fone IS NULL AND regexp_matches(cliente_nome, '\([0-9]+\)\s+[0-9][0-9-]+') GROUP BY 1
