WITH a AS (SELECT * REPLACE (timezone('UTC', data_hora) AS data_hora, timezone('UTC', ingested_at) AS ingested_at) FROM activations),
p AS (SELECT DISTINCT cliente_fone, cliente_nome FROM a WHERE cliente_fone IS NOT NULL)
SELECT cliente_fone, list_sort(list(cliente_nome)) AS names, count(*) AS n_names,
       count(DISTINCT trim(regexp_replace(lower(nfc_normalize(cliente_nome)), '[\s\pZ\x{85}\x{1c}-\x{1f}]+', ' ', 'g'))) AS n_normalized
FROM p GROUP BY 1 HAVING count(*) >= 2
