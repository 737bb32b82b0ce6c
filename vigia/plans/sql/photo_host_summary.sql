WITH a AS (SELECT * REPLACE (timezone('UTC', data_hora) AS data_hora, timezone('UTC', ingested_at) AS ingested_at) FROM activations)
SELECT CASE WHEN contains(imagem_url, '://') THEN lower(regexp_extract(imagem_url, '://([^/?#]*)', 1)) END AS host,
       count(*) AS rows, count(DISTINCT imagem_url) AS distinct_urls
FROM a WHERE imagem_url IS NOT NULL GROUP BY 1
