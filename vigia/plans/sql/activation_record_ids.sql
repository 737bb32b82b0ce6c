WITH a AS (SELECT * REPLACE (timezone('UTC', data_hora) AS data_hora, timezone('UTC', ingested_at) AS ingested_at) FROM activations)
SELECT *, CAST(row_number() OVER (ORDER BY data_hora NULLS FIRST, cliente_nome NULLS FIRST, cliente_fone NULLS FIRST,
  mac_hardware NULLS FIRST, mac_status NULLS FIRST, status_cam NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST,
  imagem_url NULLS FIRST, ingested_at NULLS FIRST) AS INTEGER) AS id_registro
FROM a
