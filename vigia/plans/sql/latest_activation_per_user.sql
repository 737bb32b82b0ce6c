WITH a AS (SELECT * REPLACE (timezone('UTC', data_hora) AS data_hora, timezone('UTC', ingested_at) AS ingested_at) FROM activations),
k AS (SELECT *, row_number() OVER (PARTITION BY cliente_fone ORDER BY data_hora DESC NULLS LAST, ingested_at DESC NULLS LAST,
        cliente_nome DESC NULLS LAST, mac_hardware DESC NULLS LAST, mac_status DESC NULLS LAST, status_cam DESC NULLS LAST,
        latitude DESC NULLS LAST, longitude DESC NULLS LAST, imagem_url DESC NULLS LAST) AS rk
      FROM a WHERE cliente_fone IS NOT NULL AND data_hora IS NOT NULL)
SELECT data_hora, cliente_nome, cliente_fone, mac_hardware, mac_status, status_cam, latitude, longitude, imagem_url, ingested_at FROM k WHERE rk = 1
