WITH a AS (SELECT * REPLACE (timezone('UTC', data_hora) AS data_hora, timezone('UTC', ingested_at) AS ingested_at) FROM activations),
e AS (SELECT CAST(row_number() OVER (ORDER BY data_hora NULLS FIRST, cliente_nome NULLS FIRST, cliente_fone NULLS FIRST,
  mac_hardware NULLS FIRST, mac_status NULLS FIRST, status_cam NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST,
  imagem_url NULLS FIRST, ingested_at NULLS FIRST) AS INTEGER) AS id_registro,
  CAST(dense_rank() OVER (ORDER BY cliente_fone NULLS FIRST) AS INTEGER) AS id_usuario,
  data_hora, CAST(data_hora AS DATE) AS data_only, CAST(hour(data_hora) AS INTEGER) AS hora,
  cliente_nome, cliente_fone, mac_hardware, mac_status, status_cam,
  CASE WHEN hour(data_hora) BETWEEN 6 AND 11 THEN 'Manhã' WHEN hour(data_hora) BETWEEN 12 AND 17 THEN 'Tarde'
       WHEN hour(data_hora) BETWEEN 18 AND 23 THEN 'Noite' ELSE 'Madrugada' END AS periodo_dia,
  ['Domingo','Segunda-feira','Terça-feira','Quarta-feira','Quinta-feira','Sexta-feira','Sábado'][dayofweek(data_hora) + 1] AS dia_semana,
  CASE WHEN dayofweek(data_hora) IN (0, 6) THEN 'Sim' ELSE 'Não' END AS fim_de_semana,
  round((epoch(TIMESTAMP '2025-01-01 00:00:00') - floor(epoch(data_hora))) / 60.0, 0) + 0.0 AS minutos_atras,
  latitude, longitude,
  CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN 'Sim' ELSE 'Não' END AS gps_valido,
  CASE WHEN latitude BETWEEN -23.525 AND -23.510 AND longitude BETWEEN -46.205 AND -46.185 THEN 'Cotia - Centro'
       WHEN latitude IS NULL OR longitude IS NULL THEN 'Sem sinal GPS' ELSE 'Região não mapeada' END AS regiao,
  'https://www.google.com/maps?q=' || CAST(latitude AS VARCHAR) || ',' || CAST(longitude AS VARCHAR) AS link_maps,
  CASE WHEN status_cam = 'ON' THEN 'Câmera ativa' ELSE 'Câmera desligada' END AS status_cam_descricao,
  CASE WHEN mac_status = 'ativo' THEN 'Sim' ELSE 'Não' END AS dispositivo_ativo,
  imagem_url, ingested_at
FROM a)
SELECT * FROM e
