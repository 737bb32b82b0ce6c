WITH a AS (SELECT * REPLACE (timezone('UTC', data_hora) AS data_hora, timezone('UTC', ingested_at) AS ingested_at) FROM activations),
t AS (SELECT count(*) AS total,
  count(*) FILTER (WHERE data_hora IS NULL) AS null_time,
  count(*) FILTER (WHERE cliente_fone IS NULL) AS null_phone,
  count(*) FILTER (WHERE mac_hardware IS NULL) AS null_mac,
  count(*) FILTER (WHERE imagem_url IS NULL) AS null_photo,
  count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS no_gps,
  count(*) FILTER (WHERE (latitude IS NULL) <> (longitude IS NULL)) AS partial_gps,
  count(*) FILTER (WHERE abs(latitude) > 90 OR abs(longitude) > 180) AS out_of_range,
  count(*) FILTER (WHERE latitude = 0 OR longitude = 0) AS zero_coordinate,
  count(*) FILTER (WHERE status_cam IS NULL OR status_cam NOT IN ('ON', 'OFF')) AS camera_unknown,
  count(*) FILTER (WHERE cliente_fone IS NULL AND regexp_matches(cliente_nome, '\([0-9]+\)')) AS phone_in_name,
  count(*) FILTER (WHERE data_hora > ingested_at) AS future_time,
  count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(data_hora) > 86400000000) AS late,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM a)) AS exact_duplicate,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT data_hora, cliente_nome, cliente_fone, mac_hardware, mac_status, status_cam, latitude, longitude, imagem_url FROM a)) AS repeat_sighting
  FROM a)
SELECT check_name, CAST(failing AS BIGINT) AS failing, total FROM t
UNPIVOT (failing FOR check_name IN (null_time, null_phone, null_mac, null_photo, no_gps, partial_gps, out_of_range,
  zero_coordinate, camera_unknown, phone_in_name, future_time, late, exact_duplicate, repeat_sighting))
