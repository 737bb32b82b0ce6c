WITH a AS (SELECT row_number() OVER () AS rid, * REPLACE (timezone('UTC', data_hora) AS data_hora, timezone('UTC', ingested_at) AS ingested_at),
                  coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180, false) AS usable FROM activations),
f AS (SELECT mac_hardware, data_hora, first(latitude ORDER BY ingested_at DESC, latitude, longitude) AS lat,
             first(longitude ORDER BY ingested_at DESC, latitude, longitude) AS lon
      FROM a WHERE usable AND mac_hardware IS NOT NULL AND data_hora IS NOT NULL GROUP BY ALL),
j AS (SELECT a.*, f.lat, f.lon, f.data_hora AS seen_at FROM a ASOF LEFT JOIN f ON a.mac_hardware = f.mac_hardware AND a.data_hora >= f.data_hora)
SELECT data_hora, cliente_nome, cliente_fone, mac_hardware, mac_status, status_cam, latitude, longitude, imagem_url, ingested_at,
       CASE WHEN usable THEN latitude ELSE lat END AS best_latitude, CASE WHEN usable THEN longitude ELSE lon END AS best_longitude,
       CASE WHEN usable THEN data_hora ELSE seen_at END AS position_time
FROM j
