WITH a AS (SELECT * REPLACE (timezone('UTC', data_hora) AS data_hora, timezone('UTC', ingested_at) AS ingested_at) FROM activations),
c AS (SELECT CAST(floor(latitude * 100) AS BIGINT) AS lat_cell, CAST(floor(longitude * 100) AS BIGINT) AS lon_cell,
             count(*) AS activations, count(DISTINCT mac_hardware) AS distinct_devices
      FROM a WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180 GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY activations DESC, lat_cell, lon_cell) AS INTEGER) AS rank, lat_cell, lon_cell, activations, distinct_devices
FROM c ORDER BY activations DESC, lat_cell, lon_cell LIMIT 50
