WITH RECURSIVE placed AS (
  SELECT 0 AS level, floor(latitude * 100)::BIGINT AS lat_cell, floor(longitude * 100)::BIGINT AS lon_cell,
         cliente_fone, row_number() OVER () AS n
  FROM activations WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
  UNION ALL
  SELECT level + 1, lat_cell >> 1, lon_cell >> 1, cliente_fone, n
  FROM (SELECT *, count(DISTINCT cliente_fone) OVER (PARTITION BY lat_cell, lon_cell) AS people FROM placed)
  WHERE people < 10 AND level < 7
)
SELECT level, lat_cell, lon_cell, count(*) AS activations, count(DISTINCT cliente_fone) AS people
FROM placed GROUP BY level, lat_cell, lon_cell HAVING count(DISTINCT cliente_fone) >= 10
