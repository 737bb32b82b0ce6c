WITH a AS (SELECT * REPLACE (timezone('UTC', data_hora) AS data_hora, timezone('UTC', ingested_at) AS ingested_at) FROM activations),
p AS (SELECT DISTINCT mac_hardware, data_hora, latitude, longitude FROM a
      WHERE mac_hardware IS NOT NULL AND data_hora IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
        AND abs(latitude) <= 90 AND abs(longitude) <= 180),
q AS (SELECT *, lag(data_hora) OVER w AS pt, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon
      FROM p WINDOW w AS (PARTITION BY mac_hardware ORDER BY data_hora, latitude, longitude)),
k AS (SELECT *, 2 * 6371.0088 * asin(sqrt(least(1.0, greatest(0.0,
        pow(sin(radians(latitude - plat) / 2), 2) + cos(radians(plat)) * cos(radians(latitude)) * pow(sin(radians(longitude - plon) / 2), 2))))) AS km
      FROM q)
SELECT mac_hardware, CAST(data_hora AS DATE) AS data_only, count(*) AS n_points,
       coalesce(sum(km) FILTER (WHERE CAST(pt AS DATE) = CAST(data_hora AS DATE)), 0.0) AS km
FROM k GROUP BY 1, 2
