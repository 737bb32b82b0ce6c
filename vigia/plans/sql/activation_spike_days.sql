WITH a AS (SELECT * REPLACE (timezone('UTC', data_hora) AS data_hora, timezone('UTC', ingested_at) AS ingested_at) FROM activations),
d AS (SELECT mac_hardware, CAST(data_hora AS DATE) AS data_only, count(*) AS day_rows FROM a
      WHERE mac_hardware IS NOT NULL AND data_hora IS NOT NULL GROUP BY 1, 2),
s AS (SELECT *, avg(day_rows) OVER w AS mean_rows, stddev_pop(day_rows) OVER w AS stddev_rows, count(*) OVER w AS n
      FROM d WINDOW w AS (PARTITION BY mac_hardware))
SELECT mac_hardware, data_only, day_rows, mean_rows, stddev_rows FROM s WHERE n >= 7 AND day_rows > mean_rows + 3 * stddev_rows
