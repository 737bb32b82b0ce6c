WITH a AS (SELECT * REPLACE (timezone('UTC', data_hora) AS data_hora, timezone('UTC', ingested_at) AS ingested_at) FROM activations),
t AS (SELECT mac_hardware, data_hora, count(*) AS n_rows, count(imagem_url) AS with_photo FROM a
      WHERE mac_hardware IS NOT NULL AND data_hora IS NOT NULL GROUP BY 1, 2),
g AS (SELECT *, CASE WHEN lag(data_hora) OVER w IS NULL OR epoch(data_hora) - epoch(lag(data_hora) OVER w) > 600 THEN 1 ELSE 0 END AS s
      FROM t WINDOW w AS (PARTITION BY mac_hardware ORDER BY data_hora)),
n AS (SELECT *, sum(s) OVER (PARTITION BY mac_hardware ORDER BY data_hora) AS inc FROM g)
SELECT mac_hardware, min(data_hora) AS incident_start, max(data_hora) AS incident_end, count(*) AS n_times,
       CAST(sum(n_rows) AS BIGINT) AS n_rows, CAST(sum(with_photo) AS BIGINT) AS with_photo
FROM n GROUP BY mac_hardware, inc
