WITH a AS (SELECT * REPLACE (timezone('UTC', data_hora) AS data_hora, timezone('UTC', ingested_at) AS ingested_at) FROM activations),
t AS (SELECT mac_hardware, data_hora, count(*) AS n_rows, count(imagem_url) AS with_photo FROM a
      WHERE mac_hardware IS NOT NULL AND data_hora IS NOT NULL GROUP BY 1, 2),
g AS (SELECT mac_hardware, CAST(epoch(data_hora) - epoch(lag(data_hora) OVER (PARTITION BY mac_hardware ORDER BY data_hora)) AS BIGINT) AS gap_s FROM t)
SELECT mac_hardware, count(*) AS n_times, count(gap_s) AS n_gaps, min(gap_s) AS min_gap_s, max(gap_s) AS max_gap_s,
       avg(gap_s) AS mean_gap_s, CAST(quantile_disc(gap_s, 0.5) AS BIGINT) AS median_gap_s
FROM g GROUP BY 1
