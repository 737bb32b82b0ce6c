WITH a AS (SELECT * REPLACE (timezone('UTC', data_hora) AS data_hora, timezone('UTC', ingested_at) AS ingested_at) FROM activations),
r AS (SELECT row_number() OVER () AS rid, * FROM a),
m AS (SELECT r.rid, arg_min(b.box_id, (b.priority, b.box_id)) AS box_id, arg_min(b.regiao, (b.priority, b.box_id)) AS box_regiao
      FROM r JOIN region_boxes b ON r.latitude BETWEEN b.lat_min AND b.lat_max AND r.longitude BETWEEN b.lon_min AND b.lon_max
      GROUP BY r.rid),
l AS (SELECT r.* EXCLUDE (rid), CASE WHEN r.latitude IS NULL OR r.longitude IS NULL THEN NULL ELSE CAST(m.box_id AS INTEGER) END AS box_id,
             CASE WHEN r.latitude IS NULL OR r.longitude IS NULL THEN 'Sem sinal GPS' ELSE coalesce(m.box_regiao, 'Região não mapeada') END AS regiao
      FROM r LEFT JOIN m ON r.rid = m.rid),
c AS (SELECT cliente_fone, regiao, count(*) AS n FROM l WHERE cliente_fone IS NOT NULL AND regiao <> 'Sem sinal GPS' GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY cliente_fone ORDER BY n DESC, regiao ASC) AS rk,
             sum(n) OVER (PARTITION BY cliente_fone) AS positioned_rows FROM c)
SELECT cliente_fone, regiao AS home_region, n AS home_rows, CAST(positioned_rows AS BIGINT) AS positioned_rows FROM k WHERE rk = 1
