WITH a AS (SELECT * REPLACE (timezone('UTC', data_hora) AS data_hora, timezone('UTC', ingested_at) AS ingested_at) FROM activations),
w AS (SELECT DISTINCT cliente_fone, CAST(date_trunc('week', data_hora) AS DATE) AS wk FROM a WHERE cliente_fone IS NOT NULL AND data_hora IS NOT NULL),
c AS (SELECT cliente_fone, min(wk) AS cohort_week FROM w GROUP BY 1),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_week, CAST((w.wk - c.cohort_week) / 7 AS INTEGER) AS week_offset, s.cohort_size, count(*) AS active_users
FROM w JOIN c USING (cliente_fone) JOIN s USING (cohort_week) GROUP BY 1, 2, 3
