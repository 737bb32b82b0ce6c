WITH a AS (SELECT * REPLACE (timezone('UTC', data_hora) AS data_hora, timezone('UTC', ingested_at) AS ingested_at) FROM activations),
p AS (SELECT DISTINCT cliente_fone, CAST(data_hora AS DATE) AS d FROM a WHERE cliente_fone IS NOT NULL AND data_hora IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series((SELECT min(d) FROM p), (SELECT max(d) FROM p), INTERVAL 1 DAY)) AS DATE) AS data_only)
SELECT data_only,
       (SELECT count(DISTINCT cliente_fone) FROM p WHERE p.d = days.data_only) AS daily_users,
       (SELECT count(DISTINCT cliente_fone) FROM p WHERE p.d BETWEEN days.data_only - 6 AND days.data_only) AS active_7d
FROM days
