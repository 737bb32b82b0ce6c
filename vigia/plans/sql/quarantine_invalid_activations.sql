WITH a AS (SELECT * REPLACE (timezone('UTC', data_hora) AS data_hora, timezone('UTC', ingested_at) AS ingested_at) FROM activations)
SELECT *, list_filter([CASE WHEN data_hora IS NULL THEN 'null_time' END,
                       CASE WHEN mac_hardware IS NULL THEN 'null_mac' END,
                       CASE WHEN (latitude IS NULL) <> (longitude IS NULL) THEN 'partial_gps' END,
                       CASE WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'out_of_range' END,
                       CASE WHEN data_hora > ingested_at THEN 'future_time' END], lambda x: x IS NOT NULL) AS reasons
FROM a
