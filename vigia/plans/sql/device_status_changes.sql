WITH s AS (SELECT DISTINCT mac_hardware, timezone('UTC', data_hora) AS data_hora, mac_status, status_cam
           FROM activations WHERE mac_hardware IS NOT NULL AND data_hora IS NOT NULL),
p AS (SELECT *, lag(data_hora) OVER w AS previous_time, lag(mac_status) OVER w AS previous_mac_status, lag(status_cam) OVER w AS previous_status_cam
      FROM s WINDOW w AS (PARTITION BY mac_hardware ORDER BY data_hora, mac_status, status_cam))
SELECT * FROM p WHERE previous_time IS NOT NULL
  AND (mac_status IS DISTINCT FROM previous_mac_status OR status_cam IS DISTINCT FROM previous_status_cam)
