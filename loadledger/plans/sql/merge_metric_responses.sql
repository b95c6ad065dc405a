SELECT * FROM $response_points
QUALIFY row_number() OVER (PARTITION BY name, metric_name, ts ORDER BY fetched_at DESC, response_id DESC, unit DESC) = 1
