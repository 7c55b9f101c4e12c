-- One device's readings, oldest first, at most 1000.
SELECT ts AS "timestamp", metric_name, value, hostname, gpu_id, model_name
FROM gpu_metrics
WHERE uuid = 'GPU-5e1f0c2a-7b3d-4c9e-a1f2-0d6b8e4c3a90'
ORDER BY ts, hostname, gpu_id, metric_name
LIMIT 1000
