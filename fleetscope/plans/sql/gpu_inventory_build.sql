-- The device list table: distinct (uuid, hostname, gpu_id, model_name).
SELECT DISTINCT uuid AS id, hostname, gpu_id, model_name
FROM gpu_metrics
