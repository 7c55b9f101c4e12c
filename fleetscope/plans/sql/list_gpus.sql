-- The device list: distinct (uuid, hostname, gpu_id, model_name), binary text order.
SELECT DISTINCT uuid AS id, hostname, gpu_id, model_name
FROM gpu_metrics
ORDER BY hostname, gpu_id, id, model_name
