-- One row per reading key of gpu_metrics (rows sharing a key are copies).
SELECT DISTINCT ts, hostname, gpu_id, metric_name, value, device, uuid, model_name, labels_raw, message_id
FROM gpu_metrics
