-- Exact distinct uuids and readings per (model_name, metric_name).
SELECT model_name, metric_name, count(DISTINCT uuid) AS gpus, count(*) AS readings
FROM gpu_metrics GROUP BY model_name, metric_name
