-- Exact distinct (gpu_id, metric_name) series and readings per host and UTC day.
SELECT hostname, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
       count(DISTINCT (gpu_id, metric_name)) AS series, count(*) AS readings
FROM gpu_metrics GROUP BY hostname, CAST(ts AT TIME ZONE 'UTC' AS DATE)
