-- One device's readings of two weeks.
SELECT ts AS "timestamp", metric_name, value, hostname, gpu_id, model_name
FROM gpu_metrics
WHERE uuid = 'GPU-5e1f0c2a-7b3d-4c9e-a1f2-0d6b8e4c3a90'
  AND ts BETWEEN TIMESTAMPTZ '2026-05-04 00:00:00+00' AND TIMESTAMPTZ '2026-05-18 00:00:00+00'
