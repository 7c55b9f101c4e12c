-- (hostname, gpu_id, uuid) ranges of slots that reported two or more uuids.
WITH per AS (
  SELECT hostname, gpu_id, uuid, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS readings
  FROM gpu_metrics GROUP BY hostname, gpu_id, uuid
)
SELECT * FROM per
WHERE (hostname, gpu_id) IN (SELECT (hostname, gpu_id) FROM per GROUP BY hostname, gpu_id HAVING count(*) >= 2)
