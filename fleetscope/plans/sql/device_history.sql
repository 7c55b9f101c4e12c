WITH seen AS (
  SELECT uuid, ts, hostname, gpu_id, count(*) AS n FROM gpu_metrics
  WHERE uuid <> '' AND hostname NOT IN ('', 'unknown-host') GROUP BY ALL),
marked AS (
  SELECT *, coalesce(lag(hostname) OVER w = hostname AND lag(gpu_id) OVER w = gpu_id, false) AS stayed
  FROM seen WINDOW w AS (PARTITION BY uuid ORDER BY ts, hostname, gpu_id)),
numbered AS (
  SELECT *, sum(CASE WHEN stayed THEN 0 ELSE 1 END) OVER (PARTITION BY uuid ORDER BY ts, hostname, gpu_id ROWS UNBOUNDED PRECEDING) AS stay
  FROM marked)
SELECT uuid, hostname, gpu_id, min(ts) AS first_ts, max(ts) AS last_ts, sum(n)::BIGINT AS readings
FROM numbered GROUP BY uuid, stay, hostname, gpu_id
