-- (uuid, hostname) ranges of uuids seen on two or more hosts.
WITH per AS (
  SELECT uuid, hostname, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS readings
  FROM gpu_metrics WHERE uuid <> '' GROUP BY uuid, hostname
)
SELECT * FROM per
WHERE uuid IN (SELECT uuid FROM per GROUP BY uuid HAVING count(*) >= 2)
