WITH instants AS (
  SELECT uuid, ts, min(hostname) AS hostname FROM gpu_metrics WHERE uuid <> '' GROUP BY uuid, ts
), steps AS (
  SELECT *, lead(ts) OVER (PARTITION BY uuid ORDER BY ts) AS resumed_at, (SELECT max(ts) FROM gpu_metrics) AS latest
  FROM instants
)
SELECT uuid, ts AS silent_from, resumed_at,
       (epoch_us(coalesce(resumed_at, latest)) - epoch_us(ts)) / 1000000 AS silent_seconds, hostname
FROM steps
WHERE epoch_us(coalesce(resumed_at, latest)) - epoch_us(ts) > 24 * 3600 * 1000000::BIGINT
