WITH power AS (
    SELECT uuid, epoch_us(ts) AS t, max(value) AS watts
    FROM gpu_metrics
    WHERE uuid <> '' AND metric_name IN ('DCGM_FI_DEV_POWER_USAGE', 'power_usage') AND value >= 0 AND isfinite(value)
    GROUP BY ALL
), spans AS (
    SELECT uuid, watts, t, least(coalesce(lead(t) OVER (PARTITION BY uuid ORDER BY t), t + 3600000000), t + 3600000000) AS stop,
           (t // 86400000000 + 1) * 86400000000 AS midnight
    FROM power
), parts AS (
    SELECT uuid, watts, t // 86400000000 AS day, least(stop, midnight) - t AS covered FROM spans
    UNION ALL
    SELECT uuid, watts, midnight // 86400000000, stop - midnight FROM spans WHERE stop > midnight
)
SELECT uuid, DATE '1970-01-01' + CAST(day AS INTEGER) AS day, CAST(sum(covered) AS DOUBLE) / 1e6 AS measured_seconds,
       sum(watts * covered) / 3.6e12 AS kwh
FROM parts
GROUP BY ALL
