WITH levels AS (
    SELECT DATE '1970-01-01' + CAST(epoch_us(ts) // 86400000000 AS INTEGER) AS day, model_name, metric_name, uuid,
           count(*) AS readings, quantile_disc(value, 0.5) AS level
    FROM gpu_metrics
    WHERE uuid <> '' AND model_name <> '' AND isfinite(value)
    GROUP BY ALL
), peers AS (
    SELECT day, model_name, metric_name, count(*) AS peers, quantile_disc(level, 0.5) AS peer_level
    FROM levels
    GROUP BY ALL
), spreads AS (
    SELECT day, model_name, metric_name, quantile_disc(abs(level - peer_level), 0.5) AS spread
    FROM levels JOIN peers USING (day, model_name, metric_name)
    GROUP BY ALL
)
SELECT day, model_name, metric_name, uuid, readings, level, peers, peer_level, spread,
       CASE WHEN spread <> 0 THEN (level - peer_level) / spread END AS score
FROM levels JOIN peers USING (day, model_name, metric_name) JOIN spreads USING (day, model_name, metric_name)
