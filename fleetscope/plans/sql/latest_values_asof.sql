SELECT r.request_id, m.metric_name, m.ts AS "timestamp", m.value, m.hostname, m.gpu_id, m.model_name,
       (epoch_us(r.received_at) - epoch_us(m.ts)) / 1e6 AS age_seconds
FROM lookup_requests r JOIN gpu_metrics m ON m.uuid = r.id AND r.id <> '' AND m.ts <= r.received_at
QUALIFY row_number() OVER (PARTITION BY r.request_id, m.metric_name ORDER BY m.ts DESC, m.hostname, m.gpu_id) = 1
