-- One response envelope per logged lookup: status, count after the cap, ordered readings.
WITH parsed AS (
  SELECT request_id, id, received_at,
    CASE WHEN start_time = '' THEN received_at - INTERVAL 1 HOUR
         WHEN regexp_full_match(start_time, '[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,9})?(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])')
         THEN TRY_CAST(substr(start_time, 1, 19) || '.' || rpad(substr(regexp_extract(start_time, '\.([0-9]{1,9})', 1), 1, 6), 6, '0')
                       || CASE WHEN start_time LIKE '%Z' THEN '+00:00' ELSE right(start_time, 6) END AS TIMESTAMPTZ)
    END AS "start",
    CASE WHEN end_time = '' THEN received_at
         WHEN regexp_full_match(end_time, '[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,9})?(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])')
         THEN TRY_CAST(substr(end_time, 1, 19) || '.' || rpad(substr(regexp_extract(end_time, '\.([0-9]{1,9})', 1), 1, 6), 6, '0')
                       || CASE WHEN end_time LIKE '%Z' THEN '+00:00' ELSE right(end_time, 6) END AS TIMESTAMPTZ)
    END AS "end"
  FROM lookup_requests
), resolved AS (
  SELECT request_id, id, "start", "end",
    CASE WHEN id = '' OR "start" IS NULL OR "end" IS NULL OR "start" > "end" THEN 400 END AS bad
  FROM parsed
), statuses AS (
  SELECT request_id, id, "start", "end",
    CAST(coalesce(bad, CASE WHEN EXISTS (SELECT 1 FROM gpu_metrics g WHERE g.uuid = resolved.id)
                            THEN 200 ELSE 404 END) AS INTEGER) AS status
  FROM resolved
)

, ranked AS (
  SELECT s.request_id,
         row_number() OVER (PARTITION BY s.request_id ORDER BY g.ts, g.hostname, g.gpu_id, g.metric_name) AS rank,
         g.ts AS "timestamp", g.metric_name, g.value, g.hostname, g.gpu_id, g.model_name
  FROM statuses s JOIN gpu_metrics g ON g.uuid = s.id AND g.ts BETWEEN s."start" AND s."end"
  WHERE s.status = 200
), lists AS (
  SELECT request_id, count(*) AS n,
         list({'timestamp': "timestamp", 'metric_name': metric_name, 'value': value, 'hostname': hostname,
               'gpu_id': gpu_id, 'model_name': model_name} ORDER BY rank) AS data
  FROM ranked WHERE rank <= 1000 GROUP BY request_id
)
SELECT s.request_id, s.id, s.status,
       CAST(CASE WHEN s.status = 200 THEN coalesce(l.n, 0) END AS INTEGER) AS count,
       CASE WHEN s.status = 200 AND l.data IS NOT NULL THEN l.data
            ELSE CAST([] AS STRUCT("timestamp" TIMESTAMPTZ, metric_name VARCHAR, value DOUBLE, hostname VARCHAR,
                                   gpu_id VARCHAR, model_name VARCHAR)[]) END AS data
FROM statuses s LEFT JOIN lists l ON l.request_id = s.request_id
