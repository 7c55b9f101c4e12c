-- The first convertible delivery of every reading key, in poll and list order.
WITH polls AS (
  SELECT poll_id, polled_at,
    from_json(response, '{"messages":[{"delivery_id":"VARCHAR","lease_expires":"VARCHAR","message":{"message_id":"VARCHAR","timestamp":"VARCHAR","metric_name":"VARCHAR","gpu_id":"VARCHAR","device":"VARCHAR","uuid":"VARCHAR","model_name":"VARCHAR","hostname":"VARCHAR","value":"VARCHAR","labels_raw":"VARCHAR"}}]}') AS r
  FROM consume_responses
), deliveries AS (
  SELECT poll_id, polled_at, unnest(r.messages) AS d, generate_subscripts(r.messages, 1) AS position FROM polls
), fields AS (
  SELECT poll_id, CAST(position AS INTEGER) AS position, coalesce(d.message.message_id, '') AS message_id,
    coalesce(d.message."timestamp", '') AS t, coalesce(d.message.value, '') AS v,
    coalesce(d.message.metric_name, '') AS metric_name, coalesce(d.message.gpu_id, '') AS gpu_id,
    coalesce(d.message.device, '') AS device, coalesce(d.message.uuid, '') AS uuid,
    coalesce(d.message.model_name, '') AS model_name, coalesce(d.message.hostname, '') AS hostname,
    coalesce(d.message.labels_raw, '') AS labels_raw
  FROM deliveries
), typed AS (
  SELECT *, CASE WHEN regexp_full_match(t, '[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,9})?(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])')
         THEN TRY_CAST(substr(t, 1, 19) || '.' || rpad(substr(regexp_extract(t, '\.([0-9]{1,9})', 1), 1, 6), 6, '0')
                       || CASE WHEN t LIKE '%Z' THEN '+00:00' ELSE right(t, 6) END AS TIMESTAMPTZ) END AS ts,
    CASE WHEN lower(v) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('inf' AS DOUBLE)
         WHEN lower(v) IN ('-inf', '-infinity') THEN CAST('-inf' AS DOUBLE)
         WHEN lower(v) = 'nan' THEN CAST('nan' AS DOUBLE)
         WHEN regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(v AS DOUBLE)) THEN TRY_CAST(v AS DOUBLE) END AS num
  FROM fields
), classified AS (
  SELECT *, CASE WHEN ts IS NULL THEN 'bad_timestamp' WHEN num IS NULL THEN 'bad_value' END AS reason
  FROM typed
), firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ts, hostname, gpu_id, metric_name ORDER BY poll_id, position) AS rn
    FROM classified WHERE reason IS NULL
  ) WHERE rn = 1
), per_message AS (
  SELECT message_id, count(*) AS deliveries, arg_min(reason, poll_id * 1000000 + position) AS reason,
         min(poll_id) AS first_poll
  FROM classified GROUP BY message_id
)
SELECT ts, hostname, gpu_id, metric_name, num AS value, uuid, message_id, poll_id, position FROM firsts
