-- One row per delivered message, numbered from 1 within its poll.
WITH polls AS (
  SELECT poll_id, polled_at,
    from_json(response, '{"messages":[{"delivery_id":"VARCHAR","lease_expires":"VARCHAR","message":{"message_id":"VARCHAR","timestamp":"VARCHAR","metric_name":"VARCHAR","gpu_id":"VARCHAR","device":"VARCHAR","uuid":"VARCHAR","model_name":"VARCHAR","hostname":"VARCHAR","value":"VARCHAR","labels_raw":"VARCHAR"}}]}') AS r
  FROM consume_responses
), deliveries AS (
  SELECT poll_id, polled_at, unnest(r.messages) AS d, generate_subscripts(r.messages, 1) AS position FROM polls
)
SELECT poll_id, CAST(position AS INTEGER) AS position, coalesce(d.delivery_id, '') AS delivery_id,
  CASE WHEN regexp_full_match(d.lease_expires, '[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,9})?(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])')
       THEN TRY_CAST(substr(d.lease_expires, 1, 19) || '.' || rpad(substr(regexp_extract(d.lease_expires, '\.([0-9]{1,9})', 1), 1, 6), 6, '0')
                     || CASE WHEN d.lease_expires LIKE '%Z' THEN '+00:00' ELSE right(d.lease_expires, 6) END AS TIMESTAMPTZ)
  END AS lease_expires,
  coalesce(d.message.message_id, '') AS message_id, coalesce(d.message."timestamp", '') AS "timestamp",
  coalesce(d.message.metric_name, '') AS metric_name, coalesce(d.message.gpu_id, '') AS gpu_id,
  coalesce(d.message.device, '') AS device, coalesce(d.message.uuid, '') AS uuid,
  coalesce(d.message.model_name, '') AS model_name, coalesce(d.message.hostname, '') AS hostname,
  coalesce(d.message.value, '') AS value, coalesce(d.message.labels_raw, '') AS labels_raw
FROM deliveries
