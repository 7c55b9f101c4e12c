-- Per message delivered more than once: deliveries, first and last poll time, largest gap.
WITH polls AS (
  SELECT poll_id, polled_at,
    from_json(response, '{"messages":[{"delivery_id":"VARCHAR","lease_expires":"VARCHAR","message":{"message_id":"VARCHAR","timestamp":"VARCHAR","metric_name":"VARCHAR","gpu_id":"VARCHAR","device":"VARCHAR","uuid":"VARCHAR","model_name":"VARCHAR","hostname":"VARCHAR","value":"VARCHAR","labels_raw":"VARCHAR"}}]}') AS r
  FROM consume_responses
), deliveries AS (
  SELECT poll_id, polled_at, unnest(r.messages) AS d, generate_subscripts(r.messages, 1) AS position FROM polls
)
, ordered AS (
  SELECT coalesce(d.message.message_id, '') AS message_id, polled_at, poll_id, position,
    epoch_us(polled_at) - lag(epoch_us(polled_at)) OVER (
      PARTITION BY coalesce(d.message.message_id, '') ORDER BY poll_id, position) AS gap_us
  FROM deliveries
)
SELECT message_id, CAST(count(*) AS INTEGER) AS deliveries,
       arg_min(polled_at, (poll_id, position)) AS first_polled,
       arg_max(polled_at, (poll_id, position)) AS last_polled,
       max(gap_us) / 1e6 AS max_gap_seconds
FROM ordered GROUP BY message_id HAVING count(*) > 1
