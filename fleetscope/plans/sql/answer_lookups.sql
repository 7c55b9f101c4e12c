-- Status and capped count of every logged lookup.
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
SELECT request_id, id, status,
  CAST(CASE WHEN status = 200 THEN least(
    (SELECT count(*) FROM gpu_metrics g WHERE g.uuid = statuses.id AND g.ts BETWEEN statuses."start" AND statuses."end"),
    1000) END AS INTEGER) AS count
FROM statuses
