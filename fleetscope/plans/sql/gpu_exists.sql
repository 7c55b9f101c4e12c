-- Whether each distinct requested id has any stored reading.
SELECT r.id, EXISTS (SELECT 1 FROM gpu_metrics g WHERE g.uuid = r.id) AS "exists"
FROM (SELECT DISTINCT id FROM lookup_requests) r
