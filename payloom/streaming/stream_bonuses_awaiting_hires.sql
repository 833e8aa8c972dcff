WITH hires AS (
    SELECT try_cast(regexp_extract(worker_id, '^[ "]*([+-]?[0-9]+)[ "]*$', 1) AS BIGINT) AS id,
           min(received_at) AS hired_at
    FROM worker_raw
    GROUP BY ALL
), bonuses AS (
    SELECT record_id, received_at,
           try_cast(regexp_extract(worker_ref_id, '^[ "]*([+-]?[0-9]+)[ "]*$', 1) AS BIGINT) AS id
    FROM bonus_raw
)
SELECT record_id, id AS worker_ref_id,
       CASE WHEN hired_at <= received_at THEN 'known'
            WHEN hired_at <= received_at + INTERVAL 7 DAY THEN 'waited'
            ELSE 'orphan' END AS status,
       CASE WHEN status <> 'orphan' THEN hired_at END AS hire_received_at
FROM bonuses LEFT JOIN hires USING (id)
WHERE id IS NOT NULL AND id NOT IN (SELECT worker_id FROM worker)
