WITH delivered AS (
    SELECT record_id, try_cast(regexp_extract(worker_id, '^[ "]*([+-]?[0-9]+)[ "]*$', 1) AS BIGINT) AS id
    FROM worker_raw
)
SELECT id AS worker_id, id IN (SELECT worker_id FROM worker) AS is_stored, count(*) AS raw_records,
       min(record_id) AS first_record_id, max(record_id) AS last_record_id
FROM delivered
WHERE id IS NOT NULL
GROUP BY id
HAVING count(*) > 1 OR id IN (SELECT worker_id FROM worker)
