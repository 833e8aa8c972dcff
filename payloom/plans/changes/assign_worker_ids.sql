WITH in_use AS (
    SELECT worker_id FROM worker
    UNION ALL
    SELECT try_cast(regexp_extract(worker_id, '^[ "]*([+-]?[0-9]+)[ "]*$', 1) AS BIGINT) FROM worker_raw
), keyless AS (
    SELECT record_id, trim(first_name, ' "') AS first_name, trim(last_name, ' "') AS last_name,
           try_cast(regexp_extract(salary, '^[ "]*([+-]?[0-9]+)[ "]*$', 1) AS BIGINT) AS salary,
           trim(joining_date, ' "') AS joining_date, trim(department, ' "') AS department
    FROM worker_raw
    WHERE coalesce(worker_id, '') = ''
), hires AS (
    SELECT *, row_number() OVER (ORDER BY record_id) AS place FROM keyless WHERE COLUMNS(*) IS NOT NULL
), gaps AS (
    SELECT worker_id AS last_used,
           coalesce(lead(worker_id) OVER (ORDER BY worker_id), 9223372036854775808) - worker_id - 1 AS free
    FROM in_use
    WHERE worker_id IS NOT NULL
)
SELECT record_id,
       (SELECT coalesce(max(last_used), 0) FROM gaps WHERE free >= (SELECT count(*) FROM hires)) + place
           AS worker_id,
       * EXCLUDE (record_id, place)
FROM hires
