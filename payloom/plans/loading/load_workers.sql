WITH cleaned AS (
    SELECT record_id,
           try_cast(regexp_extract(worker_id, '^[ "]*([+-]?[0-9]+)[ "]*$', 1) AS BIGINT) AS worker_id,
           trim(first_name, ' "') AS first_name, trim(last_name, ' "') AS last_name,
           try_cast(regexp_extract(salary, '^[ "]*([+-]?[0-9]+)[ "]*$', 1) AS BIGINT) AS salary,
           trim(joining_date, ' "') AS joining_date, trim(department, ' "') AS department
    FROM worker_raw
    WHERE worker_raw.worker_id <> ''
), usable AS (
    SELECT * FROM cleaned WHERE COLUMNS(*) IS NOT NULL
)
SELECT record_id,
       CASE WHEN usable.worker_id IS NULL THEN 'malformed'
            WHEN row_number() OVER (PARTITION BY usable.worker_id ORDER BY record_id) > 1 THEN 'duplicate'
            ELSE 'loaded' END AS status,
       usable.* EXCLUDE (record_id)
FROM cleaned LEFT JOIN usable USING (record_id)
