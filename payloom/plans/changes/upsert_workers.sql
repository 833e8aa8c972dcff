WITH cleaned AS (
    SELECT record_id,
           try_cast(regexp_extract(worker_id, '^[ "]*([+-]?[0-9]+)[ "]*$', 1) AS BIGINT) AS worker_id,
           trim(first_name, ' "') AS first_name, trim(last_name, ' "') AS last_name,
           try_cast(regexp_extract(salary, '^[ "]*([+-]?[0-9]+)[ "]*$', 1) AS BIGINT) AS salary,
           trim(joining_date, ' "') AS joining_date, trim(department, ' "') AS department
    FROM worker_raw
), latest AS (
    SELECT * EXCLUDE (record_id)
    FROM cleaned
    WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY worker_id ORDER BY record_id DESC) = 1
), differing AS (
    FROM latest EXCEPT FROM worker
)
SELECT *, if(worker_id IN (SELECT worker_id FROM worker), 'updated', 'inserted') AS action FROM differing
UNION ALL
SELECT *, 'unchanged' FROM worker ANTI JOIN differing USING (worker_id)
