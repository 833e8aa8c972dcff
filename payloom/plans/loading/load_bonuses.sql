WITH cleaned AS (
    SELECT record_id,
           try_cast(regexp_extract(worker_ref_id, '^[ "]*([+-]?[0-9]+)[ "]*$', 1) AS BIGINT) AS worker_ref_id,
           try_cast(regexp_extract(bonus_amount, '^[ "]*([+-]?[0-9]+)[ "]*$', 1) AS BIGINT) AS bonus_amount,
           trim(bonus_date, ' "') AS bonus_date
    FROM bonus_raw
    WHERE bonus_raw.worker_ref_id <> ''
), usable AS (
    SELECT * FROM cleaned WHERE COLUMNS(*) IS NOT NULL
)
SELECT record_id,
       CASE WHEN usable.worker_ref_id IS NULL THEN 'malformed'
            WHEN usable.worker_ref_id IN (SELECT worker_id FROM worker) THEN 'loaded'
            ELSE 'orphan' END AS status,
       usable.* EXCLUDE (record_id)
FROM cleaned LEFT JOIN usable USING (record_id)
