WITH judged AS (
    SELECT delivery_no,
           try_cast(regexp_extract(worker_ref_id, '^[ "]*([+-]?[0-9]+)[ "]*$', 1) AS BIGINT) AS id,
           try_cast(regexp_extract(bonus_amount, '^[ "]*([+-]?[0-9]+)[ "]*$', 1) AS BIGINT) AS amount,
           CASE WHEN coalesce(worker_ref_id, '') = '' THEN 'skipped'
                WHEN id IS NULL OR amount IS NULL OR bonus_date IS NULL THEN 'malformed'
                WHEN id IN (SELECT worker_id FROM worker) THEN 'loaded'
                ELSE 'orphan' END AS status
    FROM bonus_raw
)
SELECT delivery_no,
       count(*) FILTER (status = 'loaded') AS loaded, count(*) FILTER (status = 'skipped') AS skipped,
       count(*) FILTER (status = 'malformed') AS malformed, count(*) FILTER (status = 'orphan') AS orphan,
       coalesce(sum(amount) FILTER (status = 'loaded'), 0)::BIGINT AS loaded_amount
FROM judged
GROUP BY delivery_no
