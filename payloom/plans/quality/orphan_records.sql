WITH texts(table_name, id) AS (
    SELECT 'worker', worker_id::VARCHAR FROM worker
    UNION ALL SELECT 'worker', worker_id FROM worker_raw
    UNION ALL SELECT 'bonus', worker_ref_id::VARCHAR FROM bonus
    UNION ALL SELECT 'title', worker_ref_id::VARCHAR FROM title
    UNION ALL SELECT 'bonus_raw', worker_ref_id FROM bonus_raw
    UNION ALL SELECT 'title_raw', worker_ref_id FROM title_raw
), ids AS (
    SELECT table_name, try_cast(regexp_extract(id, '^[ "]*([+-]?[0-9]+)[ "]*$', 1) AS BIGINT) AS worker_ref_id
    FROM texts
)
SELECT table_name, worker_ref_id, count(*) AS orphan_rows
FROM ids ANTI JOIN (SELECT worker_ref_id FROM ids WHERE table_name = 'worker') USING (worker_ref_id)
WHERE worker_ref_id IS NOT NULL
GROUP BY ALL
