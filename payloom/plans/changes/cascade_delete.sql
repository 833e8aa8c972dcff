WITH leavers AS (
    SELECT worker_id AS id FROM worker INTERSECT SELECT worker_id FROM worker_changes WHERE kind = 'delete'
)
SELECT 'Worker' AS table_name, count(*) AS rows_before, count(*) - count(id) AS rows_after,
       coalesce(sum(salary) FILTER (id IS NULL), 0)::BIGINT AS amount_after, count(id) AS affected_rows
FROM worker LEFT JOIN leavers ON id = worker_id
UNION ALL
SELECT 'Bonus', count(*), count(*) - count(id), coalesce(sum(bonus_amount) FILTER (id IS NULL), 0)::BIGINT, 0
FROM bonus LEFT JOIN leavers ON id = worker_ref_id
UNION ALL
SELECT 'Title', count(*), count(*) - count(id), NULL, 0
FROM title LEFT JOIN leavers ON id = worker_ref_id
