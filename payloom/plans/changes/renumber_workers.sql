WITH screened AS (
    SELECT DISTINCT change_id, worker_id, new_worker_id,
           CASE WHEN worker_id IS NULL OR worker_id NOT IN (SELECT worker_id FROM worker) THEN 'no_match'
                WHEN new_worker_id IS NULL THEN 'missing_value'
                WHEN new_worker_id = worker_id THEN 'unchanged'
                WHEN new_worker_id IN (SELECT worker_id FROM worker) THEN 'duplicate'
                WHEN worker_id IN (SELECT worker_ref_id FROM bonus UNION SELECT worker_ref_id FROM title)
                    THEN 'referenced' END AS refusal
    FROM worker_changes
    WHERE kind = 'renumber'
)
SELECT change_id, worker_id, new_worker_id,
       CASE WHEN refusal IS NOT NULL THEN refusal
            WHEN count(*) OVER (PARTITION BY refusal, worker_id) > 1 THEN 'conflict'
            WHEN count(*) OVER (PARTITION BY refusal, new_worker_id) > 1 THEN 'conflict'
            ELSE 'renumbered' END AS outcome
FROM screened
