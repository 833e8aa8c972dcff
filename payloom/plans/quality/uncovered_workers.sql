SELECT * FROM (
    SELECT worker_id, concat(first_name, ' ', last_name) AS full_name, department,
           worker_id NOT IN (SELECT worker_ref_id FROM title) AS lacks_title,
           worker_id NOT IN (SELECT worker_ref_id FROM bonus) AS lacks_bonus
    FROM worker
)
WHERE lacks_title OR lacks_bonus
