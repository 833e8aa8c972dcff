SELECT salary, worker_id, concat(first_name, ' ', last_name) AS full_name,
       count(*) OVER (PARTITION BY salary) AS worker_count
FROM worker
QUALIFY worker_count >= 2
