SELECT salary,
       string_agg(concat(first_name, ' ', last_name), ', ' ORDER BY worker_id) AS workers,
       count(*) AS worker_count
FROM worker
GROUP BY ALL
HAVING worker_count >= 2
ORDER BY salary DESC
