SELECT department, count(*) AS worker_count
FROM worker
GROUP BY ALL
ORDER BY worker_count DESC, department
