SELECT department, coalesce(worker_title, 'Executive') AS title, sum(salary)::BIGINT AS total_salary
FROM worker LEFT JOIN title ON worker_ref_id = worker_id
GROUP BY 1, 2
QUALIFY total_salary = max(total_salary) OVER (PARTITION BY department)
ORDER BY 1, 2
