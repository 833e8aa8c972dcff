SELECT worker_id, department, salary, median(salary) OVER (PARTITION BY department) AS median_salary,
       CASE WHEN salary > 5 * median_salary THEN 'high'
            WHEN 5 * salary::HUGEINT < median_salary THEN 'low' END AS direction
FROM worker
QUALIFY median_salary > 0 AND direction IS NOT NULL
