SELECT department, count(*) AS worker_count,
       (sign(sum(salary)) * ((200 * abs(sum(salary)) + count(*)) // (2 * count(*))))::DOUBLE / 100
           AS avg_salary,
       sum(salary)::BIGINT AS total_salary
FROM worker
GROUP BY ALL
ORDER BY worker_count DESC, department
