SELECT department, count(*) AS worker_count, min(salary) AS min_salary,
       quantile_cont(salary, 0.25) AS p25, quantile_cont(salary, 0.5) AS p50,
       quantile_cont(salary, 0.75) AS p75, quantile_cont(salary, 0.9) AS p90,
       max(salary) AS max_salary
FROM worker
GROUP BY department
