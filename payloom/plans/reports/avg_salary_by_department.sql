SELECT department,
       (sign(sum(salary)) * ((200 * abs(sum(salary)) + count(*)) // (2 * count(*))))::DOUBLE / 100
           AS avg_salary
FROM worker
GROUP BY ALL
ORDER BY avg_salary DESC, department
