WITH earnings AS (
    SELECT w.*, coalesce(sum(b.bonus_amount), 0)::BIGINT AS total_bonus
    FROM worker w LEFT JOIN bonus b ON b.worker_ref_id = w.worker_id
    GROUP BY ALL
)
SELECT 'Q1' AS report, department, '' AS item,
       (sign(sum(salary)) * ((200 * abs(sum(salary)) + count(*)) // (2 * count(*))))::DOUBLE / 100 AS value
FROM worker GROUP BY department
UNION ALL
SELECT 'Q2', department, '', count(*) FROM worker GROUP BY department
UNION ALL
SELECT 'Q3', '', salary::VARCHAR, count(*) FROM worker GROUP BY salary HAVING count(*) >= 2
UNION ALL (
    SELECT 'Q4', department, '', sum(bonus_amount) AS total
    FROM bonus JOIN worker ON worker_ref_id = worker_id
    GROUP BY department ORDER BY total DESC, department LIMIT 1
)
UNION ALL
SELECT 'Q5', department, worker_id::VARCHAR, salary + total_bonus AS total
FROM earnings
QUALIFY total = max(total) OVER (PARTITION BY department)
UNION ALL
SELECT 'Q6', department, coalesce(worker_title, 'Executive'), sum(salary) AS total
FROM worker LEFT JOIN title ON worker_ref_id = worker_id
GROUP BY 2, 3
QUALIFY total = max(total) OVER (PARTITION BY department)
