WITH earnings AS (
    SELECT w.*, coalesce(sum(b.bonus_amount), 0)::BIGINT AS total_bonus
    FROM worker w LEFT JOIN bonus b ON b.worker_ref_id = w.worker_id
    GROUP BY ALL
)
SELECT department, worker_id, concat(first_name, ' ', last_name) AS full_name, salary, total_bonus,
       salary + total_bonus AS total_earnings
FROM earnings
QUALIFY total_earnings = max(total_earnings) OVER (PARTITION BY department)
ORDER BY department, worker_id
