WITH earnings AS (
    SELECT w.*, coalesce(sum(b.bonus_amount), 0)::BIGINT AS total_bonus
    FROM worker w LEFT JOIN bonus b ON b.worker_ref_id = w.worker_id
    GROUP BY ALL
)
SELECT worker_id, department, salary + total_bonus AS total_earnings,
       dense_rank() OVER (PARTITION BY department ORDER BY salary + total_bonus DESC) AS department_rank,
       dense_rank() OVER (ORDER BY salary + total_bonus DESC) AS overall_rank
FROM earnings
