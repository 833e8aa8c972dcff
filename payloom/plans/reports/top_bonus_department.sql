SELECT department, sum(bonus_amount)::BIGINT AS total_bonus
FROM bonus JOIN worker ON worker_ref_id = worker_id
GROUP BY ALL
ORDER BY total_bonus DESC, department
LIMIT 1
