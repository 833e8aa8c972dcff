SELECT worker_ref_id, count(*) AS bonus_count, sum(bonus_amount)::BIGINT AS total_bonus, false AS inserted
FROM bonus
GROUP BY worker_ref_id
UNION ALL
SELECT worker_id, 1, salary // 50, true
FROM worker
WHERE salary > 0 AND worker_id NOT IN (SELECT worker_ref_id FROM bonus)
