SELECT worker_id, concat(first_name, ' ', last_name) AS full_name, department,
       coalesce(worker_title, 'Executive') AS title, salary,
       coalesce(sum(bonus_amount), 0)::BIGINT AS total_bonus,
       (min(salary) + coalesce(sum(bonus_amount), 0))::BIGINT AS total_earnings
FROM worker w
LEFT JOIN title t ON t.worker_ref_id = w.worker_id
LEFT JOIN bonus b ON b.worker_ref_id = w.worker_id
GROUP BY ALL
ORDER BY total_earnings DESC, worker_id, title
