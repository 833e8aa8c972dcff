WITH departments AS (
    SELECT department, coalesce(sum(bonus_amount), 0) AS total,
           count(DISTINCT worker_ref_id) AS recipients, count(DISTINCT worker_id) AS staff
    FROM worker LEFT JOIN bonus ON worker_ref_id = worker_id
    GROUP BY ALL
)
SELECT department, total::BIGINT AS total_bonus, recipients AS recipient_count,
       (sign(total) * ((200 * abs(total) + staff) // (2 * staff)))::DOUBLE / 100 AS bonus_per_employee
FROM departments
ORDER BY total_bonus DESC, department
