WITH payroll AS (
    SELECT department, count(*) AS staff, sum(salary) AS pay FROM worker GROUP BY ROLLUP (department)
), spending AS (
    SELECT department, coalesce(sum(bonus_amount), 0) AS spent, count(DISTINCT worker_ref_id) AS recipients
    FROM worker LEFT JOIN bonus ON worker_ref_id = worker_id
    GROUP BY ALL
)
SELECT 'department' AS section, department, NULL::BIGINT AS worker_id, NULL::VARCHAR AS title,
       staff AS worker_count,
       (sign(pay) * ((200 * abs(pay) + staff) // (2 * staff)))::DOUBLE / 100 AS avg_salary,
       pay::BIGINT AS total_salary, spent::BIGINT AS total_bonus, recipients AS recipient_count,
       (sign(spent) * ((200 * abs(spent) + staff) // (2 * staff)))::DOUBLE / 100 AS bonus_per_employee,
       NULL::BIGINT AS total_earnings
FROM payroll JOIN spending USING (department)
UNION ALL BY NAME
SELECT 'overall' AS section, staff AS worker_count,
       (sign(pay) * ((200 * abs(pay) + staff) // (2 * staff)))::DOUBLE / 100 AS avg_salary,
       (SELECT coalesce(sum(bonus_amount), 0)::BIGINT FROM bonus) AS total_bonus
FROM payroll
WHERE department IS NULL
UNION ALL BY NAME
SELECT 'earner' AS section, department, worker_id, coalesce(worker_title, 'Executive') AS title,
       coalesce(sum(bonus_amount), 0)::BIGINT AS total_bonus,
       (min(salary) + coalesce(sum(bonus_amount), 0))::BIGINT AS total_earnings
FROM worker w
LEFT JOIN title t ON t.worker_ref_id = w.worker_id
LEFT JOIN bonus b ON b.worker_ref_id = w.worker_id
GROUP BY ALL
