WITH earnings AS (
    SELECT w.*, coalesce(sum(b.bonus_amount), 0)::BIGINT AS total_bonus
    FROM worker w LEFT JOIN bonus b ON b.worker_ref_id = w.worker_id
    GROUP BY ALL
), counted AS (
    SELECT earnings.*, count(*) AS times
    FROM earnings LEFT JOIN title ON worker_ref_id = worker_id
    GROUP BY ALL
)
SELECT department, count(*) FILTER (times > 1) AS multi_title_workers,
       sum(salary)::BIGINT AS total_salary, sum(times * salary)::BIGINT AS salary_in_title_report,
       sum(total_bonus)::BIGINT AS total_bonus, sum(times * total_bonus)::BIGINT AS bonus_in_directory
FROM counted
GROUP BY department
