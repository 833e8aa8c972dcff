SELECT count(*) AS total_workers,
       (sign(sum(salary)) * ((200 * abs(sum(salary)) + count(*)) // (2 * count(*))))::DOUBLE / 100
           AS avg_salary,
       (SELECT coalesce(sum(bonus_amount), 0)::BIGINT FROM bonus) AS total_bonus
FROM worker
