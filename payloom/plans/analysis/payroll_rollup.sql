WITH earnings AS (
    SELECT w.*, coalesce(sum(b.bonus_amount), 0)::BIGINT AS total_bonus
    FROM worker w LEFT JOIN bonus b ON b.worker_ref_id = w.worker_id
    GROUP BY ALL
), staff AS (
    SELECT *, CASE WHEN strftime(try_cast(joining_date AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = joining_date
                    AND length(joining_date) = 19 AND joining_date >= '0001'
                   THEN joining_date[1:4]::INTEGER END AS joining_year
    FROM earnings
)
SELECT CASE grouping(department, joining_year) WHEN 0 THEN 'cohort' WHEN 1 THEN 'department' ELSE 'total' END
           AS level,
       department, joining_year, count(*) AS worker_count,
       coalesce(sum(salary), 0)::BIGINT AS total_salary, coalesce(sum(total_bonus), 0)::BIGINT AS total_bonus
FROM staff
GROUP BY ROLLUP (department, joining_year)
