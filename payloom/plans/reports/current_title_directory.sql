WITH earnings AS (
    SELECT w.*, coalesce(sum(b.bonus_amount), 0)::BIGINT AS total_bonus
    FROM worker w LEFT JOIN bonus b ON b.worker_ref_id = w.worker_id
    GROUP BY ALL
), latest AS (
    SELECT worker_ref_id, worker_title,
           CASE WHEN strftime(try_cast(affected_from AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = affected_from
                 AND length(affected_from) = 19 AND affected_from >= '0001'
                THEN affected_from END AS title_since
    FROM title
    QUALIFY row_number() OVER (
        PARTITION BY worker_ref_id ORDER BY title_since DESC NULLS LAST, worker_title
    ) = 1
)
SELECT worker_id, department, coalesce(worker_title, 'Executive') AS title, title_since,
       (worker_title IS NULL)::INTEGER AS is_title_defaulted,
       total_bonus, salary + total_bonus AS total_earnings
FROM earnings LEFT JOIN latest ON worker_ref_id = worker_id
