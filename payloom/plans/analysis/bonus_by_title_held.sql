WITH payments AS (
    FROM bonus
    WHERE strftime(try_cast(bonus_date AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = bonus_date
      AND length(bonus_date) = 19 AND bonus_date >= '0001'
), given AS (
    SELECT worker_ref_id, affected_from, min(worker_title) AS held
    FROM title
    WHERE strftime(try_cast(affected_from AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = affected_from
      AND length(affected_from) = 19 AND affected_from >= '0001'
    GROUP BY ALL
)
SELECT department, coalesce(held, 'Executive') AS title, count(*) AS payments,
       count(DISTINCT worker_id) AS recipient_count, sum(bonus_amount)::BIGINT AS total_bonus
FROM payments p
JOIN worker ON worker_id = p.worker_ref_id
ASOF LEFT JOIN given g ON g.worker_ref_id = p.worker_ref_id AND p.bonus_date >= g.affected_from
GROUP BY ALL
