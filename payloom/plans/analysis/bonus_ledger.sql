WITH payments AS (
    SELECT *, strftime(try_cast(bonus_date AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = bonus_date
              AND length(bonus_date) = 19 AND bonus_date >= '0001' AS is_dated
    FROM bonus
)
SELECT worker_id, concat(first_name, ' ', last_name) AS full_name, department, bonus_date, bonus_amount,
       CASE WHEN is_dated THEN sum(bonus_amount) OVER account END::BIGINT AS running_total
FROM payments JOIN worker ON worker_ref_id = worker_id
WINDOW account AS (PARTITION BY worker_id, is_dated ORDER BY bonus_date)
