WITH payments AS (
    FROM bonus
    WHERE strftime(try_cast(bonus_date AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = bonus_date
      AND length(bonus_date) = 19 AND bonus_date >= '0001'
), occasions AS (
    SELECT worker_ref_id, bonus_amount, bonus_date, count(*) AS payments,
           lag(bonus_date) OVER (PARTITION BY worker_ref_id, bonus_amount ORDER BY bonus_date) AS earlier
    FROM payments
    WHERE bonus_amount > 0
    GROUP BY worker_ref_id, bonus_amount, bonus_date
)
SELECT * EXCLUDE (earlier),
       CASE WHEN earlier::TIMESTAMP + INTERVAL 14 DAY >= bonus_date::TIMESTAMP
            THEN earlier END AS previous_date,
       bonus_amount * if(previous_date IS NULL, payments - 1, payments) AS suspect_amount
FROM occasions
WHERE payments > 1 OR previous_date IS NOT NULL
